"""Infer a model's input and output schema from training data, and validate new data against it."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvine.errors import SignatureMismatch

# For each type, the narrower types that can be upcast to it losslessly.
_NARROWER_TYPES = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "float": {"tinyint", "smallint"},
    "double": {"tinyint", "smallint", "int", "float"},
}


@dataclass(frozen=True)
class Field:
    """A column's name and type, and whether it may be null or NaN."""

    name: str
    data_type: str
    allows_missing: bool


@dataclass(frozen=True)
class Signature:
    """A model's input and output schema."""

    inputs: tuple[Field, ...]
    output: Field = Field("prediction", "double", False)

    @classmethod
    def infer(
        cls, df: DataFrame, inputs: Sequence[str], output: str | None = None
    ) -> Signature:
        """Infer the signature from the full training set and its predictions in ``output``."""
        names = [*inputs, *([output] if output else [])]
        types = dict(df.dtypes)
        missing = df.agg(
            *(F.count_if(_is_null_or_nan(name)) > 0 for name in names)
        ).first()
        fields = [
            Field(name, types[name], flag)
            for name, flag in zip(names, missing, strict=True)
        ]
        return cls(tuple(fields[: len(inputs)]), *fields[len(inputs) :])

    @classmethod
    def from_json(cls, text: str) -> Signature:
        """Parse a signature written by :meth:`to_json`."""
        parsed = json.loads(text)
        return cls(
            tuple(Field(**field) for field in parsed["inputs"]),
            Field(**parsed["output"]),
        )

    def to_json(self) -> str:
        """Return the signature as JSON, for storage with its model."""
        return json.dumps(asdict(self))

    def check(self, schema: StructType) -> None:
        """Raise :class:`SignatureMismatch` if an input is absent or cannot be cast losslessly."""
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        mismatches = [
            f"{field.name} is {dtypes.get(field.name, 'absent')} instead of {field.data_type}"
            for field in self.inputs
            if dtypes.get(field.name)
            not in {field.data_type, *_NARROWER_TYPES.get(field.data_type, ())}
        ]
        if mismatches:
            raise SignatureMismatch("; ".join(mismatches))

    def violations(self) -> Column:
        """Return an array column naming the required inputs that are null or NaN in each row.

        An input is required if it had no missing values in the training data.
        """
        required = [field.name for field in self.inputs if not field.allows_missing]
        missing_inputs = F.array(
            *(F.when(_is_null_or_nan(name), name) for name in required)
        )
        return F.array_compact(missing_inputs.cast("array<string>"))


def _is_null_or_nan(name: str) -> Column:
    return F.isnull(name) | F.isnan(name)
