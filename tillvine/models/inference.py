"""Apply any Python model to a batch or streaming DataFrame using Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tillvine.errors import SignatureMismatch
from tillvine.models.signature import Signature


def check_inputs(
    schema: StructType, input_names: Sequence[str], signature: Signature | None = None
) -> None:
    """Raise :class:`SignatureMismatch` unless all inputs are numeric and satisfy the signature."""
    if signature:
        signature.check(schema)
    numeric_cols = {
        field.name for field in schema if isinstance(field.dataType, NumericType)
    }
    if invalid_cols := [name for name in input_names if name not in numeric_cols]:
        raise SignatureMismatch(f"absent or not numeric: {', '.join(invalid_cols)}")


def apply_model(
    df: DataFrame,
    predict: Callable[[pd.DataFrame], ArrayLike],
    input_names: Sequence[str],
    output_col: str = "prediction",
) -> DataFrame:
    """Validate the input columns and add the result of ``predict`` as ``output_col``.

    Inputs are passed to the UDF as a single struct. ``predict`` receives them as double columns,
    named and ordered as in ``input_names`` with nulls as NaN, and must return one number per row.
    """
    check_inputs(df.schema, input_names)

    @F.pandas_udf("double")
    def predict_udf(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(np.asarray(predict(pdf), float))

    input_struct = F.struct(
        *(F.col(name).cast("double").alias(name) for name in input_names)
    )
    return df.withColumn(output_col, predict_udf(input_struct))
