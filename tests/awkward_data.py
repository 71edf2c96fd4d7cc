"""Small edge-case input tables with ties, duplicates, gaps, skewed keys and malformed text.

All data is synthetic, and the corruption is deliberate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillvine.retail.deliveries import HEADER
from tillvine.sources.datasets import MEASUREMENTS, SCHEMAS

QUANTITY_VALUES = [
    *["1", "2", "6", "12"] * 6,
    *[
        "-1",
        "-12",
        "0",
        "00",
        "-0",
        "0.5",
        "+3",
        " 6",
        "12 ",
        "1e2",
        "5.",
        "n/a",
        "１２",
        "",
        None,
    ],
    *["NaN", "Infinity", "1d", "0x10", "3\t", "1_0"],
]
PRICE_VALUES = [
    *["2.5", "0.25", "10"] * 5,
    "0",
    "-14.5",
    ".5",
    " 3.75",
    "2,55",
    "1E-2",
    ".",
    "",
    None,
]
DATES = [
    *[
        "12/1/23 8:26",
        "12/3/23 18:05",
        "12/8/2023 0:00",
        "01/05/24 12:03",
        "2/29/24 23:59",
    ]
    * 3,
    *["3/10/24 2:30", "1/2/95 0:00", "12/31/49 1:00", "1/1/50 1:00", "10/10/1582 9:00"],
    *[
        "2/29/23 9:00",
        "13/1/24 9:00",
        "1/1/24 24:00",
        "1/1/24 9:60",
        "1/1/024 9:00",
        "0/0/00 0:00",
    ],
    *[
        "1/1/24 9:00:00",
        " 1/1/24 9:00",
        "1/1/24",
        "2024-01-01 09:00",
        "1/1/0000 0:00",
        "",
        None,
    ],
]
CUSTOMERS = [
    *["17"] * 12,
    None,
    None,
    "123456",
    " 123456",
    "",
    " ",
    *map(str, range(100, 118)),
]
COUNTRIES = [
    *["Avel"] * 8,
    "avel",
    "Avel ",
    "Öst",
    "Öst",
    "Isles, The",
    "～",
    "🏝",
    "",
    None,
]
DESCRIPTIONS = [
    "MUG",
    'TRAY 9"',
    "JUG, LARGE",
    '""',
    "BACK\\",
    " ",
    "x" * 5000,
    "🍷",
    "",
    None,
]

WINE_CSV_VALUES = [
    *["7", "7.4", "0.35", "5"] * 8,
    *["", "NA", "NaN", " 6 ", "<0.01", "9,4", '"8"', '"a;b"', "1e1"],
]
STAGES = ["None", "Staging", "Production", "PRODUCTION", "production", "Archived"]
PARAMETERS = [
    "max_depth",
    "learning_rate",
    "reg_alpha",
    "reg_lambda",
    "min_child_weight",
]
SCORED_VERSIONS = [*[("blend", 1)] * 4, ("blend", 2), ("Blend", 1), ("reserve", 9)]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "retail_lines": _with_duplicates(
            rng, [random_invoice_line(rng) for _ in range(900)]
        ),
        "landing_lines": _random_landing_lines(rng),
        "wine_red": _random_graded_wines(rng, 70),
        "wine_white": _random_graded_wines(rng, 131),
        "wine_batches": _with_duplicates(rng, _random_wine_batches(rng)),
        "ml_runs": [_random_run(rng, run_no) for run_no in range(400)],
        "run_metrics": _with_duplicates(rng, _random_metric_history(rng)),
        "model_events": _with_duplicates(rng, _random_model_events(rng)),
        "saved_models": _random_saved_models(rng),
        "model_scores": _with_duplicates(rng, _random_model_scores(rng)),
        "served_scores": _with_duplicates(rng, _random_served_scores(rng)),
    }


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def random_invoice_line(rng: Random) -> tuple:
    """Generate one raw invoice line."""
    invoices = [None, "", "C1", *map(str, range(40))]
    products = [None, "", "85a", "85A", "1", "2", "3"]
    fields = (
        invoices,
        products,
        DESCRIPTIONS,
        QUANTITY_VALUES,
        DATES,
        PRICE_VALUES,
        CUSTOMERS,
        COUNTRIES,
    )
    return tuple(map(rng.choice, fields))


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2024, 3, 9, 2, 30) + timedelta(hours=6 * rng.randrange(12))


def _random_csv_line(rng: Random) -> str:
    def format_field(text: str | None) -> str:
        unquoted = text is None or (rng.random() < 0.9 and not {",", '"'} & set(text))
        return (text or "") if unquoted else '"' + text.replace('"', '""') + '"'

    fields = [*map(format_field, random_invoice_line(rng)), "surplus", ""]
    line = ",".join(fields[: rng.choice([8] * 12 + [1, 4, 7, 9, 10])])
    return rng.choice([line] * 25 + ["", "   ", HEADER, ",,,,,,,", "#1,2,3,4"])


def _random_wine_file(rng: Random, columns: Sequence[str], num_rows: int) -> list[str]:
    field_counts = [len(columns)] * 10 + [0, 3, len(columns) + 2]
    records = [
        ";".join(rng.choices(WINE_CSV_VALUES, k=rng.choice(field_counts)))
        for _ in range(num_rows)
    ]
    return [";".join(f'"{name}"' for name in columns), *records]


def _random_landing_lines(rng: Random) -> list[tuple]:
    wine_columns = [name.replace("_", " ") for name in MEASUREMENTS] + ["quality"]
    retail_filenames = ["a.csv", "b c+d.csv", "100%25 é.csv", "[x]{y}*.csv", "k=v.csv"]
    retail_filenames += ["_late.csv", ".b.csv", "_old/a.csv", "a 08:30.csv", "~x5F.csv"]
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    image_lines = ['1.jpg,"x,y"', "2.jpg", "", "\t", ",", "a,b,c"]
    files = {
        **{
            f"retail/2024/{month:02}/{name}": [
                HEADER,
                *(_random_csv_line(rng) for _ in range(90)),
            ]
            for month, name in enumerate(retail_filenames, start=1)
        },
        "retail/2024/01/header only.csv": [HEADER],
        "retail/2024/02/quoted.csv": [quoted_header, HEADER, quoted_header],
        "retail/2024/03/tabs.csv": [HEADER, "\t", " \t "],
        "wine/red/_r.csv": ["quality;pH", "\t", "7;3"],
        "fashion/lists/_x.csv": ["filename,link", "4.jpg,w"],
        "retail/notes.txt": ["1,2,3,4,5,6,7,8", "", "1,2,3,4,5,6,7,8"],
        "wine/red/plain.csv": _random_wine_file(rng, wine_columns, 30),
        "wine/red/reversed.csv": _random_wine_file(
            rng, [name.upper() for name in wine_columns[::-1]], 4
        ),
        "wine/red/no records.csv": _random_wine_file(rng, wine_columns, 0),
        "wine/white/odd.csv": _random_wine_file(
            rng, ["panel; late", *wine_columns[2:]], 30
        ),
        "wine/white/short.csv": ["quality;pH", "7;3", " ", "+8 ;3.5", "6;NA"],
        "fashion/lists/deep/images.csv": ["filename,link", *image_lines],
        "fashion/lists/again.csv": [
            "filename,link",
            "filename,link",
            " 3.jpg , z ",
            '"",""',
        ],
        "readme.txt": ["Größe"],
    }
    rows = [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def _random_measurements(rng: Random) -> list[float | None]:
    """Generate measurements: the first is constant, the second null or NaN, the rest often tied."""
    random_values = [
        rng.choice([round(rng.gauss(5, 1), 1)] * 20 + [None, math.nan, 50.0, -0.0])
        for _ in MEASUREMENTS[2:]
    ]
    return [0.1, rng.choice([None, math.nan]), *random_values]


def _random_graded_wines(rng: Random, count: int) -> list[tuple]:
    grades = [None, 0, 5, 5, 6, 6, 6, 7, 8, 11]
    return [
        (sample_id, *_random_measurements(rng), rng.choice(grades))
        for sample_id in range(-1, count)
    ]


def _random_wine_batches(rng: Random) -> list[tuple]:
    keys = sorted(
        {(rng.randrange(60), rng.choice([1, 1, 1, 2, 3, 9])) for _ in range(200)}
    )
    rows = []
    for key in keys:
        measured_at = rng.choice([None, _random_timestamp(rng)])
        rows.append(
            (*key, measured_at, *_random_measurements(rng), rng.choice([0, 1, None]))
        )
    return rows


def _random_run(rng: Random, run_no: int) -> tuple:
    """Generate an ML run. Runs up to 70 form a chain; a third of the rest are children of run 3."""
    parents = [
        None,
        "deleted",
        "r3",
        "r3",
        f"r{rng.randrange(run_no or 1)}",
        f"r{run_no // 2}",
    ]
    parent = f"r{run_no - 1}" if run_no <= 70 else rng.choice(parents)
    run_names = [
        None,
        None,
        "untuned_random_forest",
        "Untuned_Random_Forest",
        "fold",
        "fold ",
    ]
    param_values = ["0.1", "0.25", "4", "17", "1e-3", " 2", "0", "-1", "None", None]
    params = {
        name: rng.choice(param_values) for name in PARAMETERS if rng.random() < 0.9
    }
    auc = rng.choice([0.7, 0.8, 0.8, 0.85, 0.9, None, math.nan])
    return (
        f"r{run_no}",
        rng.choice([1, 1, 1, 2, 3, 100 + run_no % 40]),
        parent,
        rng.choice(run_names),
        rng.choice(["FINISHED", "FAILED"]),
        _random_timestamp(rng),
        None,
        rng.choice([params] * 8 + [None]),
        rng.choice([{"auc": auc}] * 6 + [{"auc": auc, "AUC": 1.0}, {}, None]),
        rng.choice(
            [*({"source": s} for s in ["nightly_job", "Nightly_Job", None]), None]
        ),
        rng.choice([f"runs/r{run_no}/model"] * 3 + [None]),
    )


def _random_metric_history(rng: Random) -> list[tuple]:
    rows = []
    for run_id, num_rows in [
        ("r1", 400),
        ("r2", 90),
        ("r80", 20),
        ("r81", 1),
        ("unknown", 60),
    ]:
        for step in rng.choices(range(2 * num_rows), k=num_rows):
            loss = round(abs(step - 30) / 100 * (step < 300) + rng.random() / 10, 1)
            value = rng.choice([loss] * 10 + [None, math.nan])
            metric_name = rng.choice(["test-logloss"] * 6 + ["Test-Logloss", "auc"])
            rows.append((run_id, metric_name, step, value, _random_timestamp(rng)))
    return rows


def _random_model_events(rng: Random) -> list[tuple]:
    versions = [*SCORED_VERSIONS[:-1], *((f"m{n // 3}", n % 3 + 1) for n in range(12))]
    events = [
        (*rng.choice(versions), f"r{rng.randrange(420)}", rng.choice(STAGES))
        for _ in range(200)
    ]
    release_stages = ["Production", "production", "STAGING", "Production"]
    events += [
        ("wine_quality", n, f"r{n}", stage)
        for n, stage in enumerate(release_stages, start=1)
    ]
    events += [("wine_quality", 4, "r4", "Archived")]
    return [
        (3 * seq, *event, _random_timestamp(rng)) for seq, event in enumerate(events)
    ]


def _random_tree(
    rng: Random, tree_no: int, features: Sequence[str], node_no: int = 0
) -> list[tuple]:
    if node_no > 60 or rng.random() < 0.2:
        return [(tree_no, node_no, *[None] * 6, rng.randrange(17) / 16)]
    low, high, third = range(4 * node_no + 1, 4 * node_no + 4)
    missing = rng.choice([low, high, third])
    split = rng.choice(features), round(rng.gauss(5, 1), 1), low, high, missing
    children = sorted({low, high, missing})
    descendants = [
        row for child in children for row in _random_tree(rng, tree_no, features, child)
    ]
    return [*descendants, (tree_no, node_no, *split, float(rng.randrange(3)), None)]


def _random_saved_models(rng: Random) -> list[tuple]:
    all_features = ["is_red", *MEASUREMENTS[::-1]]
    specs = [
        ("r1", "forest", all_features),
        ("r2", "boosted", all_features[:-3]),
        ("r3", "forest", ["ph"]),
    ]
    models = [
        (
            run_id,
            kind,
            features,
            [node for i in (5, 0, 2) for node in _random_tree(rng, i, features)],
        )
        for run_id, kind, features in specs
    ]
    return [*models, ("r4", "boosted", all_features, [(0, 0, *[None] * 6, -0.5)])]


def _random_model_scores(rng: Random) -> list[tuple]:
    keys = {
        (*rng.choice(SCORED_VERSIONS), rng.randrange(2), rng.randrange(150))
        for _ in range(500)
    }
    scores = [0.0, 0.25, 0.5, 0.5, 0.5001, 1.0, None, math.nan]
    rows = [(*key, rng.choice([*scores, rng.random()])) for key in sorted(keys)]
    return [*rows, ("lonely", 1, 1, 0, 0.3), ("blank", 1, 1, 0, None)]


def _random_served_scores(rng: Random) -> list[tuple]:
    return [
        (
            request_id,
            item_no,
            *rng.choice(SCORED_VERSIONS),
            _random_timestamp(rng),
            rng.choice([200, 200, 200, 500, None]),
            rng.randrange(2),
            rng.choice([5, rng.randrange(150)]),
            rng.choice([0.25, 0.5, 0.5 + 5e-7, 0.5 + 2e-6, None, math.nan]),
        )
        for request_id in range(120)
        for item_no in range(rng.randint(1, 5))
    ]
