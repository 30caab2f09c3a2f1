"""Helpers for building small test corpora. All texts, names and addresses are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    """row key cell lot place count salt digest hash value start end part route
    fingerprint block edits term grade id a.b""".split()
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns named after internal columns and the uppercased ``output_columns``."""
    names = [*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns)]
    return df.select("*", *(lit("mine").alias(n) for n in names if n not in df.columns))


def collect_and_check_passthrough(
    result: DataFrame, *output_columns: str
) -> list[dict]:
    """Collect rows, asserting that the internal-name ``add_conflicting_columns`` are unchanged."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in output_columns
    )
    return rows


def random_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ren sut va po the in"
) -> str:
    parts = syllables.split()
    words = ("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))
    return " ".join(words)


def edge_case_rows(text: str) -> list[tuple]:
    """Return rows with null, empty, blank and duplicate texts and null, duplicate and extreme ids."""
    return [
        *((-1, None), (-2, ""), (-3, " \t\n"), (None, None), (None, text)),
        *(
            (-4, text),
            (-4, text),
            (-4, "another text under a used id"),
            (2**63 - 1, text),
        ),
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
