"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.sources.inputs import get_input_location
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï ÇODE 漢字 🙂 a b\x00c\x0bd",
    "!!! ... ???",
]

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CLASHING_NAMES = (
    "row",
    "id",
    "key",
    "node",
    "group",
    "count",
    "bucket",
    "rank",
    "label",
    "hash",
    "score",
    "kept",
    "shard",
    "SLOT",
    "length",
    "piece",
    "offset",
    "spans",
    "n_words",
    "language",
    "findings",
    "redacted",
    "contaminated",
    "token",
    "host",
    "verdict",
    "turns",
    "part",
    "_rank",
    "_key_hash",
    "a.b",
)


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in rows.columns}
    )


def random_words(
    rng: random.Random,
    count: int,
    syllables: str = "ba de fi go ku la me ni po ru sa te",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def prose(rng: random.Random, n_sentences: int, **options: str) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(4, 12), **options)) + "."
        for _ in range(n_sentences)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the rows match the output of the named SQL file, ignoring columns it does not select."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages"):
        connection.read_parquet(get_input_location(data_dir, table_name)).create_view(
            table_name
        )
    expected = connection.sql(
        (files("chatterlake.llm") / "sql" / f"{query_name}.sql").read_text(
            encoding="utf-8"
        )
    )
    assert_same_rows(
        result_df.select(*expected.columns).collect(),
        expected.fetchall(),
        expected.columns,
    )


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
