"""Builders for small test inputs. All handles, ids and texts in the tests are synthetic."""

import hashlib
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterlake.sources.inputs import SCHEMAS

START = datetime(2024, 6, 1)
START_SECONDS = int(START.replace(tzinfo=UTC).timestamp())


def day(offset_days: float) -> datetime:
    return START + timedelta(days=offset_days)


def key(native_id: str, platform: str = "tiktok") -> str:
    return hashlib.md5(f"{platform}-{native_id}".encode()).hexdigest()


def event(
    entity_type: str,
    native_id: object,
    payload: object,
    ingested: float = 0,
    platform: str = "tiktok",
) -> dict:
    """Build an event envelope row. A string payload is treated as already serialized JSON."""
    return {
        "event_id": f"{'ig' if platform == 'instagram' else platform}_{entity_type}_{native_id}",
        "platform": platform,
        "username": "ann",
        "entity_type": entity_type,
        "raw_payload": payload if isinstance(payload, str) else json.dumps(payload),
        "ingested_at": day(ingested),
    }


def comment(
    cid: str,
    text: str | None = "fine",
    ingested: float = 0,
    post: str = "p",
    at: int = 0,
    **fields,
) -> dict:
    """Build a TikTok comment event, created `at` seconds and ingested `ingested` days after `START`."""
    payload = {
        "cid": cid,
        "aweme_id": post,
        "text": text,
        "create_time": START_SECONDS + at,
        "user": {"uid": "u"},
    }
    return event("comment", cid, payload | fields, ingested)


def post(post_id: str, ingested: float = 0, at: int = 0, **fields) -> dict:
    """Build a TikTok post event, published `at` seconds after `START`."""
    payload = {
        "id": post_id,
        "createTime": START_SECONDS + at,
        "author": {"id": "a", "uniqueId": "ann"},
    }
    return event("post", post_id, payload | fields, ingested)


def staged(*events: dict) -> list[dict]:
    return [
        {"staged_id": staged_id, "load_id": 1, **row}
        for staged_id, row in enumerate(events)
    ]


def batch(batch_id: int, document: object, **fields) -> dict:
    batch_json = document if isinstance(document, str | None) else json.dumps(document)
    defaults = {
        "run_id": 1,
        "platform": "tiktok",
        "target_account": "ann",
        "scraped_at": day(batch_id),
    }
    return {"batch_id": batch_id, "batch_json": batch_json} | defaults | fields


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "raw_social_events", rows)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_file(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or ["*"]).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
