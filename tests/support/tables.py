"""Helpers for building small test tables. All names, addresses and numbers in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepline.schemas import DECLARED_SCHEMAS, Table

EPOCH = date(1970, 1, 1)
FEED_START = datetime(2024, 1, 28, tzinfo=timezone.utc)


def days(day: date | str | None) -> int | None:
    """Convert a date to days since the Unix epoch."""
    return None if day is None else (date.fromisoformat(str(day)) - EPOCH).days


def _arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(DECLARED_SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the named table's declared schema. Omitted columns are null."""
    return spark.createDataFrame(_arrow_table(name, rows))


def write_rows(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file with the named table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(name, rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every declared table to `data_dir` and return its path. Omitted tables are written empty."""
    for name in DECLARED_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read the named table from `data_dir` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_event(
    event_id: int, event_type: str, customer_id: str | None = None, **fields: object
) -> dict:
    """Build a business event. Fields other than the IDs go into its payload."""
    ids = {name: fields.pop(name, None) for name in ("ticket_id", "plan_id")}
    event_ts = FEED_START + timedelta(minutes=event_id % 10_000)
    header = {
        "event_id": event_id,
        "event_ts": event_ts,
        "event_type": event_type,
        "customer_id": customer_id,
    }
    return {**header, **ids, "payload": fields}


def make_message(payload: object, schema: object = None) -> str:
    """Serialize a payload and its schema as the JSON key or value of a record."""
    return json.dumps(
        {"schema": schema, "payload": payload}, ensure_ascii=False, default=float
    )


def make_envelope(
    op: object,
    after: object = None,
    before: object = None,
    ts_ms: object = 1706400000000,
) -> dict:
    """Build a CDC envelope payload."""
    return {"before": before, "after": after, "op": op, "ts_ms": ts_ms}


def make_change_record(
    table: Table, offset: int, key: object, value: dict | str | None, partition: int = 0
) -> dict:
    """Build a change record. A dict `value` is serialized as the payload; a string or None is used as is."""
    return {
        "log_offset": offset,
        "topic": f"server.db.{table.name}",
        "log_partition": partition,
        "logged_at": FEED_START + timedelta(minutes=7 * offset),
        "record_key": make_message({table.key: key}),
        "record_value": make_message(value) if isinstance(value, dict) else value,
    }


def payload_of(text: str) -> dict:
    """Extract the payload from a record's JSON key or value, parsing floats as exact decimals."""
    return json.loads(text, parse_float=Decimal)["payload"]
