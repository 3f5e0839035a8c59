"""Helpers for building small inputs and comparing results."""

import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellmeter.operators.decode import decode_messages
from cellmeter.schemas import MESSAGE_SCHEMA
from cellmeter.sources.streams import read_parquet_stream

INPUT_TABLES = (
    "traffic_archive",
    "device_messages",
    "user_metadata",
    "user_updates",
    "antenna_metadata",
    "antenna_metrics",
    "wrong_clock_messages",
    "tariffs",
)


def at(time_of_day: str, days: int = 0) -> datetime:
    """Return the UTC datetime for `time_of_day` on 2022-12-08, offset by `days`."""
    return datetime.fromisoformat(f"2022-12-08T{time_of_day}Z") + timedelta(days=days)


def make_payload(
    timestamp: datetime, device_id: str, antenna_id: str, num_bytes: int, app: str
) -> bytes:
    """Serialize an event as a valid JSON message payload."""
    event = {"id": device_id, "antenna_id": antenna_id, "bytes": num_bytes, "app": app}
    return json.dumps({"timestamp": timestamp.isoformat(), **event}).encode()


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


class FileTopic:
    """A fake broker topic backed by a directory of Parquet message files."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.next_offset = 0
        folder.mkdir()

    def send(self, *events: tuple | bytes, arrived_at: datetime = at("23:00")) -> None:
        """Append one message file, encoding tuples as JSON and writing bytes unchanged."""
        payloads = [
            event if isinstance(event, bytes) else make_payload(*event)
            for event in events
        ]
        rows = [
            (0, offset, arrived_at, value)
            for offset, value in enumerate(payloads, self.next_offset)
        ]
        write_rows(self.folder / f"{self.next_offset}.parquet", rows, MESSAGE_SCHEMA)
        self.next_offset += len(rows)

    def messages(self) -> DataFrame:
        return read_parquet_stream(self.spark, str(self.folder), MESSAGE_SCHEMA)

    def events(self) -> DataFrame:
        return decode_messages(self.messages())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = [tuple(map(_to_utc, row)) for row in result]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(map(_is_close, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
