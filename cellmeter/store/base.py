"""Backend-independent table store interface, table definitions and write operations."""

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cellmeter.functions.clock import (
    HOUR,
    utc_date,
    day_start,
    epoch_hour,
    time_bucket_index,
)

_log = logging.getLogger(__name__)

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][\w-]{0,199}", re.ASCII)


class SchemaMismatch(ValueError):
    """Raised when a schema does not match that of the target table."""


@dataclass(frozen=True)
class Table:
    """A stored table's name, schema and optional timestamp or date partition column (`time`)."""

    name: str
    schema: StructType
    time: str | None = None

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"not a table name: {self.name!r}")

    def named(self, name: str) -> "Table":
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)

    def check(self, schema: StructType) -> None:
        """Raise unless `schema` has exactly this table's columns and types, in any order."""
        if _normalize_schema(schema) != _normalize_schema(self.schema):
            raise SchemaMismatch(
                f"table {self.name} needs {self.schema.simpleString()}, "
                f"found {schema.simpleString()}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema of `df` and reorder its columns to match this table."""
        self.check(df.schema)
        return df.select(*self.schema.names)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return spark.range(0).select(*null_cols).limit(0)

    def hour(self) -> Column:
        """Return the `time` column as UTC hours since the epoch."""
        return time_bucket_index(
            day_start(self.time) if self._is_dated() else self.time, HOUR
        )

    def hours_of(self, df: DataFrame) -> list[int | None]:
        """Collect the distinct epoch hours in `df`."""
        return [hour for (hour,) in df.select(self.hour()).distinct().collect()]

    def starts_of(self, spark: SparkSession, hours: Sequence[int]) -> DataFrame:
        """Return a DataFrame with the `time` value at the start of each epoch hour in `hours`."""
        hour_col = F.explode(
            F.from_json(F.lit(str(list(hours))), "array<bigint>")
        ).alias("hour")
        start = F.timestamp_seconds(F.col("hour") * HOUR)
        time_col = (utc_date(start) if self._is_dated() else start).alias(self.time)
        return spark.range(1, numPartitions=1).select(hour_col).select(time_col)

    def _is_dated(self) -> bool:
        return isinstance(self.schema[self.time].dataType, DateType)


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Overwrite:
    """Overwrite the entire table with `rows`."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Delete existing rows with matching keys, then insert `rows`.

    The key columns `by` are compared with null-safe equality. The keys to delete come from `scope`
    if given, otherwise from `rows`. A key in `scope` but not in `rows` is deleted and not replaced.
    """

    table: Table
    rows: DataFrame
    by: Sequence[str]
    scope: DataFrame | None = None


@dataclass(frozen=True)
class ReplacePeriods:
    """Overwrite the periods starting at `hours` with `rows`, clearing any that have no new rows.

    Intended for tables whose `time` is always the start of an hour, a day or a month.
    """

    table: Table
    rows: DataFrame
    hours: Sequence[int]


Change = Append | Overwrite | Upsert | ReplacePeriods


class TableStore(ABC):
    """A store of named tables with atomic commits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create the table if it does not exist; raise if it exists with a different schema."""

    @abstractmethod
    def table(self, name: str) -> Table:
        """Look up an existing table by name."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of an existing table."""

    def read_hours(self, table: Table, hours: Collection[int | None]) -> DataFrame:
        """Read committed rows for the epoch `hours` (see `Table.hour`); None matches null times."""
        in_hours = table.hour().isin([hour for hour in hours if hour is not None])
        return self.read(table).filter(
            in_hours | table.hour().isNull() if None in hours else in_hours
        )

    def read_hour(self, table: Table, timestamp: datetime | str) -> DataFrame:
        """Read the committed rows for the UTC hour containing `timestamp`."""
        return self.read_hours(table, [epoch_hour(timestamp)])

    def commit(self, *changes: Change, label: str | None = None) -> bool:
        """Atomically apply changes to distinct tables: readers see all of them or none.

        `label` is an idempotency key that makes retries safe. If the same tables were already
        committed under that label, the call is a no-op and returns False.
        """
        label = label or uuid.uuid4().hex
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(f"not a commit label: {label!r}")
        if len({change.table.name for change in changes}) != len(changes):
            raise ValueError("a commit can change each table only once")
        changes = [
            replace(change, rows=change.table.conform(change.rows))
            for change in changes
        ]
        for change in changes:
            self.create(change.table)
        tables = "+".join(sorted(change.table.name for change in changes))
        applied = self._apply(changes, f"{tables}/{label}")
        _log.info(
            "%s %s to %s",
            "committed" if applied else "had already committed",
            label,
            tables,
        )
        return applied

    @abstractmethod
    def _apply(self, changes: Sequence[Change], commit_id: str) -> bool:
        """Apply validated changes to existing tables, unless `commit_id` was already applied."""


def _normalize_schema(schema: StructType) -> list[tuple[str, str]]:
    return sorted(
        (field.name.lower(), field.dataType.simpleString()) for field in schema
    )
