"""Result tables stored as Parquet, partitioned by UTC hour and published through a commit log.

A commit writes new directories, then a single commit log entry. It either appends to hourly
partitions or replaces them entirely, so a read is a plain scan of the active directories:

    <root>/<table>/schema.json
    <root>/<table>/rows/<run>/epoch_hour=<h>/  data files for one run and hour
    <root>/<table>/manifests/<n>               hours written and replaced by the table's n-th run
    <root>/<table>/hours/<h>/<n>               pointer from an hour to a manifest that affects it
    <root>/ledger/<tables>/<label>             commit log entry holding the run ID; written last

Each table supports one writer at a time. Files are never deleted, so readers see a stable snapshot.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import nullcontext, suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter.files import HadoopDirectory, read_parquet_dirs, write_partitioned
from cellmeter.session import default_settings, run_concurrently
from cellmeter.store.base import (
    Append,
    Change,
    Overwrite,
    ReplacePeriods,
    Table,
    TableStore,
    Upsert,
)
from cellmeter.workspace import cached

# A backfill or rebuild of more hours than this writes one wildcard pointer that covers all hours.
_MOST_POINTERS = 100
_ANY_HOUR = "any"

# Most IDs are unique within an hour, and Snappy only compresses repeated sequences.
_COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}


class _Manifest(NamedTuple):
    """Metadata for a run. `folders` holds (hour, path) pairs; `replaces=None` replaces all hours."""

    commit: str
    run: str
    folders: list[tuple[int | None, str]]
    replaces: list[int | None] | None


class ParquetStore(TableStore):
    """A table store under one root directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self._root = HadoopDirectory(spark, root)

    def create(self, table: Table) -> None:
        if not self._root.has(f"{table.name}/schema.json"):
            with suppress(FileExistsError):
                metadata = {"schema": table.schema.jsonValue(), "time": table.time}
                self._root.publish_text(
                    f"{table.name}/schema.json", json.dumps(metadata)
                )
        table.check(self.table(table.name).schema)

    def table(self, name: str) -> Table:
        if not self._root.has(f"{name}/schema.json"):
            raise LookupError(f"no table {name} in {self._root.path}")
        metadata = json.loads(self._root.read_text(f"{name}/schema.json"))
        return Table(name, StructType.fromJson(metadata["schema"]), metadata["time"])

    def read(self, table: Table) -> DataFrame:
        return self._scan(table, range(self._newest(table), 0, -1))

    def read_hours(self, table: Table, hours: Collection[int | None]) -> DataFrame:
        pointers = (
            self._root.children(f"{table.name}/hours/{h}") for h in (*hours, _ANY_HOUR)
        )
        versions = {int(name) for names in pointers for name in names}
        return self._scan(table, sorted(versions, reverse=True), set(hours))

    def _scan(
        self, table: Table, versions: Iterable[int], hours: set | None = None
    ) -> DataFrame:
        table.check(self.table(table.name).schema)
        active_dirs = self._folders_in_force(table, versions)
        paths = [
            f"{self._root.path}/{path}"
            for h, path in active_dirs
            if hours is None or h in hours
        ]
        return (
            read_parquet_dirs(self.spark, table.schema, *paths)
            if paths
            else table.empty(self.spark)
        )

    def _folders_in_force(
        self, table: Table, versions_desc: Iterable[int]
    ) -> Iterator[tuple]:
        replaced_hours = set()
        for version in versions_desc:
            manifest = _Manifest(
                **json.loads(self._root.read_text(f"{table.name}/manifests/{version}"))
            )
            commit_path = f"ledger/{manifest.commit}"
            if (
                self._root.has(commit_path)
                and self._root.read_text(commit_path) == manifest.run
            ):
                yield from (
                    (hour, path)
                    for hour, path in manifest.folders
                    if hour not in replaced_hours
                )
                if manifest.replaces is None:
                    return
                replaced_hours.update(manifest.replaces)

    def _newest(self, table: Table) -> int:
        return self._root.last_number(f"{table.name}/manifests/")

    def _apply(self, changes: Sequence[Change], commit_id: str) -> bool:
        if self._root.has(f"ledger/{commit_id}"):
            return False
        run_id = uuid.uuid4().hex
        staging_tasks = [
            partial(self._stage, change, commit_id, run_id) for change in changes
        ]
        run_concurrently(self.spark, staging_tasks)
        self._root.publish_text(f"ledger/{commit_id}", run_id)
        return True

    def _stage(self, change: Change, commit_id: str, run_id: str) -> None:
        """Write the data and manifest for a change. An upsert fails on a concurrent write."""
        table = change.table
        if isinstance(change, Append | Overwrite):
            partition_dirs = self._write(table, change.rows, run_id)
            version = self._newest(table) + 1
            replaced_hours = [] if isinstance(change, Append) else None
        else:
            version = self._newest(table) + 1
            partition_dirs, replaced_hours = self._rewrite_hours(change, run_id)
        manifest = _Manifest(commit_id, run_id, partition_dirs, replaced_hours)
        self._root.publish_text(
            f"{table.name}/manifests/{version}", json.dumps(manifest._asdict())
        )
        hours = {hour for hour, _ in partition_dirs}.union(replaced_hours or ())
        for hour in (
            [_ANY_HOUR]
            if replaced_hours is None or len(hours) > _MOST_POINTERS
            else hours
        ):
            self._root.make_folder(f"{table.name}/hours/{hour}/{version}")

    def _rewrite_hours(
        self, change: Upsert | ReplacePeriods, run_id: str
    ) -> tuple[list, list | None]:
        table = change.table
        if isinstance(change, ReplacePeriods):
            return self._write(table, change.rows, run_id, change.hours), change.hours
        with (
            cached(change.rows) if change.scope is None else nullcontext(change.scope)
        ) as keys:
            hours = table.hours_of(keys) if table.time in change.by else None
            existing = (
                self.read(table) if hours is None else self.read_hours(table, hours)
            )
            keys = keys.select(*(keys[name].alias(name) for name in change.by))
            join_condition = [
                existing[name].eqNullSafe(keys[name]) for name in change.by
            ]
            unchanged = existing.join(keys, join_condition, "left_anti")
            return (
                self._write(table, change.rows.union(unchanged), run_id, hours),
                hours,
            )

    def _write(
        self, table: Table, df: DataFrame, run_id: str, hours: list | None = None
    ) -> list:
        """Write a run's partition directories, skipping the shuffle for a single known hour."""
        run_dir = f"{table.name}/rows/{run_id}"
        if table.time is None or (hours and len(hours) == 1):
            with default_settings(df.sparkSession, _COMPRESSION):
                df.write.parquet(f"{self._root.path}/{run_dir}")
            return [(hours[0] if hours else None, run_dir)]
        with_hour = df.withColumn("epoch_hour", table.hour())
        with default_settings(df.sparkSession, _COMPRESSION):
            write_partitioned(with_hour, f"{self._root.path}/{run_dir}", ["epoch_hour"])
        return [
            (hour, f"{run_dir}/{name}")
            for hour, name in self._root.partitions(run_dir).items()
        ]
