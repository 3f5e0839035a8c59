"""Streaming sinks that write each micro-batch to a table store exactly once."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellmeter.files import HadoopDirectory
from cellmeter.sinks.batches import get_batch_label, build_batch_writer, drain_batch
from cellmeter.store import Append, Change, Table, TableStore, Upsert
from cellmeter.workspace import cached


@dataclass(frozen=True)
class StreamTarget:
    """A streaming job's destination: archive and checkpoints under `root`, tables in `store`."""

    root: str
    store: TableStore

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint directory of the stream that writes to `table`."""
        return f"{self.root}/table_checkpoints/{table.name}"

    def fixed_at_first_start(self, table: Table, name: str, value: int) -> int:
        """Persist `value` in the checkpoint on first start, and always return the persisted value.

        Use this for parameters that the stream's state depends on.
        """
        checkpoint = HadoopDirectory(self.store.spark, self.checkpoint(table))
        if not checkpoint.has(name):
            checkpoint.publish_text(name, str(value))
        return int(checkpoint.read_text(name))

    def late_limit(self, table: Table, batch_id: int) -> Column:
        """Return the previous batch's watermark, which Spark uses to drop late rows in this one."""
        if batch_id == 0:
            return F.timestamp_millis(F.lit(0))
        checkpoint = HadoopDirectory(self.store.spark, self.checkpoint(table))
        _version, metadata, *_offsets = checkpoint.read_text(
            f"offsets/{batch_id - 1}"
        ).splitlines()
        return F.timestamp_millis(F.lit(json.loads(metadata)["batchWatermarkMs"]))

    def appending(
        self,
        df: DataFrame,
        table: Table,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Build a writer that appends finalized rows to `table`, after an optional `transform`."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.commit_batch(batch, batch_id, Append(table, batch))

        def transform_and_write(batch: DataFrame, batch_id: int) -> None:
            # Materialize the batch first: a join with an empty table could skip evaluating it,
            # leaving its state unsaved.
            with cached(batch):
                batch.count()
                write_batch(transform(batch), batch_id)

        return self.writer(
            df, table, "append", transform_and_write if transform else write_batch
        )

    def upserting(
        self, df: DataFrame, table: Table, by: Sequence[str]
    ) -> DataStreamWriter:
        """Build a writer that upserts a running aggregate into `table` on the key columns `by`."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.commit_batch(batch, batch_id, Upsert(table, batch, by))

        return self.writer(df, table, "update", write_batch)

    def writer(
        self,
        df: DataFrame,
        table: Table,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a stream writer for `table`; `write_batch` must end by calling `commit_batch`."""
        self.store.create(table)
        return build_batch_writer(df, mode, self.checkpoint(table), write_batch)

    def commit_batch(self, batch: DataFrame, batch_id: int, *changes: Change) -> None:
        """Commit a micro-batch's changes, unless it is a replay of an already committed batch."""
        if not self.store.commit(*changes, label=get_batch_label(batch, batch_id)):
            drain_batch(batch)
