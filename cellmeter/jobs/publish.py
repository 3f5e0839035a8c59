"""Export tables as plain Parquet for consumers that do not use the table store."""

from collections.abc import Sequence
from functools import partial

from cellmeter.files import VersionedDataset
from cellmeter.session import run_concurrently
from cellmeter.store import Table, TableStore

# Ids and emails repeat every hour. Parquet's default dictionary page fits only about 25,000 of
# them, after which the writer falls back to plain encoding.
_PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(32 * 2**20)}


def publish_tables(
    store: TableStore, tables: Sequence[Table], root: str
) -> dict[str, str]:
    """Write a new snapshot of each table under `<root>/<name>` and return the paths by name.

    Each path is a plain Parquet directory with only the table's own columns and current rows. Rows
    are clustered by hour so that readers can skip files when filtering on time.
    """
    paths = {
        t.name: VersionedDataset(store.spark, f"{root}/{t.name}").next_path()
        for t in tables
    }

    def write_table(table: Table) -> None:
        df = store.read(table)
        if table.time:
            df = df.repartitionByRange(table.time, *df.drop(table.time).columns)
            df = df.sortWithinPartitions(table.time)
        df.write.options(**_PARQUET_OPTIONS).parquet(paths[table.name])

    run_concurrently(store.spark, [partial(write_table, table) for table in tables])
    return paths
