"""Storage backends for result tables: a Parquet directory or a JDBC database."""

from cellmeter.store.base import (
    Append,
    Change,
    Overwrite,
    ReplacePeriods,
    SchemaMismatch,
    Table,
    TableStore,
    Upsert,
)
from cellmeter.store.jdbc import JdbcStore
from cellmeter.store.parquet import ParquetStore

__all__ = [
    "Append",
    "Change",
    "JdbcStore",
    "Overwrite",
    "ParquetStore",
    "ReplacePeriods",
    "SchemaMismatch",
    "Table",
    "TableStore",
    "Upsert",
]
