"""Table store backed by a relational database such as PostgreSQL.

Spark's JDBC writer commits each partition separately, so a failure can leave a partial write.
Executors therefore write to staging tables, and a single transaction moves the rows to the target
tables. The target tables have no extra columns and can be queried with plain SQL.
"""

import itertools
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cellmeter.functions.clock import HOUR
from cellmeter.schemas import STRING, TIMESTAMP, build_schema
from cellmeter.store.base import (
    Change,
    Overwrite,
    ReplacePeriods,
    Table,
    TableStore,
    Upsert,
)
from cellmeter.workspace import cached

_COMMIT_LOG_TABLE = Table("cellmeter_commits", build_schema(commit_id=STRING))

# Databases where Spark stores strings as CLOBs, which cannot be compared without a cast.
_CLOB_DATABASES = ("jdbc:db2:", "jdbc:derby:")
_MAX_CAST_LENGTH = 32_672


class JdbcStore(TableStore):
    """A table store accessed through JDBC.

    `options` are passed to Spark's JDBC source and to the connection (`user`, `password`,
    `batchsize`, `numPartitions` to limit write connections, ...). Tables with an `id` column, such
    as the user table, are read in parallel by `read_tasks` tasks, partitioned by UUID range.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        read_tasks: int = 1,
    ):
        super().__init__(spark)
        self._url = url
        self._read_tasks = read_tasks
        self._text_is_clob = url.startswith(_CLOB_DATABASES)
        self._options = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "pushDownPredicate": "false" if self._text_is_clob else "true",
            **(options or {}),
        }

    def create(self, table: Table) -> None:
        self._write(table.empty(self.spark), table.name, "ignore")
        table.check(self._scan(table).schema)

    def table(self, name: str) -> Table:
        return Table(name, self._scan(Table(name, build_schema())).schema)

    def read(self, table: Table) -> DataFrame:
        return table.conform(self._scan(table))

    def read_hours(self, table: Table, hours: Collection[int | None]) -> DataFrame:
        df = super().read_hours(table, hours)
        if not hours or None in hours or table.schema[table.time].dataType != TIMESTAMP:
            return df
        # Unlike the filter on a list of hours, a range predicate is pushed down to the database.
        start, end = (
            F.timestamp_seconds(F.lit(h * HOUR)) for h in (min(hours), max(hours) + 1)
        )
        return df.filter(F.col(table.time).between(start, end))

    def _apply(self, changes: Sequence[Change], commit_id: str) -> bool:
        self._create_ledger()
        with self._transaction() as jdbc_statement:
            query = f"SELECT 1 FROM {_COMMIT_LOG_TABLE.name} WHERE \"commit_id\" = '{commit_id}'"
            if jdbc_statement.executeQuery(query).next():
                return False
        with ExitStack() as cleanup:
            statements = [
                f"INSERT INTO {_COMMIT_LOG_TABLE.name} VALUES ('{commit_id}')"
            ]
            for change in changes:
                statements += self._prepare(change, cleanup)
            self._execute(*statements)
        return True

    def _prepare(self, change: Change, cleanup: ExitStack) -> list[str]:
        """Stage the rows of a change and return the SQL statements that apply it."""
        table = change.table
        staging = self._stage(change.rows, cleanup)
        columns = ", ".join(f'"{name}"' for name in table.schema.names)
        insert_sql = (
            f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging}"
        )
        if isinstance(change, Overwrite):
            return [f"DELETE FROM {table.name}", insert_sql]
        if isinstance(change, ReplacePeriods):
            period_staging = self._stage(
                table.starts_of(self.spark, change.hours), cleanup
            )
            return [*self._delete_keys(table, [table.time], period_staging), insert_sql]
        if isinstance(change, Upsert):
            keys = (change.rows if change.scope is None else change.scope).select(
                *change.by
            )
            self._check_keys(keys)
            if change.scope is not None:
                staging = self._stage(keys, cleanup)
            return [*self._delete_keys(table, change.by, staging), insert_sql]
        return [insert_sql]

    def _check_keys(self, keys: DataFrame) -> None:
        """Reject string keys that the database would truncate when comparing them."""
        lengths = [
            F.octet_length(name) for name, dtype in keys.dtypes if dtype == "string"
        ]
        if self._text_is_clob and lengths:
            if not keys.filter(
                F.greatest(F.lit(0), *lengths) > _MAX_CAST_LENGTH
            ).isEmpty():
                raise ValueError(
                    f"this database cannot compare keys of over {_MAX_CAST_LENGTH} bytes"
                )

    def _stage(self, df: DataFrame, cleanup: ExitStack) -> str:
        """Write `df` to a new staging table and return its name; `cleanup` drops it on exit."""
        staging = Table(f"cellmeter_stage_{uuid.uuid4().hex}", df.schema)
        self._write(staging.empty(self.spark), staging.name, "errorifexists")
        cleanup.callback(self._execute, f"DROP TABLE {staging.name}")
        cleanup.enter_context(cached(df))
        self._write(df, staging.name, "append")
        # A task that is lost just after committing is retried and stages duplicate rows.
        with self._transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(
                f"SELECT COUNT(*) FROM {staging.name}"
            )
            result_set.next()
            staged_count = result_set.getLong(1)
        if staged_count != df.count():
            raise RuntimeError(
                "a retried task staged its rows twice; nothing was committed"
            )
        return staging.name

    def _delete_keys(
        self, table: Table, by: Sequence[str], staging: str
    ) -> Iterator[str]:
        """Yield a DELETE per pattern of null key columns, so each can use a hash join or index."""
        for null_flags in itertools.product((False, True), repeat=len(by)):
            predicate = " AND ".join(
                self._match(table.schema[name], table.name, staging, is_null)
                for name, is_null in zip(by, null_flags, strict=True)
            )
            yield f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {predicate})"

    def _match(
        self, column: StructField, target: str, staging: str, is_null: bool
    ) -> str:
        operands = [f'{table}."{column.name}"' for table in (target, staging)]
        if is_null:
            return " AND ".join(f"{operand} IS NULL" for operand in operands)
        if isinstance(column.dataType, StringType):
            # Some databases ignore trailing spaces when comparing strings.
            same_length = " = ".join(f"LENGTH({operand})" for operand in operands)
            return (
                f"{same_length} AND {' = '.join(map(self._comparable_text, operands))}"
            )
        return " = ".join(operands)

    def _comparable_text(self, column: str) -> str:
        return (
            f"CAST({column} AS VARCHAR({_MAX_CAST_LENGTH}))"
            if self._text_is_clob
            else column
        )

    def _create_ledger(self) -> None:
        empty_df = _COMMIT_LOG_TABLE.empty(self.spark)
        self._write(
            empty_df,
            _COMMIT_LOG_TABLE.name,
            "ignore",
            createTableColumnTypes="commit_id VARCHAR(999)",
        )

    def _scan(self, table: Table) -> DataFrame:
        predicates = None
        if self._read_tasks > 1 and "id" in table.schema.names:
            predicates = _build_uuid_predicates(
                self._comparable_text('"id"'), self._read_tasks
            )
        reader = self.spark.read
        return reader.jdbc(
            self._url, table.name, predicates=predicates, properties=self._options
        )

    def _write(self, df: DataFrame, table_name: str, mode: str, **options: str) -> None:
        df.write.jdbc(self._url, table_name, mode, {**self._options, **options})

    def _execute(self, *statements: str) -> None:
        with self._transaction() as jdbc_statement:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a `java.sql.Statement` in a transaction; commit on success, roll back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _build_uuid_predicates(column: str, num_partitions: int) -> list[str]:
    """Build two or more range predicates that evenly partition a table by a UUID string column.

    Every row matches exactly one predicate, even if its value is null or not a valid UUID.
    """
    bounds = [
        f"'{0x10000 * i // num_partitions:04x}'" for i in range(1, num_partitions)
    ]
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *(
            f"{column} >= {low} AND {column} < {high}"
            for low, high in itertools.pairwise(bounds)
        ),
        f"{column} >= {bounds[-1]}",
    ]
