"""Plans for the hourly batch job, its aggregations, and corrections to stored totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.functions.clock import as_utc
from cellmeter.jobs.corrections import merge_messages, rebuild_totals
from cellmeter.jobs.hourly import HourlyJob
from cellmeter.jobs.publish import publish_tables
from cellmeter.jobs.users import merge_user_updates, provision
from cellmeter.operators.accounts import enrich_with_users
from cellmeter.operators.totals import compute_hourly_totals, reconcile_totals
from cellmeter.plans.common_sql import (
    ARCHIVED_CTE,
    DECODED_CTE,
    EVENT_USER_JOIN_CTE,
    UPDATED_USERS_CTE,
    USAGES_CTE,
    build_live_totals_cte,
)
from cellmeter.plans.scratch import create_scratch_store
from cellmeter.sources.dataset import Dataset
from cellmeter.store import Overwrite
from cellmeter.workspace import make_scratch_path

_RESULT_TABLES = (tables.HOURLY_TOTALS, tables.HOURLY_USAGE, tables.EXCEEDED_QUOTAS)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archived events from known devices with the user's name, email and quota.

    The basis for per-user analysis. Duplicate user ids produce one row per match.
    """
    dataset = Dataset(spark, data_dir)
    return enrich_with_users(dataset.events(), dataset.users())


ENRICH_EVENTS_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT timestamp, id, antenna_id, bytes, app, name, email, quota
FROM archived JOIN user_metadata USING (id)
"""


def antenna_bytes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes from known users per antenna and hour.

    Shows where in the network the billed traffic is carried.
    """
    dataset = Dataset(spark, data_dir)
    return compute_hourly_totals(dataset.events(), dataset.users(), ["antenna_id"])


ANTENNA_BYTES_HOURLY_SQL = f"""
WITH {EVENT_USER_JOIN_CTE}
SELECT hour_start AS timestamp, antenna_id AS id, sum(bytes)::BIGINT AS value,
    'antenna_bytes_total' AS type
FROM paired GROUP BY hour_start, antenna_id
"""


def app_bytes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes from known users per app and hour.

    Shows which apps the billed traffic comes from.
    """
    dataset = Dataset(spark, data_dir)
    return compute_hourly_totals(dataset.events(), dataset.users(), ["app"])


APP_BYTES_HOURLY_SQL = f"""
WITH {EVENT_USER_JOIN_CTE}
SELECT hour_start AS timestamp, app AS id, sum(bytes)::BIGINT AS value, 'app_bytes_total' AS type
FROM paired GROUP BY hour_start, app
"""


def hourly_batch_job(
    spark: SparkSession, data_dir: str, hour: str = "2022-12-08T14:25Z"
) -> DataFrame:
    """Run the hourly job for one hour and union its three output tables, labelled by `target`.

    A scheduler runs this job after every hour via `cellmeter hourly`.
    """
    dataset = Dataset(spark, data_dir)
    job = HourlyJob(create_scratch_store(spark), dataset.archive_path)
    job.run(hour, dataset.users())
    return _union_hourly_outputs(
        {table.name: job.store.read(table) for table in _RESULT_TABLES}
    )


HOURLY_BATCH_JOB_SQL = f"""
WITH {USAGES_CTE}
SELECT target, timestamp, type, id, value, email, usage, quota, exceeded
FROM (
    SELECT 'bytes_hourly' AS target, * FROM ({ANTENNA_BYTES_HOURLY_SQL})
    UNION ALL BY NAME SELECT 'bytes_hourly' AS target, * FROM ({APP_BYTES_HOURLY_SQL})
    UNION ALL BY NAME SELECT 'user_quota_limit' AS target, * FROM usages
    UNION ALL BY NAME
    SELECT 'exceed' AS target, *, 'has_exceeded' AS exceeded FROM usages WHERE quota < usage
)
WHERE timestamp = TIMESTAMP '2022-12-08 14:00:00'
"""


def hourly_batch_rerun(
    spark: SparkSession, data_dir: str, hour: str = "2022-12-08T14:00Z"
) -> DataFrame:
    """Process two hours, apply user updates, rerun the second hour and return exceeded quotas.

    A rerun after correcting the user table must overwrite that hour's results, not append to them.
    """
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    job = HourlyJob(store, dataset.archive_path)
    provision(store, dataset.users())
    users_df = store.read(tables.USERS)
    job.run(as_utc(hour) - timedelta(hours=1), users_df)
    job.run(hour, users_df)
    merge_user_updates(store, dataset.user_updates())
    job.run(hour, store.read(tables.USERS))
    return store.read(job.exceeded)


HOURLY_BATCH_RERUN_SQL = f"""
WITH {USAGES_CTE}, {UPDATED_USERS_CTE}
SELECT *, 'has_exceeded' AS exceeded
FROM (
    SELECT * FROM usages WHERE timestamp = TIMESTAMP '2022-12-08 13:00:00'
    UNION ALL
    SELECT email, sum(bytes)::BIGINT, quota, date_trunc('hour', timestamp) AS hour_start
    FROM archived JOIN updated_users USING (id)
    WHERE hour_start = TIMESTAMP '2022-12-08 14:00:00' GROUP BY ALL
)
WHERE quota < usage
"""


def hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly results for the whole archive and return a per-hour summary.

    Populates a new store, or catches up after an outage of the hourly job.
    """
    dataset = Dataset(spark, data_dir)
    job = HourlyJob(create_scratch_store(spark), dataset.archive_path)
    job.backfill(dataset.users())
    return job.summary()


HOURLY_BACKFILL_SQL = f"""
WITH {USAGES_CTE},
archived_hours AS (
    SELECT date_trunc('hour', timestamp) AS timestamp, count(*) AS events
    FROM archived WHERE timestamp IS NOT NULL GROUP BY 1
),
totals AS (
    SELECT hour_start AS timestamp, count(DISTINCT [antenna_id]) AS antenna_rows,
        count(DISTINCT [app]) AS app_rows, sum(bytes)::BIGINT AS total_bytes
    FROM paired GROUP BY 1
),
accounts AS (
    SELECT timestamp, count(*) AS usage_rows, count(*) FILTER (quota < usage) AS exceed_rows
    FROM usages GROUP BY 1
)
SELECT timestamp, events, coalesce(antenna_rows, 0) AS antenna_rows,
    coalesce(app_rows, 0) AS app_rows, coalesce(usage_rows, 0) AS usage_rows,
    coalesce(exceed_rows, 0) AS exceed_rows, total_bytes
FROM archived_hours LEFT JOIN totals USING (timestamp) LEFT JOIN accounts USING (timestamp)
"""


def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly results, apply user updates, republish and read the output back by path.

    Downstream tools need plain Parquet with no stale rows from the first publish.
    """
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    job = HourlyJob(store, dataset.archive_path)
    output_root = make_scratch_path(spark, "published")
    provision(store, dataset.users())
    job.rebuild(store.read(tables.USERS))
    publish_tables(store, _RESULT_TABLES, output_root)
    merge_user_updates(store, dataset.user_updates())
    job.rebuild(store.read(tables.USERS))
    paths = publish_tables(store, _RESULT_TABLES, output_root)
    return _union_hourly_outputs(
        {name: spark.read.parquet(path) for name, path in paths.items()}
    )


PUBLISH_RESULT_TABLES_SQL = f"""
WITH {ARCHIVED_CTE}, {UPDATED_USERS_CTE},
known AS (
    SELECT * REPLACE (date_trunc('hour', timestamp) AS timestamp)
    FROM archived JOIN updated_users USING (id) WHERE timestamp IS NOT NULL
),
usages AS (SELECT timestamp, email, quota, sum(bytes)::BIGINT AS usage FROM known GROUP BY ALL)
SELECT target, timestamp, type, id, value, email, usage, quota, exceeded
FROM (
    SELECT 'bytes_hourly' AS target, timestamp, type, id, sum(bytes)::BIGINT AS value
    FROM (
        SELECT timestamp, 'antenna_bytes_total' AS type, antenna_id AS id, bytes FROM known
        UNION ALL SELECT timestamp, 'app_bytes_total', app, bytes FROM known
    ) GROUP BY ALL
    UNION ALL BY NAME SELECT 'user_quota_limit' AS target, * FROM usages
    UNION ALL BY NAME
    SELECT 'exceed' AS target, *, 'has_exceeded' AS exceeded FROM usages WHERE quota < usage
)
"""


def rebuild_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live 30-second totals from the full archive, including late events.

    Repairs the live table after an outage or once late data has arrived.
    """
    store = create_scratch_store(spark)
    rebuild_totals(store, Dataset(spark, data_dir).events())
    return store.read(tables.LIVE_TOTALS)


REBUILD_LIVE_TOTALS_SQL = (
    f"WITH {ARCHIVED_CTE}, {build_live_totals_cte('archived')} SELECT * FROM totals"
)


def late_message_correction(
    spark: SparkSession, data_dir: str, finished_before: str = "2022-12-08T18:00Z"
) -> DataFrame:
    """Merge topic messages into the archive's hourly totals and return corrections to closed hours.

    Tells downstream consumers that totals they have already read have changed.
    """
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    store.commit(
        Overwrite(
            tables.HOURLY_TOTALS,
            compute_hourly_totals(dataset.events(), dataset.users()),
        )
    )
    merge_messages(
        store,
        dataset.messages(),
        dataset.users(),
        as_utc(finished_before),
        quota_tables=None,
    )
    return store.read(tables.CORRECTIONS)


LATE_MESSAGE_CORRECTION_SQL = f"""
WITH {ARCHIVED_CTE}, {DECODED_CTE},
known AS (
    SELECT date_trunc('hour', timestamp) AS timestamp, antenna_id, app, bytes, fresh
    FROM (
        SELECT *, false AS fresh FROM archived
        UNION ALL SELECT timestamp, id, antenna_id, bytes, app, true FROM decoded
    ) JOIN user_metadata USING (id)
)
SELECT timestamp, id, type, (sum(bytes) FILTER (NOT fresh))::BIGINT AS old_value,
    sum(bytes)::BIGINT AS value
FROM (
    SELECT *, antenna_id AS id, 'antenna_bytes_total' AS type FROM known
    UNION ALL SELECT *, app, 'app_bytes_total' FROM known
)
WHERE timestamp < TIMESTAMP '2022-12-08 18:00:00'
GROUP BY timestamp, id, type HAVING bool_or(fresh)
"""


def live_hourly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each antenna's live and hourly totals.

    Any difference not explained by unknown devices or duplicate user rows indicates data loss.
    """
    dataset = Dataset(spark, data_dir)
    return reconcile_totals(dataset.events(), dataset.users())


LIVE_HOURLY_RECONCILIATION_SQL = f"""
WITH {ARCHIVED_CTE},
matched AS (
    SELECT antenna_id, date_trunc('hour', timestamp) AS timestamp, coalesce(bytes, 0) AS bytes,
        (SELECT count(*) FROM user_metadata WHERE id = archived.id) AS matches
    FROM archived WHERE timestamp IS NOT NULL
)
SELECT antenna_id, timestamp, sum(bytes)::BIGINT AS live_bytes,
    sum(bytes * matches)::BIGINT AS hourly_bytes,
    sum(if(matches = 0, bytes, 0))::BIGINT AS unknown_bytes,
    sum(if(matches > 1, bytes * (matches - 1), 0))::BIGINT AS multiplied_bytes
FROM matched GROUP BY ALL
"""


def _union_hourly_outputs(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    totals_df, usage_df, exceeded_df = (
        df.withColumn("target", F.lit(name)) for name, df in dfs_by_table.items()
    )
    return (
        totals_df.unionByName(usage_df, allowMissingColumns=True)
        .unionByName(exceeded_df, allowMissingColumns=True)
        .select(
            "target",
            "timestamp",
            "type",
            "id",
            "value",
            "email",
            "usage",
            "quota",
            "exceeded",
        )
    )
