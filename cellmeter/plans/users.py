"""Query plans for loading, updating and validating the user table."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.functions.clock import as_utc
from cellmeter.jobs.users import merge_user_updates, provision, store_account_history
from cellmeter.operators.users import (
    find_duplicate_ids,
    find_idle_devices,
    group_linked_devices,
    find_unknown_devices,
)
from cellmeter.plans.common_sql import ARCHIVED_CTE, UPDATED_USERS_CTE, UPDATES_CTE
from cellmeter.plans.scratch import create_scratch_store
from cellmeter.sources.dataset import Dataset


def user_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a store twice to simulate a retried deployment, and return the user table."""
    users = Dataset(spark, data_dir).users()
    store = create_scratch_store(spark)
    provision(store, users)
    provision(store, users)
    return store.read(tables.USERS)


USER_TABLE_LOAD_SQL = "SELECT id, name, email, quota FROM user_metadata"


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored user table and return the result.

    Keeps the table up to date without a full reload.
    """
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    provision(store, dataset.users())
    merge_user_updates(store, dataset.user_updates())
    return store.read(tables.USERS)


USER_UPSERT_SQL = f"WITH {UPDATED_USERS_CTE} SELECT * FROM updated_users"


def user_quota_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's email and quota history with validity intervals (SCD Type 2).

    Provides an audit trail for past bills.
    """
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    store_account_history(store, dataset.users(), dataset.user_updates())
    return store.read(tables.USER_HISTORY)


USER_QUOTA_HISTORY_SQL = f"""
WITH {UPDATES_CTE},
spells AS (
    SELECT DISTINCT id, email, quota, NULL::TIMESTAMP AS valid_from
    FROM user_metadata WHERE id IS NOT NULL
    UNION ALL
    SELECT id, email, quota, changed_at FROM updates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
        AND NOT deleted
)
SELECT *, (
    SELECT min(changed_at) FROM updates
    WHERE id = spells.id AND (valid_from IS NULL OR changed_at > valid_from)
) AS valid_to
FROM spells
"""


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids that are listed more than once, and so multiply every hourly total.

    `conflicting` marks those that need a decision, as their rows name different accounts.
    """
    return find_duplicate_ids(Dataset(spark, data_dir).users())


DUPLICATE_USER_IDS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT row(name, email, quota)) AS variants,
    count(DISTINCT row(email, quota)) > 1 AS conflicting
FROM user_metadata WHERE id IS NOT NULL GROUP BY id HAVING copies > 1
"""


def unknown_device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic that the hourly job excludes because the device id matches no user.

    This traffic is unbilled and indicates missing registrations, misspelt ids or intruders.
    """
    dataset = Dataset(spark, data_dir)
    return find_unknown_devices(dataset.events(), dataset.users())


UNKNOWN_DEVICE_TRAFFIC_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT id, count(*) AS events, sum(bytes)::BIGINT AS total_bytes, min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM archived ANTI JOIN user_metadata USING (id) GROUP BY id
"""


def idle_users(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-12-06",
    end: str = "2022-12-09",
) -> DataFrame:
    """Return registered devices with no events in [start, end), and when each was last seen.

    Inactivity is an early indicator of customer churn or device failure.
    """
    dataset = Dataset(spark, data_dir)
    return find_idle_devices(
        dataset.events(), dataset.users(), as_utc(start), as_utc(end)
    )


IDLE_USERS_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT DISTINCT id, email, quota, (
    SELECT max(timestamp) FROM archived WHERE id = users.id AND timestamp < DATE '2022-12-06'
) AS last_seen
FROM user_metadata AS users
WHERE id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM archived
    WHERE id = users.id AND timestamp >= DATE '2022-12-06' AND timestamp < DATE '2022-12-09'
)
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of devices linked by shared emails, with their traffic.

    Identifies households and fleets that span multiple accounts.
    """
    dataset = Dataset(spark, data_dir)
    return group_linked_devices(dataset.users(), dataset.events())


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT one.id, other.id AS other_id
    FROM user_metadata AS one JOIN user_metadata AS other USING (email)
    WHERE trim(email, ' ') <> '' AND other.id IS NOT NULL
),
reachable AS (
    SELECT id, id AS reached FROM user_metadata WHERE id IS NOT NULL
    UNION SELECT reachable.id, other_id FROM reachable JOIN links ON reached = links.id
),
members AS (SELECT id, min(reached) AS group_id FROM reachable GROUP BY id),
traffic AS (SELECT id, sum(bytes) AS bytes FROM traffic_archive GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(bytes) OVER (PARTITION BY group_id), 0)::BIGINT AS group_bytes
FROM members LEFT JOIN traffic USING (id)
"""
