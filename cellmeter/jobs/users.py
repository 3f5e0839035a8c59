"""Jobs that provision a store and maintain its user table."""

from pyspark.sql import DataFrame

from cellmeter import tables
from cellmeter.operators.users import (
    build_account_history,
    get_updated_ids,
    get_updated_users,
)
from cellmeter.store import Overwrite, Table, TableStore, Upsert


def provision(store: TableStore, users: DataFrame, table: Table = tables.USERS) -> None:
    """Create the four result tables if missing and overwrite the user table with `users`.

    Idempotent: rerunning does not duplicate users or modify existing results.
    """
    for result_table in (
        tables.LIVE_TOTALS,
        tables.HOURLY_TOTALS,
        tables.HOURLY_USAGE,
        tables.EXCEEDED_QUOTAS,
    ):
        store.create(result_table)
    store.commit(Overwrite(table, users))


def merge_user_updates(
    store: TableStore, updates: DataFrame, table: Table = tables.USERS
) -> None:
    """Upsert or delete users according to the latest update for each id."""
    store.commit(
        Upsert(
            table, get_updated_users(updates), by=["id"], scope=get_updated_ids(updates)
        )
    )


def store_account_history(
    store: TableStore, users: DataFrame, updates: DataFrame
) -> None:
    """Rebuild the history table from the initial user snapshot and the full change log."""
    store.commit(Overwrite(tables.USER_HISTORY, build_account_history(users, updates)))
