"""End-to-end tests that invoke the CLI as a scheduler would."""

import shlex

import pytest

from cellmeter import tables
from cellmeter.cli import main
from cellmeter.plans import antenna_health, billing, hourly, live, live_metrics, users
from cellmeter.store import JdbcStore
from tests.support import assert_same_rows, query_duckdb


@pytest.fixture
def cellmeter(spark, tiny_dir, tmp_path):
    """Return a CLI runner that expands {data} and {out} to the input and temp directories."""
    return lambda command: main(
        shlex.split(command.format(data=tiny_dir, out=tmp_path))
    )


@pytest.fixture
def check(tiny_dir):
    return lambda df, sql: assert_same_rows(df, query_duckdb(tiny_dir, sql))


def test_live_and_hourly_jobs_share_archive_and_database(
    spark, cellmeter, check, jdbc_url
):
    db_args = (
        f"--store '{jdbc_url}' --jdbc-option batchsize=500 --users-table subscribers"
    )
    cellmeter(f"provision {db_args} --users {{data}}/user_metadata.parquet")
    cellmeter(
        f"live {db_args} --messages {{data}}/device_messages.parquet --root {{out}} --once"
    )
    cellmeter(f"hourly {db_args} --archive {{out}}/data --hour 2022-12-08T19:25Z")

    store = JdbcStore(spark, jdbc_url)
    check(store.read(tables.LIVE_TOTALS), live.STREAMING_JOB_SQL)
    exceeded_sql = (
        f"FROM ({live.STREAM_TO_HOURLY_HANDOVER_SQL}) WHERE exceeded IS NOT NULL"
    )
    check(store.read(tables.EXCEEDED_QUOTAS), exceeded_sql)


def test_all_live_outputs_run_concurrently(configure, cellmeter, check, store):
    configure("spark.sql.shuffle.partitions", "2")
    cellmeter("provision --store {out}/tables --users {data}/user_metadata.parquet")
    cellmeter(
        "live --messages {data}/device_messages.parquet --root {out} --store {out}/tables --once"
        " --readings {data}/antenna_metrics.parquet --antennas {data}/antenna_metadata.parquet"
        " --archive complete --late keep --forget-after 86400 --max-clock-lead 3600 --also"
        " known-apps sliding-load hourly-rollup active-devices sessions running-totals"
        " device-state quota-alerts location-devices traffic-after-errors console"
    )
    expected = [
        (tables.LIVE_TOTALS, live.STREAMING_JOB_SQL),
        (tables.QUARANTINE, live.QUARANTINE_BAD_MESSAGES_SQL),
        (tables.KNOWN_APP_TOTALS, live_metrics.STREAM_ENRICHED_APP_BYTES_SQL),
        (tables.SLIDING_LOAD, live_metrics.STREAM_SLIDING_ANTENNA_LOAD_SQL),
        (tables.HOURLY_ROLLUP, live_metrics.STREAM_HOURLY_ROLLUP_SQL),
        (tables.SESSIONS, live_metrics.STREAM_DEVICE_SESSIONS_SQL),
        (tables.RUNNING_DEVICE_TOTALS, live_metrics.STREAM_USER_BYTES_UPSERT_SQL),
        (tables.DEVICE_STATE, live_metrics.STREAM_DEVICE_STATE_SQL),
        (tables.LIVE_LOCATION_DEVICES, live_metrics.STREAM_DEVICES_BY_LOCATION_SQL),
        (tables.TRAFFIC_AFTER_ERRORS, live_metrics.STREAM_TRAFFIC_AFTER_ERRORS_SQL),
    ]
    for table, sql in expected:
        check(store.read(table), sql)
    assert not store.read(tables.QUOTA_ALERTS).isEmpty()
    assert not store.read(tables.APP_ACTIVE_DEVICES).isEmpty()


def test_backfill_billing_corrections_and_publishing(
    capsys, spark, cellmeter, check, store
):
    cellmeter("provision --store {out}/tables --users {data}/user_metadata.parquet")
    backfill_command = (
        "backfill --store {out}/tables --archive {data}/traffic_archive.parquet"
    )
    with pytest.raises(SystemExit, match="listed more than once"):
        cellmeter(f"{backfill_command} --unique-users")
    cellmeter(backfill_command)
    cellmeter(
        "bill --store {out}/tables --month 2022-12-31 --tariffs {data}/tariffs.parquet"
    )
    december_sql = (
        f"FROM ({billing.MONTHLY_BILLING_RUN_SQL}) WHERE month = '2022-12-01'"
    )
    check(store.read(tables.INVOICES), f"{december_sql} AND status = 'billed'")
    check(store.read(tables.EXCEEDED_QUOTAS), billing.QUOTA_EXCEEDED_HOURLY_SQL)

    cellmeter(
        "merge-messages --store {out}/tables --messages {data}/device_messages.parquet"
        " --finished-before 2022-12-08T18:00Z"
    )
    cellmeter(
        "rebuild-totals --store {out}/tables --archive {data}/traffic_archive.parquet"
    )
    cellmeter("merge-users --store {out}/tables --updates {data}/user_updates.parquet")
    cellmeter(
        "publish --store {out}/tables --tables bytes user_metadata --to {out}/public"
    )

    paths = dict(line.split() for line in capsys.readouterr().out.splitlines())
    check(store.read(tables.CORRECTIONS), hourly.LATE_MESSAGE_CORRECTION_SQL)
    check(spark.read.parquet(paths["bytes"]), hourly.REBUILD_LIVE_TOTALS_SQL)
    check(spark.read.parquet(paths["user_metadata"]), users.USER_UPSERT_SQL)


def test_users_can_be_seeded_from_csv(cellmeter, store, tmp_path):
    synthetic_users_csv = (
        'id,name,email,quota\nd1,"Doe, ""Jo""",jo@example.com,5000\nd2,,,\n'
    )
    (tmp_path / "users.csv").write_text(synthetic_users_csv)
    cellmeter("provision --store {out}/tables --users {out}/users.csv")
    expected = [("d1", 'Doe, "Jo"', "jo@example.com", 5000), ("d2", None, None, None)]
    assert_same_rows(store.read(tables.USERS), expected)


def test_antenna_summaries(cellmeter, check, store):
    cellmeter(
        "summarize-antennas --store {out}/tables --readings {data}/antenna_metrics.parquet"
        " --antennas {data}/antenna_metadata.parquet"
    )
    check(
        store.read(tables.HOURLY_LOCATION_DEVICES),
        antenna_health.DEVICES_BY_LOCATION_HOURLY_SQL,
    )
    check(store.read(tables.MODEL_ERRORS), antenna_health.ANTENNA_ERRORS_BY_MODEL_SQL)
    check(store.read(tables.STATUS_PERCENT), antenna_health.ANTENNA_STATUS_PERCENT_SQL)


def test_report_accepts_options_and_writes_or_prints_results(
    capsys, spark, cellmeter, check, tmp_path
):
    cellmeter("report idle_users --data {data} --start 2022-12-08 --to {out}/idle")
    single_day_sql = users.IDLE_USERS_SQL.replace("2022-12-06", "2022-12-08")
    check(spark.read.parquet(f"{tmp_path}/idle"), single_day_sql)
    cellmeter("report quota_exceeded_hourly --data {data}")
    assert "has_exceeded" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["", "live", "report", "report quota_recommendations"]
)
def test_help_prints_usage(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert f"usage: cellmeter {command}" in capsys.readouterr().out
