"""Usage and quota reports over the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs.billing import bill_months
from cellmeter.operators import quota
from cellmeter.operators.pricing import get_offered_tiers
from cellmeter.plans.common_sql import (
    ARCHIVED_CTE,
    EVENT_USER_JOIN_CTE,
    REVISIONS_CTE,
    UPDATES_CTE,
    USAGES_CTE,
)
from cellmeter.plans.scratch import create_scratch_store
from cellmeter.sources.dataset import Dataset


def user_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hourly usage and quota.

    This is the basis for all billing. An account is identified by (email, quota).
    """
    data = Dataset(spark, data_dir)
    return quota.compute_hourly_usage(data.events(), data.users())


USER_USAGE_HOURLY_SQL = f"WITH {USAGES_CTE} SELECT * FROM usages"


def quota_exceeded_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which each account exceeded its quota.

    Identifies accounts to notify or charge. Usage equal to the quota does not exceed it.
    """
    return quota.filter_exceeded_quotas(user_usage_hourly(spark, data_dir))


QUOTA_EXCEEDED_HOURLY_SQL = f"""
WITH {USAGES_CTE} SELECT *, 'has_exceeded' AS exceeded FROM usages WHERE quota < usage
"""


def quota_exceeded_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exceeded quotas using each device's account as of the event time.

    Prevents a later change of plan or owner from being applied retroactively.
    """
    data = Dataset(spark, data_dir)
    usage = quota.compute_hourly_usage_as_of(
        data.events(), data.users(), data.user_updates()
    )
    return quota.filter_exceeded_quotas(usage)


QUOTA_EXCEEDED_AS_OF_SQL = f"""
WITH {ARCHIVED_CTE}, {UPDATES_CTE},
changes AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
),
dated AS (
    SELECT timed.id, timestamp, bytes, deleted, email, quota
    FROM (SELECT * FROM archived WHERE timestamp IS NOT NULL) AS timed
    ASOF LEFT JOIN changes ON timed.id = changes.id AND timestamp >= changed_at
),
billed AS (
    SELECT timestamp, bytes, email, quota FROM dated WHERE NOT deleted
    UNION ALL
    SELECT timestamp, bytes, users.email, users.quota
    FROM dated JOIN user_metadata AS users USING (id) WHERE deleted IS NULL
)
SELECT email, sum(bytes)::BIGINT AS usage, quota, date_trunc('hour', timestamp) AS timestamp,
    'has_exceeded' AS exceeded
FROM billed GROUP BY 1, 3, 4 HAVING quota < usage
"""


def quota_crossing_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time at which an account first exceeded its quota in each over-quota hour.

    Helps resolve overage disputes and shows when a warning was due.
    """
    data = Dataset(spark, data_dir)
    return quota.find_quota_crossing_times(data.events(), data.users())


QUOTA_CROSSING_MOMENT_SQL = f"""
WITH {EVENT_USER_JOIN_CTE},
running AS (
    SELECT *, sum(bytes) OVER (PARTITION BY email, quota, hour_start ORDER BY timestamp) AS so_far
    FROM paired WHERE bytes IS NOT NULL
)
SELECT email, sum(bytes)::BIGINT AS usage, quota, hour_start AS timestamp,
    min(running.timestamp) FILTER (so_far > quota) AS crossed_at,
    (arg_min(so_far, running.timestamp) FILTER (so_far > quota))::BIGINT AS usage_at_crossing
FROM running GROUP BY email, quota, hour_start HAVING quota < usage
"""


def quota_exceeded_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's streaks of consecutive over-quota hours.

    Distinguishes one-off bursts from sustained overuse.
    """
    return quota.find_exceeded_streaks(user_usage_hourly(spark, data_dir))


QUOTA_EXCEEDED_STREAKS_SQL = f"""
WITH {USAGES_CTE},
marked AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY email, quota ORDER BY timestamp)
        IS DISTINCT FROM timestamp - INTERVAL 1 HOUR AS begins
    FROM usages WHERE quota < usage
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY email, quota ORDER BY timestamp) AS streak
    FROM marked
)
SELECT email, quota, min(timestamp) AS first_hour, max(timestamp) AS last_hour, count(*) AS hours,
    sum(usage - quota)::BIGINT AS overage_bytes
FROM numbered GROUP BY email, quota, streak
"""


def monthly_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's monthly statement: total and peak hourly usage, overage hours and bytes.

    Provides the usage figures for invoicing.
    """
    data = Dataset(spark, data_dir)
    return quota.compute_monthly_statements(data.events(), data.users())


MONTHLY_USAGE_STATEMENT_SQL = f"""
WITH {EVENT_USER_JOIN_CTE},
account_hours AS (
    SELECT email, quota, hour_start, sum(bytes) AS used, list(DISTINCT id) AS ids
    FROM paired GROUP BY ALL
)
SELECT email, quota, date_trunc('month', hour_start)::DATE AS month, sum(used)::BIGINT AS usage,
    max(used)::BIGINT AS peak_usage, len(list_distinct(flatten(list(ids)))) AS devices,
    count(*) AS active_hours, count(*) FILTER (quota < used) AS exceeded_hours,
    sum(if(quota < used, used - quota, 0))::BIGINT AS overage_bytes
FROM account_hours GROUP BY 1, 2, 3
"""


def monthly_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run billing for every account and month, and return both billed and unpriced invoices.

    An invoice is the tier's monthly fee plus overage, each priced at the rate then in effect.
    """
    store = create_scratch_store(spark)
    bill_months(
        store, user_usage_hourly(spark, data_dir), Dataset(spark, data_dir).tariffs()
    )
    return store.read(tables.INVOICES).union(store.read(tables.UNPRICED_INVOICES))


MONTHLY_BILLING_RUN_SQL = f"""
WITH {USAGES_CTE}, {REVISIONS_CTE},
prices AS (
    SELECT quota AS tier, valid_from, monthly_fee, byte_price FROM revisions
    QUALIFY row_number() OVER (PARTITION BY quota, valid_from ORDER BY tariff_id DESC) = 1
),
hours AS (SELECT *, if(quota < usage, usage - quota, 0)::HUGEINT AS excess FROM usages),
months AS (
    SELECT email, quota, date_trunc('month', timestamp)::TIMESTAMP AS first_day,
        sum(excess)::BIGINT AS overage_bytes, sum(excess * coalesce(byte_price, 0)) AS units,
        bool_and(excess = 0 OR byte_price IS NOT NULL) AS priced
    FROM hours ASOF LEFT JOIN prices ON quota = tier AND timestamp >= valid_from GROUP BY 1, 2, 3
)
SELECT email, quota, first_day::DATE AS month, overage_bytes, monthly_fee AS fee_cents,
    if(priced, units // 1000000 - (units % 1000000 < 0)::INT, NULL)::BIGINT AS overage_cents,
    fee_cents + overage_cents AS total_cents,
    if(total_cents IS NULL, 'unpriced', 'billed') AS status
FROM months ASOF LEFT JOIN prices ON quota = tier AND first_day >= valid_from
"""


def quota_tier_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p95 usage of each quota tier, and how often it is exceeded.

    A tier that is frequently exceeded or underused should be resized.
    """
    return quota.compute_tier_utilization(user_usage_hourly(spark, data_dir))


QUOTA_TIER_UTILIZATION_SQL = f"""
WITH {USAGES_CTE}
SELECT quota, count(DISTINCT [email]) AS accounts, count(*) AS account_hours,
    avg((quota < usage)::INT) AS exceeded_share,
    list(usage ORDER BY usage)[(count(*) + 1) // 2] AS median_usage,
    list(usage ORDER BY usage)[(95 * count(*) + 99) // 100] AS p95_usage
FROM usages WHERE quota IS NOT NULL AND usage IS NOT NULL GROUP BY quota
"""


def quota_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the smallest offered quota that covers each account's p95 hourly usage.

    Gives sales a specific upgrade or downgrade to offer.
    """
    tiers = get_offered_tiers(Dataset(spark, data_dir).tariffs())
    return quota.recommend_quotas(user_usage_hourly(spark, data_dir), tiers)


QUOTA_RECOMMENDATIONS_SQL = f"""
WITH {USAGES_CTE},
{REVISIONS_CTE},
tiers AS (SELECT quota AS tier FROM revisions),
accounts AS (
    SELECT email, quota, count(*) AS active_hours,
        count(*) FILTER (quota < usage) AS exceeded_hours, list(usage ORDER BY usage) AS used
    FROM usages WHERE usage IS NOT NULL GROUP BY email, quota
),
advised AS (
    SELECT *, (SELECT min(tier) FROM tiers WHERE tier >= used[(95 * active_hours + 99) // 100])
        AS recommended_quota
    FROM accounts
)
SELECT * EXCLUDE (used),
    if(recommended_quota IS NULL, NULL, len([x FOR x IN used IF x > recommended_quota]))
        AS hours_left_over
FROM advised
"""


def overage_top_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account's top app by bytes for each over-quota hour.

    Lets an overage notice include the cause.
    """
    data = Dataset(spark, data_dir)
    return quota.find_top_overage_apps(data.events(), data.users())


OVERAGE_TOP_APP_SQL = f"""
WITH {EVENT_USER_JOIN_CTE},
by_app AS (
    SELECT email, quota, hour_start, app, sum(bytes)::BIGINT AS used
    FROM paired WHERE bytes IS NOT NULL GROUP BY ALL
)
SELECT email, (sum(used) OVER account_hour)::BIGINT AS usage, quota, hour_start AS timestamp,
    app AS top_app, used AS top_app_bytes, count(*) OVER account_hour AS apps
FROM by_app
WINDOW account_hour AS (PARTITION BY email, quota, hour_start)
QUALIFY row_number() OVER (account_hour ORDER BY used DESC, app NULLS LAST) = 1 AND quota < usage
"""


def rolling_hour_peak_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's peak usage over a rolling 60-minute window.

    Shows the accounts that stay within their quota only because it resets on the hour.
    """
    data = Dataset(spark, data_dir)
    return quota.compute_rolling_peaks(data.events(), data.users())


ROLLING_HOUR_PEAK_USAGE_SQL = f"""
WITH {EVENT_USER_JOIN_CTE},
rolling AS (
    SELECT email, quota, timestamp, sum(bytes) OVER (
        PARTITION BY email, quota ORDER BY epoch_us(timestamp)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS used
    FROM paired WHERE bytes IS NOT NULL
)
SELECT email, quota, used::BIGINT AS peak_usage, timestamp AS peak_at,
    coalesce(quota < used, false) AS over_quota
FROM rolling
QUALIFY row_number() OVER (PARTITION BY email, quota ORDER BY used DESC, timestamp) = 1
"""
