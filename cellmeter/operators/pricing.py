"""Account invoicing based on the tariff in effect at the time of each charge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import utc_date, day_start
from cellmeter.operators.ordered import as_of_join
from cellmeter.operators.quota import is_over_quota, overage_bytes
from cellmeter.operators.skew import skew_aware_join
from cellmeter.schemas import ACCOUNT_KEY
from cellmeter.workspace import materialize

BILLED, UNPRICED = "billed", "unpriced"

_PRICE_UNITS_PER_CENT = 1_000_000


def get_offered_tiers(tariffs: DataFrame) -> DataFrame:
    """Return the distinct quotas (`tier`) in `tariffs`, excluding drafts (rows with nulls)."""
    return tariffs.dropna().select(F.col("quota").alias("tier")).distinct()


def compute_monthly_invoices(usage: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compute one invoice per account and UTC month from the output of `compute_hourly_usage`.

    The monthly fee is priced as of the start of the month. Overage bytes are priced as of the start
    of their hour, and the total overage charge is rounded down to whole cents. An amount with no
    effective tariff is null, and its invoice is marked `unpriced`.
    """
    month = F.trunc(utc_date("timestamp"), "month").alias("month")
    exceeded_hour = F.when(is_over_quota(), F.col("timestamp")).alias("hour")
    overages = usage.groupBy(*ACCOUNT_KEY, month, exceeded_hour).agg(
        F.sum(overage_bytes()).alias("bytes")
    )
    fee_item = F.struct(
        day_start("month").alias("timestamp"), F.lit(None).cast("bigint").alias("bytes")
    )
    overage_item = F.struct(F.col("hour").alias("timestamp"), "bytes")
    line_items = overages.select(
        *ACCOUNT_KEY, "month", F.inline(F.array(fee_item, overage_item))
    )
    billable_items = materialize(line_items.dropna(subset="timestamp"), "charges")
    charges = billable_items.withColumn("priced_by", F.struct("quota", "timestamp"))

    is_fee = F.col("bytes").isNull()
    price_units = F.coalesce(
        F.sum(F.col("bytes").cast("decimal(19, 0)") * F.col("byte_price")), F.lit(0)
    )
    units_per_cent = F.lit(_PRICE_UNITS_PER_CENT)
    cents = F.call_function(
        "div", price_units - F.pmod(price_units, units_per_cent), units_per_cent
    )
    all_priced = F.bool_and(is_fee | F.col("byte_price").isNotNull())
    total = F.col("fee_cents") + F.col("overage_cents")
    return (
        skew_aware_join(
            charges, _get_effective_tariffs(charges, tariffs), "priced_by", "left"
        )
        .groupBy(*ACCOUNT_KEY, "month")
        .agg(
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("overage_bytes"),
            F.max(F.when(is_fee, F.col("monthly_fee"))).alias("fee_cents"),
            F.when(all_priced, cents).alias("overage_cents"),
        )
        .withColumn("total_cents", total)
        .withColumn("status", F.when(total.isNull(), UNPRICED).otherwise(BILLED))
    )


def _get_effective_tariffs(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Look up the effective tariff for each distinct (quota, timestamp) in `charges`."""
    revisions = tariffs.dropna().select(
        "quota",
        F.col("valid_from").alias("timestamp"),
        "tariff_id",
        "monthly_fee",
        "byte_price",
    )
    lookup_keys = materialize(
        charges.select("quota", "timestamp").dropna().distinct(), "instants"
    )
    prices = as_of_join(lookup_keys, revisions, "quota", sums=[]).select(
        F.struct("quota", "timestamp").alias("priced_by"),
        "change.monthly_fee",
        "change.byte_price",
    )
    return materialize(prices, "prices")
