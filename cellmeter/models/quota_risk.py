"""Early prediction of which accounts will exceed their hourly quota."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import HOUR, MINUTE, in_period
from cellmeter.models.classifier import fit_predict_probability
from cellmeter.operators.accounts import attribute_hourly_bytes
from cellmeter.operators.quota import ACCOUNT_HOUR_KEY, is_over_quota
from cellmeter.schemas import ACCOUNT_KEY
from cellmeter.workspace import materialize


def predict_quota_risk(
    events: DataFrame,
    users: DataFrame,
    train_cutoff: datetime,
    observed_minutes: int = 15,
) -> DataFrame:
    """Predict the `probability` of exceeding quota for account-hours from `train_cutoff` onward.

    A sample is an hour in which an account with a positive quota has traffic (`early_usage`) in the
    first `observed_minutes` but is not yet over quota. `actual` is the label. The model is trained
    on samples before the cutoff. Features use only those minutes and the account's previous hours.
    """
    samples = materialize(
        _build_features(events, users, observed_minutes), "quota-cases"
    )
    utilization = F.greatest(F.col("early_usage") / F.col("quota"), F.lit(0.0))
    features = {
        "used": utilization,
        "log_used": F.log(utilization + 0.001),
        "still_active": (F.col("last_minute") == observed_minutes - 1).cast("double"),
        "past_odds": F.log((F.col("past_exceeded") + 0.5) / (F.col("past_within") + 2)),
    }
    is_train = in_period("timestamp", None, train_cutoff)
    scored = fit_predict_probability(
        samples.filter(is_train), samples.filter(~is_train), features
    )
    return scored.select(*ACCOUNT_HOUR_KEY, "early_usage", "actual", "probability")


def _build_features(
    events: DataFrame, users: DataFrame, observed_minutes: int
) -> DataFrame:
    minute = F.floor(F.pmod(F.unix_seconds("timestamp"), F.lit(HOUR)) / MINUTE)
    tagged_events = events.withColumn(
        "early_minute", F.when(minute < observed_minutes, minute)
    )
    history_window = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        attribute_hourly_bytes(
            tagged_events, users.filter(F.col("quota") > 0), ["early_minute"]
        )
        .groupBy(*ACCOUNT_HOUR_KEY)
        .agg(
            F.sum("bytes").alias("usage"),
            F.sum(F.when(F.col("early_minute").isNotNull(), F.col("bytes"))).alias(
                "early_usage"
            ),
            F.max("early_minute").alias("last_minute"),
        )
        .withColumn("actual", is_over_quota())
        .withColumns(
            {
                "past_exceeded": F.count_if("actual").over(history_window),
                "past_within": F.count_if(~F.col("actual")).over(history_window),
            }
        )
        .filter(~is_over_quota("early_usage"))
    )
