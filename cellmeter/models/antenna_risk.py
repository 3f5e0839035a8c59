"""Next-hour error prediction for currently healthy antennas."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import HOUR, hour_start, in_period, time_bucket_index
from cellmeter.models.classifier import fit_predict_probability
from cellmeter.operators.antenna_health import ERROR, filter_status_readings
from cellmeter.workspace import materialize


def predict_error_risk(
    readings: DataFrame,
    antennas: DataFrame,
    start: datetime,
    end: datetime | None = None,
) -> DataFrame:
    """Predict the next-hour error `probability` for each error-free antenna-hour in [start, end).

    `actual` is the observed label. The features are hardware model, firmware version and the
    antenna's historical error rate. Training only uses hours whose label was known at `start`.
    """
    examples = materialize(_build_features(readings, antennas), "antenna-cases")
    features = {name: F.col(name) for name in ("model", "version", "past_error_rate")}
    train_df = examples.filter(in_period("date", None, start - timedelta(hours=1)))
    predictions = fit_predict_probability(
        train_df, examples.filter(in_period("date", start, end)), features, 2.0
    )
    return predictions.select("id", "date", "actual", "probability")


def _build_features(readings: DataFrame, antennas: DataFrame) -> DataFrame:
    antenna_window = Window.partitionBy("id").orderBy(time_bucket_index("date", HOUR))
    healthy_hours = (
        filter_status_readings(readings)
        .groupBy("id", hour_start("timestamp").alias("date"))
        .agg(F.bool_or(F.col("value") == ERROR).alias("failed"))
        .select(
            "*",
            (F.count_if("failed").over(antenna_window.rangeBetween(1, 1)) > 0).alias(
                "actual"
            ),
            F.avg(F.col("failed").cast("int"))
            .over(antenna_window)
            .alias("past_error_rate"),
        )
        .filter(~F.col("failed"))
    )
    antenna_metadata = antennas.groupBy("id").agg(
        F.min("model").alias("model"), F.min("version").alias("version")
    )
    return healthy_hours.join(antenna_metadata, "id", "left")
