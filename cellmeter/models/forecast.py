"""Day-ahead forecasting of hourly traffic per app."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import HOUR, in_period, add_seconds, time_literal
from cellmeter.workspace import materialize


def forecast_day(
    events: DataFrame, day: datetime, lookback_days: int = 7, hour_radius: int = 2
) -> DataFrame:
    """Return `forecast` and `actual` bytes per app for each of the 24 hours starting at `day`.

    The forecast is the median of the app's hourly bytes, including idle hours, within `hour_radius`
    hours of the same time of day over the previous `lookback_days`. Each value is first scaled to
    the target hour using network-wide daily seasonality. The median is robust to rare large
    transfers that would dominate a mean. Only apps with traffic in the lookback period are forecast.
    """
    offset = F.floor(
        (F.unix_seconds("timestamp") - F.unix_seconds(time_literal(day))) / HOUR
    )
    hourly_traffic = (
        events.filter(
            in_period(
                "timestamp",
                day - timedelta(days=lookback_days),
                day + timedelta(days=1),
            )
        )
        .filter(F.col("app").isNotNull() & (F.col("bytes") > 0))
        .groupBy("app", offset.alias("offset"))
        .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("events"))
    )
    hourly_traffic = materialize(hourly_traffic, "app-hours")
    seasonality = F.lit(
        _compute_daily_seasonality(hourly_traffic.filter(F.col("offset") < 0))
    )

    def bytes_at(offset: Column) -> Column:
        return F.coalesce(F.try_element_at("series", offset.cast("bigint")), F.lit(0))

    def scaled_bytes(lag: Column) -> Column:
        lag_offset = F.col("hour") - lag
        # Offsets outside the lookback period wrap around to its other end.
        wrapped_offset = (
            F.pmod(lag_offset, F.lit(24 * lookback_days)) - 24 * lookback_days
        )
        return (
            bytes_at(wrapped_offset)
            * seasonality[F.col("hour")]
            / seasonality[F.pmod(lag_offset, F.lit(24))]
        )

    lags = [
        24 * days + hours
        for days in range(1, lookback_days + 1)
        for hours in range(-hour_radius, hour_radius + 1)
    ]
    return (
        hourly_traffic.groupBy("app")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("offset", "bytes"))).alias(
                "series"
            ),
            F.min("offset").alias("first_offset"),
        )
        .filter(F.col("first_offset") < 0)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "app",
            add_seconds(time_literal(day), F.col("hour").cast("bigint") * HOUR).alias(
                "timestamp"
            ),
            bytes_at(F.col("hour")).alias("actual"),
            F.sort_array(F.transform(F.lit(lags), scaled_bytes))[len(lags) // 2].alias(
                "forecast"
            ),
        )
    )


def _compute_daily_seasonality(history: DataFrame) -> list[float]:
    """Count events across all apps per hour of day, with add-one smoothing to avoid zeros."""
    event_counts = dict(
        history.groupBy(F.pmod("offset", F.lit(24))).sum("events").collect()
    )
    return [event_counts.get(hour, 0) + 1.0 for hour in range(24)]
