"""Daily per-device anomaly scoring to detect fraud or malware.

Baselines are learned at two levels. Each device's baseline is the distribution of apps, hours and
antennas on its other days, smoothed towards the population distribution when history is sparse.
Each daily signal is then standardized across all device-days.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import utc_date, hour_of_day
from cellmeter.operators.skew import skew_aware_join
from cellmeter.workspace import materialize

_BEHAVIOUR_SIGNALS = ("unusual_apps", "unusual_hours", "unusual_antennas")
ANOMALY_SIGNALS = ("many_bytes", "many_events", *_BEHAVIOUR_SIGNALS)

# Number of events at which a device's own history has the same weight as the population prior.
_POPULATION_WEIGHT = 10


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Return `events`, `total_bytes`, anomaly `score` and main `reason` per device and UTC day.

    The score is the Euclidean norm of the signals' positive z-scores. It is near 0 for a typical
    day, and values above about 5 are worth investigating. `reason` is the signal in
    `ANOMALY_SIGNALS` with the highest z-score, or null if none is positive.
    """
    events = events.dropna(subset=["id", "timestamp"]).withColumn(
        "day", utc_date("timestamp")
    )
    device_days = materialize(
        _compute_volume_deviations(events).join(
            _compute_surprisal(events), ["id", "day"]
        ),
        "device-days",
    )
    signal_stats = device_days.agg(
        *(
            F.struct(F.avg(signal), F.stddev_pop(signal)).alias(signal)
            for signal in ANOMALY_SIGNALS
        )
    ).first()

    def positive_z_score(signal: str) -> Column:
        mean, stddev = signal_stats[signal]
        if not stddev or stddev < 1e-9:
            return F.lit(0.0)
        return F.greatest((F.col(signal) - mean) / stddev, F.lit(0.0))

    top_signal = F.greatest(
        *(
            F.struct(
                positive_z_score(signal).alias("excess"), F.lit(signal).alias("sign")
            )
            for signal in ANOMALY_SIGNALS
        )
    )
    return device_days.select(
        "id",
        "day",
        "events",
        "total_bytes",
        F.sqrt(
            reduce(add, (positive_z_score(signal) ** 2 for signal in ANOMALY_SIGNALS))
        ).alias("score"),
        F.when(top_signal["excess"] > 0, top_signal["sign"]).alias("reason"),
    )


def _compute_volume_deviations(events: DataFrame) -> DataFrame:
    """Return event and byte totals per device-day, with log-scale deviations from the baseline."""
    log_volumes = {
        "many_events": F.log("events"),
        "many_bytes": F.log1p(F.greatest("total_bytes", F.lit(0))),
    }
    device_days = materialize(
        events.groupBy("id", "day")
        .agg(F.count("*").alias("events"), F.sum("bytes").alias("total_bytes"))
        .withColumns(log_volumes),
        "volumes",
    )
    population_means = device_days.agg(
        *(F.avg(signal).alias(signal) for signal in log_volumes)
    ).first()
    device_window = Window.partitionBy("id")

    def subtract_baseline(signal: str) -> Column:
        # The baseline is the device's leave-one-out mean, falling back to the population mean.
        device_mean = F.try_divide(
            F.sum(signal).over(device_window) - F.col(signal),
            F.count("*").over(device_window) - 1,
        )
        return F.col(signal) - F.coalesce(device_mean, F.lit(population_means[signal]))

    return device_days.withColumns(
        {signal: subtract_baseline(signal) for signal in log_volumes}
    )


def _compute_surprisal(events: DataFrame) -> DataFrame:
    """Compute each device-day's app, hour and antenna surprisal, given the device's other days."""
    features = (F.col("app"), hour_of_day("timestamp"), F.col("antenna_id"))
    unpivoted = [
        F.struct(
            F.lit(feature_id).alias("habit"),
            F.xxhash64(F.lit(feature_id), feature).alias("choice"),
        )
        for feature_id, feature in enumerate(features)
    ]
    value_counts = materialize(
        events.select("id", "day", F.inline(F.array(*unpivoted)))
        .groupBy("id", "day", "habit", "choice")
        .count(),
        "choices",
    )
    # Count device-days rather than events so a high-volume gateway cannot dominate the prior.
    population_counts = value_counts.groupBy("choice").agg(
        F.count("*").alias("device_days")
    )
    feature_totals = dict(value_counts.groupBy("habit").count().collect())
    totals_array = F.lit(
        [
            float(feature_totals.get(feature_id, 1))
            for feature_id in range(len(_BEHAVIOUR_SIGNALS))
        ]
    )
    prior = F.col("device_days") / totals_array[F.col("habit")]

    other_days_count = F.sum("count").over(Window.partitionBy("id", "choice")) - F.col(
        "count"
    )
    weighted_log_count = F.col("count") * F.log(
        F.col("on_other_days") + _POPULATION_WEIGHT * prior
    )
    device_days = (
        skew_aware_join(value_counts, population_counts, "choice")
        .withColumn("on_other_days", other_days_count)
        .groupBy("id", "day")
        .agg(
            (F.sum("count") / len(_BEHAVIOUR_SIGNALS)).alias("events"),
            *(
                F.sum(F.when(F.col("habit") == feature_id, weighted_log_count)).alias(
                    signal
                )
                for feature_id, signal in enumerate(_BEHAVIOUR_SIGNALS)
            ),
        )
    )
    smoothed_total = (
        F.sum("events").over(Window.partitionBy("id"))
        - F.col("events")
        + _POPULATION_WEIGHT
    )
    # Days with very few events are weak evidence, so shrink their mean surprisal towards zero.
    return device_days.select(
        "id",
        "day",
        *(
            (
                (F.col("events") * F.log(smoothed_total) - F.col(signal))
                / (F.col("events") + 3)
            ).alias(signal)
            for signal in _BEHAVIOUR_SIGNALS
        ),
    )
