"""Watermark handling, which controls what a stream keeps in state and for how long.

Spark's watermark starts at the Unix epoch and would drop pre-1970 events, even in the first batch.
Stateful operators therefore run on "stream time": event time shifted forward by about 2,000 years.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import DAY, add_seconds
from cellmeter.operators.totals import LIVE_DELAY

# The day count is divisible by 1 through 16, which preserves boundaries for common window sizes.
_SHIFT_SECONDS = 720_720 * DAY


@dataclass(frozen=True)
class WatermarkPolicy:
    """Closes a window once the maximum event time seen is `delay` seconds past its end.

    By default, one device whose clock is a year ahead makes all other traffic late for a year. With
    `max_lead`, an event timestamped more than that many seconds after its `arrived_at` does not
    advance the watermark, but is still aggregated into its own window.
    """

    delay: int = LIVE_DELAY
    max_lead: int | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Shift `timestamp` to stream time and watermark it. `restore_event_time` shifts it back."""
        stream_time = add_seconds("timestamp", _SHIFT_SECONDS)
        delay = f"{self.delay} seconds"
        if self.max_lead is None:
            return df.withColumn("timestamp", stream_time).withWatermark(
                "timestamp", delay
            )
        within_max_lead = F.col("timestamp") <= add_seconds("arrived_at", self.max_lead)
        trusted_time = F.when(within_max_lead, stream_time).otherwise(
            F.timestamp_seconds(F.lit(0))
        )
        watermarked = df.withColumn("trusted", trusted_time).withWatermark(
            "trusted", delay
        )
        # Stateful operators apply the watermark to the column that has the watermark metadata.
        timestamp_col = stream_time.alias(
            "timestamp", metadata=watermarked.schema["trusted"].metadata
        )
        return watermarked.select(timestamp_col, *df.drop("timestamp").columns)


def to_event_time(stream_time: Column | str) -> Column:
    """Convert a stream-time column back to event time."""
    return add_seconds(stream_time, -_SHIFT_SECONDS)


def restore_event_time(df: DataFrame) -> DataFrame:
    """Convert all timestamp columns in a stateful operator's output back to event time."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns({name: to_event_time(name) for name in timestamp_cols})
