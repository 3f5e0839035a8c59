"""Replay a stored topic through a streaming job in arrival order."""

import itertools
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cellmeter.functions.clock import as_utc, in_period
from cellmeter.operators.decode import decode_messages
from cellmeter.schemas import MESSAGE_SCHEMA
from cellmeter.sources.streams import read_parquet_stream
from cellmeter.streaming.runner import Outputs, run_outputs
from cellmeter.workspace import make_scratch_path


def replay_in_deliveries(
    messages: DataFrame,
    cutoffs: Sequence[datetime | str],
    job: Callable[[DataFrame], Outputs],
) -> None:
    """Split messages into batches at the arrival-time `cutoffs`, and run `job` on each one's events.

    The job restarts from its checkpoints for each batch and processes it as one micro-batch, as it
    would on a periodic schedule. This reproduces which events would have been late.
    """
    spark = messages.sparkSession
    input_path = make_scratch_path(spark, "inbox")
    for start, end in itertools.pairwise([None, *sorted(map(as_utc, cutoffs)), None]):
        messages.filter(in_period("arrived_at", start, end)).write.parquet(
            input_path, mode="append"
        )
        run_outputs(
            spark,
            job(
                decode_messages(read_parquet_stream(spark, input_path, MESSAGE_SCHEMA))
            ),
        )
