"""Decoding of topic messages into typed events."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.json_values import json_integer, json_timestamp
from cellmeter.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA

# These types accept any JSON value, so only malformed JSON ends up in `unreadable`.
_JSON_FIELDS = "timestamp variant, id string, antenna_id string, bytes variant, app string, unreadable string"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowNonNumericNumbers": "false",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace each message's `value` with the five parsed event columns.

    A missing or invalid field becomes null without affecting the others. A value that is not a
    well-formed JSON object yields five nulls. Supports batch and streaming DataFrames.
    """
    return _decode(messages).drop("value", "readable")


def decode_complete_events(messages: DataFrame) -> DataFrame:
    """Return events with all five fields. See `find_rejected_messages` for the other messages."""
    return decode_messages(messages).filter(_is_complete())


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages with a missing or invalid field, adding `reason` and `bad_fields`."""
    null_fields = [F.when(F.col(name).isNull(), name) for name in EVENT_COLUMNS]
    return (
        _decode(messages)
        .filter(~_is_complete())
        .select(
            *MESSAGE_SCHEMA.names,
            F.when(F.col("readable"), "incomplete")
            .otherwise("unreadable")
            .alias("reason"),
            F.concat_ws(",", *null_fields).alias("bad_fields"),
        )
    )


def _decode(messages: DataFrame) -> DataFrame:
    parsed_json = F.from_json(
        F.col("value").cast("string"), _JSON_FIELDS, _JSON_OPTIONS
    )
    event = F.struct(
        json_timestamp(F.col("json.timestamp"), F.col("time_text")).alias("timestamp"),
        F.col("json.id"),
        F.col("json.antenna_id"),
        json_integer(F.col("json.bytes")).alias("bytes"),
        F.col("json.app"),
        (F.col("json").isNotNull() & F.col("json.unreadable").isNull()).alias(
            "readable"
        ),
    )
    return (
        messages.withColumn("json", _prevent_filter_pushdown(parsed_json))
        .withColumn("time_text", F.col("json.timestamp").try_cast("string"))
        .withColumn("event", _prevent_filter_pushdown(event))
        .select(*messages.columns, "event.*")
    )


def _prevent_filter_pushdown(expr: Column) -> Column:
    """Block predicate pushdown past an expensive expression so filters do not re-evaluate it."""
    return F.explode(F.array(expr))


def _is_complete() -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in EVENT_COLUMNS))
