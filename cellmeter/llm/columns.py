"""Column expressions shared by the operators. A span is a half-open (start, end) struct."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_SCAN_BLOCK_SIZE = 64


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns of `df`, overwriting columns with the same names.

    The struct is wrapped in `explode` so that it is evaluated once per row, even if a downstream
    filter references one of its fields.
    """
    tmp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(tmp_col, F.explode(F.array(struct_col)))
    field_cols = {
        field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(tmp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` or its lambdas reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of type `data_type`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an array of longs using `combine`, starting from 0.

    Each append copies the array, so large arrays are scanned in blocks.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, start: Column) -> Column:
        def step(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.slice(F.aggregate(items, F.array(start), step), 1, F.size(items))

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda pos: F.slice(items, pos, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        return F.flatten(F.zip_with(blocks, scan(totals, zero), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the interval [start, end)."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_bounds(input_spans: Column) -> Column:
        return F.array(
            F.sort_array(input_spans["start"]), F.sort_array(input_spans["end"])
        )

    return let(
        let(spans, sort_bounds), lambda bounds: merge_bounds(bounds[0], bounds[1])
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte `spans` from `text` and return the remaining UTF-8 bytes.

    The spans must be sorted and non-overlapping. Null text is treated as empty.
    """

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )

    segments = let(F.coalesce(text, F.lit("")).cast("binary"), extract_gaps)
    return F.array_join(segments.cast("array<string>"), "").cast("binary")
