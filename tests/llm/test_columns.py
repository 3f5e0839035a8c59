from itertools import accumulate

from pyspark.sql import functions as F

from cellmeter.llm.columns import (
    SPANS_SCHEMA,
    with_struct_fields,
    remove_spans,
    merge_spans,
    exclusive_scan,
)
from tests.support import create_df, get_physical_plan


def test_merges_adjacent_and_nested_spans(spark):
    rows = [([],), ([(9, 10), (0, 6), (1, 2), (6, 7), (9, 10)],)]
    merged_df = create_df(spark, rows, f"spans {SPANS_SCHEMA}").select(
        merge_spans(F.col("spans"))
    )
    assert [row[0] for row in merged_df.collect()] == [[], [(0, 7), (9, 10)]]


def test_removing_part_of_multibyte_character_preserves_remaining_bytes(spark):
    df = create_df(
        spark, [("aéé", [(2, 4)]), (None, [])], f"text string, spans {SPANS_SCHEMA}"
    )
    actual = df.select(remove_spans(F.col("text"), F.col("spans"))).collect()
    assert [row[0] for row in actual] == [b"a\xc3\xa9", b""]


def test_exclusive_scan_accumulates_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 64, 65, 200)]
    df = create_df(spark, zip(arrays), "values array<long>")
    prefix_sums = df.select(
        exclusive_scan(F.col("values"), lambda acc, x: acc + x)
    ).collect()
    assert [row[0] for row in prefix_sums] == [
        list(accumulate(a, initial=0))[:-1] for a in arrays
    ]


def test_filter_does_not_recompute_struct_fields(spark):
    fields = F.struct(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    plan = get_physical_plan(
        with_struct_fields(spark.range(3), fields).filter(F.col("digest") > "8")
    )
    assert plan.count("sha2(") == 1
