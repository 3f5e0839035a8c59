"""Quality rules that adapt to each language and source, in built-in functions only.

Two fixed rules reject short and repetitive texts. The others become points of transformed
statistics, and are rejected if they lie far from the robust centre of their own kind.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import with_struct_fields
from cellmeter.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from cellmeter.llm.stages import stage_table
from cellmeter.llm.text_statistics import text_statistics
from cellmeter.operators.skew import skew_aware_join

# Each coordinate with its least spread. Most prose has no symbols or repeated lines at all, and a
# handful of them must not make an outlier.
_FEATURE_MIN_SCALES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.07,
    "log1p(n_symbols / n_words)": 0.02,
    "log1p(n_dup_lines / n_lines)": 0.08,
    "log1p(n_repeat_words / n_words)": 0.07,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_rejection: float = 1e-4,
    min_cohort: int = 50,
) -> DataFrame:
    """Replace `text` by its `text_statistics`, `base_failed`, `distance` and the verdict `kept`.

    `base_failed` marks texts of under `min_words` words (at least 1, so null and empty ones too) or
    with over `max_repeat_percent` percent of repeated words. Any other text is kept unless its
    Mahalanobis `distance` is one that normal data exceeds with probability `false_rejection`.

    A text is compared with those of its `lang` and `source`, where null is a value like any other.
    With fewer than `min_cohort` of them it is compared with its language, then with all texts, and
    failing that it is kept with a null distance. Texts of any length count whole. Every row comes
    back, repeated ones count as often as they occur, and new columns replace any of the same names.
    """
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    measured = stage_table(
        with_struct_fields(docs, text_statistics(F.col("text")))
        .withColumn("base_failed", (F.col("n_words") < max(min_words, 1)) | repetitive)
        .drop("text"),
        "statistics",
    )
    point = F.array(*map(F.expr, _FEATURE_MIN_SCALES)).alias("point")
    passed = measured.filter(~F.col("base_failed"))
    in_cohorts = passed.select(
        point,
        _cohorts()[0].alias("kind"),
        F.posexplode(_cohorts()).alias("breadth", "cohort"),
    )
    points = in_cohorts.select("cohort", "point")
    estimates = fit_robust_covariance(
        points, least_spreads=list(_FEATURE_MIN_SCALES.values())
    )

    choices = in_cohorts.select("kind", "breadth", "cohort").distinct()
    usable = choices.join(estimates.filter(F.col("size") >= min_cohort), "cohort")
    narrowest = F.min_by(F.struct("center", "precision"), "breadth").alias("estimate")
    of_kinds = stage_table(usable.groupBy("kind").agg(narrowest), "kinds")

    rows = measured.select(
        F.struct("*").alias("row"),
        F.when(~F.col("base_failed"), point).alias("point"),
        _cohorts()[0].alias("kind"),
    )
    compared = skew_aware_join(rows, of_kinds, "kind", "left").select(
        "row", "point", "estimate.*"
    )
    comparable = F.col("point").isNotNull() & F.col("center").isNotNull()
    distance = F.when(comparable, F.sqrt(squared_distance(len(_FEATURE_MIN_SCALES))))
    limit = chi_square_quantile(1 - false_rejection, len(_FEATURE_MIN_SCALES)) ** 0.5
    outlier = F.coalesce(F.col("distance") > limit, F.lit(False))
    judged = compared.select(F.col("row").withField("distance", distance).alias("row"))
    return judged.select("row.*").withColumn("kept", ~(F.col("base_failed") | outlier))


def _cohorts() -> Column:
    """The names of a row's cohorts, the narrowest first."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.array(
        F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("all")
    )
