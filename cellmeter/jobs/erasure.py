"""Job that erases deleted users while preserving traffic totals per antenna and app."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.skew import adaptive_join
from cellmeter.operators.users import get_deleted_ids
from cellmeter.sinks.archive import write_by_hour
from cellmeter.workspace import materialize


class IncompleteErasure(RuntimeError):
    """Raised when a written output still contains a deleted user's id."""


def erase_users(
    events: DataFrame, users: DataFrame, updates: DataFrame, root: str
) -> DataFrame:
    """Write `<root>/archive` and `<root>/users` without the ids whose latest update is a delete.

    Matching ignores ASCII case and leading or trailing spaces, since such variants still identify
    the user. Their events are kept, with a null id and `erased` set to true. Both outputs are read
    back and validated, and the inputs are not modified. Returns the anonymized archive.
    """
    erased_ids = materialize(
        get_deleted_ids(updates).select(_normalized_id()).distinct(), "erased-ids"
    )
    masked_id = F.when(~F.col("erased"), F.col("id"))
    archive = write_by_hour(
        _flag_erased_rows(events, erased_ids).withColumn("id", masked_id),
        f"{root}/archive",
    )
    _flag_erased_rows(users, erased_ids).filter(~F.col("erased")).drop(
        "erased"
    ).write.parquet(f"{root}/users")

    retained_users = users.sparkSession.read.schema(users.schema).parquet(
        f"{root}/users"
    )
    remaining_ids = archive.select("id").union(retained_users.select("id")).distinct()
    if (
        not remaining_ids.select(_normalized_id())
        .join(erased_ids, "spelling", "semi")
        .isEmpty()
    ):
        raise IncompleteErasure(f"deleted users remain in {root}")
    return archive.select(*events.columns, "erased")


def _flag_erased_rows(rows: DataFrame, erased_ids: DataFrame) -> DataFrame:
    flagged_ids = erased_ids.withColumn("erased", F.lit(True))
    joined = adaptive_join(
        rows.select("*", _normalized_id()), flagged_ids, "spelling", "left"
    )
    return joined.select(*rows.columns, F.col("erased").isNotNull().alias("erased"))


def _normalized_id() -> Column:
    lowercase_id = F.translate(
        F.trim("id"), string.ascii_uppercase, string.ascii_lowercase
    )
    return lowercase_id.alias("spelling")
