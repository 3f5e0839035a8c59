"""Monthly billing job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.operators.pricing import BILLED, compute_monthly_invoices
from cellmeter.store import ReplacePeriods, TableStore
from cellmeter.workspace import cached


def bill_months(store: TableStore, usage: DataFrame, tariffs: DataFrame) -> None:
    """Write monthly invoices, routing unpriced ones to a separate table.

    `usage` is the output of `compute_hourly_usage` for complete months. Those months are replaced
    in both tables in one commit, so a rerun never bills an account twice, and it moves an account
    out of the unpriced table once its tariff exists.
    """
    with cached(compute_monthly_invoices(usage, tariffs)) as invoices:
        months = tables.INVOICES.hours_of(invoices)
        is_billed = F.col("status") == BILLED
        store.commit(
            ReplacePeriods(tables.INVOICES, invoices.filter(is_billed), months),
            ReplacePeriods(
                tables.UNPRICED_INVOICES, invoices.filter(~is_billed), months
            ),
        )
