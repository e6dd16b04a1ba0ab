"""Optional repairs of the sales data, and analysis of their impact.

Classification compares strings exactly and counts duplicate rows, so extra whitespace or a record
exported twice can change a label. These repairs fix the quality issues that need no manual review.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    nullif,
    trim,
    upper,
    when,
)

from fareledger.functions.dates import month_label
from fareledger.functions.tickets import CANCELED, fact_net_tickets, sum_or_zero
from fareledger.operators.classification import purchase_fact
from fareledger.operators.quality import build_canonical_spelling_map
from fareledger.operators.skew import find_hot_keys, salted_join
from fareledger.sources.scratch import materialize

_CANCELED_IN_BRITISH_SPELLING = "SALE_CANCELLED"


def _normalise_code(col_name: str) -> Column:
    return nullif(upper(trim(col_name)), lit(""))


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def repair_sales(sales: DataFrame) -> DataFrame:
    """Standardize codes and destination spellings, recompute month labels and deduplicate sales.

    Blank strings become null. Identical rows without a sale id are kept, as they may be separate
    tickets.
    """
    spelling_map = build_canonical_spelling_map(sales).filter(col("folded") != "")
    status = _normalise_code("sale_status")
    repairs = {
        "booking_ref": _normalise_code("booking_ref"),
        "purchase_month": coalesce(month_label("purchase_date"), "purchase_month"),
        "purchase_type": _normalise_code("purchase_type"),
        "destination": col("canonical"),
        "sale_status": when(
            status == _CANCELED_IN_BRITISH_SPELLING, CANCELED
        ).otherwise(status),
    }
    hot_keys = find_hot_keys(sales, ["destination"])

    def apply_repairs(rows: DataFrame) -> DataFrame:
        return (
            salted_join(rows, spelling_map, hot_keys)
            .withColumns(repairs)
            .select(*sales.columns)
        )

    has_id = isnotnull("sale_id")
    sales_with_id = sales.filter(has_id)
    # Nearly all rows are distinct, so map-side deduplication would buffer an entire input split.
    deduplicated = find_hot_keys(sales_with_id, ["sale_id"]).route(
        apply_repairs(sales_with_id), ordinary=_deduplicate, hot=_deduplicate
    )
    return deduplicated.unionByName(apply_repairs(sales.filter(~has_id)))


def compute_repair_impact(sales: DataFrame) -> DataFrame:
    """Compare fact row counts and net tickets per purchase class before and after repair."""

    def build_metrics(tickets: DataFrame, prefix: str) -> DataFrame:
        return purchase_fact(tickets).select(
            "purchase_class",
            lit(1).alias(f"{prefix}_rows"),
            fact_net_tickets().alias(f"{prefix}_net_tickets"),
        )

    repaired_metrics = build_metrics(
        materialize(repair_sales(sales), "repaired-sales"), "repaired"
    )
    combined = build_metrics(sales, "raw").unionByName(
        repaired_metrics, allowMissingColumns=True
    )
    totals = (sum_or_zero(name).alias(name) for name in combined.columns[1:])
    return combined.groupBy("purchase_class").agg(*totals)
