"""Low-cost approximations using bounded-size sketches and customer-level sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from fareledger.functions.dates import month_start
from fareledger.functions.tickets import APPROVED, has_status, all_not_null
from fareledger.operators.cleaning import fill_destination
from fareledger.schema import CUSTOMER_KEY

_MERGE_GROUPS = 256


def build_buyer_sketches(sales: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per destination and month.

    The default precision uses at most 8 KB per sketch and has a standard error below 1%.
    """
    return (
        fill_destination(sales)
        .filter(has_status(APPROVED) & all_not_null(*CUSTOMER_KEY, "purchase_date"))
        .groupBy("destination", month_start("purchase_date").alias("month_start"))
        .agg(hll_sketch_agg("customer_id", log2_registers).alias("buyers"))
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a cube of destination and month; null keys mark totals."""
    estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return sketches.cube("destination", "month_start").agg(
        estimate.alias("distinct_buyers")
    )


def find_heavy_hitter_customers(
    sales: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find all customers with more than ``min_share`` of the rows, and none below half that share.

    Uses frequent-item sketches in a single pass, so customer rows are not shuffled. The error is
    at most 3.5 / num_counters of all rows, which is kept below a quarter of ``min_share``. Sketches
    from the many scan tasks are merged in two stages.
    """
    num_counters = math.ceil(16 / min_share)
    max_candidates = math.ceil(2 / min_share)
    return (
        sales.filter(all_not_null(*CUSTOMER_KEY))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(customer_id, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
            "total_rows",
        )
        .toDF("customer_id", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") > 0.75 * min_share * col("total_rows"))
    )


def sample_customers(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a fraction of customers, sampled deterministically by id hash.

    Customer histories remain complete, so sampled rows are classified as in the full table. A given
    seed selects the same customers in every table and run.
    """
    normalised_hash = (
        xxhash64(lit(seed), col("customer_id").cast("bigint")) / 2.0**64 + 0.5
    )
    return df.filter(all_not_null(*CUSTOMER_KEY) & (normalised_hash <= fraction))
