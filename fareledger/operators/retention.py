"""Customer retention metrics: cohorts, conversion, monthly flows, stages and rolling activity.

All windows run over rows pre-aggregated by day or month, so window partition size is bounded by
the date range regardless of account size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    equal_null,
    explode,
    get,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    stack,
    when,
)

from fareledger.functions.dates import month_index, month_start
from fareledger.functions.tickets import (
    APPROVED,
    CANCELED,
    has_status,
    all_not_null,
    sum_or_zero,
)
from fareledger.operators.bookings import (
    is_effective_booking,
    count_daily_purchases,
    purchases,
    status_counts,
)
from fareledger.operators.cleaning import deduplicate_customers
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY

# Customer stages by number of effective bookings (0, 1, 2+). UNSEEN precedes the first stage.
STAGES = ("none", "single", "repeat")
UNSEEN = "unseen"


def _get_active_months(sales: DataFrame) -> DataFrame:
    month = month_start("purchased_on").alias("month_start")
    return purchases(sales).select(*CUSTOMER_KEY, month).distinct()


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    month_offset = month_index("month_start") - month_index("cohort_month")
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _get_active_months(sales)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy(*CUSTOMER_KEY))
        )
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .select("cohort_month", "month_offset", "cohort_size", "active_customers")
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_signup_conversion(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute purchasers, repeat purchasers and time to first purchase per signup month."""
    purchase_stats = (
        purchases(sales)
        .groupBy(*CUSTOMER_KEY)
        .agg(count("*").alias("purchases"), F.min("purchased_on").alias("first_date"))
    )
    days_since_signup = datediff("first_date", "signup_date")
    days_to_convert = when(days_since_signup < 0, 0).otherwise(days_since_signup)
    return (
        deduplicate_customers(customers)
        .filter(all_not_null("signup_date"))
        .join(purchase_stats, list(CUSTOMER_KEY), "left")
        .groupBy(month_start("signup_date").alias("signup_cohort"))
        .agg(
            count("*").alias("signups"),
            count("purchases").alias("purchasers"),
            count_if(col("purchases") > 1).alias("repeat_purchasers"),
            count_if(days_to_convert <= 30).alias("within_30_days"),
            avg(days_to_convert).alias("mean_wait_days"),
        )
    )


def compute_monthly_customer_flows(sales: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month.

    A customer lapses in a month without a purchase if they purchased in the previous month.
    """
    month = col("month_start")
    next_month = add_months(month, 1)
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy(month)
    previous_active_month = col("before")
    next_active_month = col("after")
    active_label = (
        when(previous_active_month.isNull(), "new_customers")
        .when(previous_active_month == add_months(month, -1), "retained")
        .otherwise("reactivated")
    )
    lapsed_label = when(~equal_null(next_active_month, next_month), "lapsed")
    flow = col("flow")
    flow_names = ("new_customers", "retained", "reactivated", "lapsed")
    return (
        _get_active_months(sales)
        .withColumns(
            {
                "before": lag(month).over(customer_window),
                "after": lead(month).over(customer_window),
            }
        )
        .select(
            stack(lit(2), month, active_label, next_month, lapsed_label).alias(
                "month_start", "flow"
            )
        )
        .filter(all_not_null("flow"))
        .groupBy("month_start")
        .agg(
            count_if(flow != "lapsed").alias("active_customers"),
            *(count_if(flow == name).alias(name) for name in flow_names),
        )
    )


def count_rolling_active_customers(
    sales: DataFrame, periods: tuple[int, ...] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute exact daily counts of distinct buyers over each trailing period.

    Days with no buyers in the longest period are omitted. Each customer is counted only through
    their latest purchase, so it is enough to know how many days a purchase remains the latest.
    This allows customers to be aggregated before the date ranges are exploded.
    """
    next_purchase_date = lead("purchased_on").over(
        Window.partitionBy(*CUSTOMER_KEY).orderBy("purchased_on")
    )
    days_as_latest = least(
        datediff(next_purchase_date, "purchased_on"), lit(max(periods))
    )

    def count_active_within(days: int) -> Column:
        recent_customers = when(col("days_since") < days, col("customers"))
        return sum_or_zero(recent_customers).alias(f"active_{days}")

    return (
        count_daily_purchases(sales)
        .withColumn("reach", days_as_latest)
        .groupBy("purchased_on", "reach")
        .agg(count("*").alias("customers"))
        .withColumn("days_since", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("purchased_on", col("days_since")).alias("sale_day"))
        .agg(*map(count_active_within, periods))
    )


def _count_stage_transitions(sales: DataFrame) -> DataFrame:
    """Count customers per stage transition and month end.

    Undated rows are grouped under a null month, which sorts first.
    """
    booking_window = Window.partitionBy(*BOOKING_KEY).orderBy("month_end")
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("month_end")
    is_effective = is_effective_booking(
        F.sum("approved").over(booking_window), F.sum("canceled").over(booking_window)
    )
    effective_bookings = F.sum("gained").over(customer_window)
    stage = get(
        lit(list(STAGES)), least(effective_bookings, lit(len(STAGES) - 1)).cast("int")
    )
    return (
        sales.filter(all_not_null(*CUSTOMER_KEY) & has_status(APPROVED, CANCELED))
        .groupBy(*BOOKING_KEY, last_day("purchase_date").alias("month_end"))
        .agg(*status_counts())
        .withColumn("stands", is_effective.cast("int"))
        .withColumn("gained", col("stands") - lag("stands", 1, 0).over(booking_window))
        .groupBy(*CUSTOMER_KEY, "month_end")
        .agg(F.sum("gained").alias("gained"))
        .withColumn("stage", stage)
        .withColumn("previous_stage", lag("stage", 1, UNSEEN).over(customer_window))
        .filter(col("stage") != col("previous_stage"))
        .groupBy("month_end", "previous_stage", "stage")
        .agg(count("*").alias("customers"))
    )


def compute_month_end_stages(sales: DataFrame) -> DataFrame:
    """Count customers by their point-in-time stage at each month end and the previous one.

    Only transitions are tracked per customer. Counts of unchanged customers are derived from each
    stage's running balance, which avoids a cross join of customers and months.
    """
    transitions = _count_stage_transitions(sales)
    zero = lit(0).cast("bigint")
    customer_count = col("customers")
    stage_flows = transitions.select(
        "month_end",
        stack(
            lit(2),
            "stage",
            customer_count,
            zero,
            "previous_stage",
            zero,
            customer_count,
        ).alias("stage", "arrived", "departed"),
    )
    month_stage_spine = (
        sales.select(last_day("purchase_date").alias("month_end"))
        .distinct()
        .withColumn("stage", explode(lit(list(STAGES))))
    )
    stage_balance = F.sum(col("arrived") - col("departed")).over(
        Window.partitionBy("stage").orderBy("month_end")
    )
    unchanged_counts = (
        stage_flows.unionByName(month_stage_spine, allowMissingColumns=True)
        .groupBy("month_end", "stage")
        .agg(
            sum_or_zero("arrived").alias("arrived"),
            sum_or_zero("departed").alias("departed"),
        )
        .withColumns(
            {
                "previous_stage": col("stage"),
                "customers": stage_balance - col("arrived"),
            }
        )
        .select(*transitions.columns)
    )
    return transitions.unionByName(unchanged_counts).filter(
        all_not_null("month_end") & (customer_count > 0)
    )
