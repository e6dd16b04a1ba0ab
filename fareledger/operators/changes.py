"""Change feed processing: deduplication, upserts, fact table diffs and dimension history.

Each delivery contains a full record. Deliveries may be duplicated or arrive out of order, so the
latest one is chosen by source timestamp, never by arrival time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    equal_null,
    get,
    isnull,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fareledger.functions.labels import age_band
from fareledger.functions.tickets import all_not_null
from fareledger.operators import standings
from fareledger.operators.cleaning import deduplicate_customers
from fareledger.operators.groups import WindowedGroups, apply_per_group
from fareledger.operators.history import find_hot_customers
from fareledger.operators.joins import (
    BloomFilter,
    join_on_non_null_key,
    semi_join,
    anti_join,
)
from fareledger.operators.legs import to_partial_aggregates
from fareledger.operators.skew import salted_join
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY, PURCHASE_KEY
from fareledger.sources.scratch import materialize

RECENCY_ORDER = ("recorded_at", "delivery_id")


def get_latest_deliveries(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest delivery for each non-null key."""
    value_cols = [name for name in feed.columns if name not in (key, *RECENCY_ORDER)]
    return (
        feed.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.max(struct(*RECENCY_ORDER, *value_cols)).alias("latest"))
        .select(key, "latest.*")
    )


def upsert_records(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key.

    Only target rows that pass a Bloom filter on the updated keys are shuffled.
    """
    updated_keys = updates.filter(all_not_null(key)).select(key)
    bloom = BloomFilter(updated_keys)
    retained = join_on_non_null_key(bloom.passing(target), updated_keys, key, "anti")
    return (
        bloom.rejected(target)
        .unionByName(retained)
        .unionByName(updates.select(*target.columns))
    )


def compare_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the purchase rows that differ between two fact tables, with change kind and deltas."""

    def to_key_value(fact: DataFrame, side: str) -> DataFrame:
        values = struct("purchase_class", "approved_tickets", "canceled_tickets")
        return fact.select(struct(*PURCHASE_KEY).alias("key"), values.alias(side))

    def count_delta(column: str) -> Column:
        return zeroifnull(f"new.{column}") - zeroifnull(f"old.{column}")

    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(~equal_null("old.purchase_class", "new.purchase_class"), "reclassified")
        .otherwise("recounted")
    )
    # Null struct fields compare as equal, so joining on a struct key is null-safe.
    return (
        to_key_value(old, "old")
        .join(to_key_value(new, "new"), "key", "full")
        .filter(~equal_null("old", "new"))
        .select(
            "key.*",
            change_kind.alias("change_kind"),
            col("old.purchase_class").alias("old_class"),
            col("new.purchase_class").alias("new_class"),
            count_delta("approved_tickets").alias("approved_change"),
            count_delta("canceled_tickets").alias("canceled_change"),
        )
    )


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``keys`` without shuffling ``df``. False positives may remain."""
    return BloomFilter(keys, keys.count()).passing(df)


def compute_fact_changes(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the changes a feed would make to the fact table, without building the full table.

    Only bookings that gain or lose a ticket are classified before and after, together with the
    other bookings of customers whose state is flagged ``is_reopened``.
    """
    updates = materialize(
        get_latest_deliveries(feed, "sale_id").select(*sales.columns), "current"
    )
    replaced = semi_join(
        _prefilter_by_keys(sales, updates.select("sale_id")), updates, ["sale_id"]
    )
    affected = materialize(
        replaced.unionByName(updates).select(*BOOKING_KEY).distinct(), "touched"
    )
    partials = to_partial_aggregates(sales)
    before = materialize(
        semi_join(_prefilter_by_keys(partials, affected), affected, BOOKING_KEY),
        "before",
    )
    after = upsert_records(before, to_partial_aggregates(updates), "sale_id")

    hot_customers = find_hot_customers(sales.unionByName(updates))
    customers = affected.select(*CUSTOMER_KEY)
    candidates = standings.build_customer_states(
        _prefilter_by_keys(partials, customers), hot_customers
    )
    old_states = materialize(
        candidates.join(customers.distinct(), *CUSTOMER_KEY, "semi"), "standings"
    )
    new_states = materialize(
        standings.update_customer_states(old_states, before, after, hot_customers),
        "standings",
    )
    reopened_keys = new_states.filter("is_reopened").select(*CUSTOMER_KEY)
    reopened = salted_join(
        _prefilter_by_keys(partials, reopened_keys),
        reopened_keys,
        hot_customers,
        "left_semi",
    )
    unchanged = materialize(anti_join(reopened, affected, BOOKING_KEY), "others")

    old = before.unionByName(unchanged)
    new = after.unionByName(unchanged)
    return compare_facts(
        standings.classify_from_states(old, old_states, hot_customers),
        standings.classify_from_states(
            new,
            standings.finalise_customer_states(new_states, unchanged),
            hot_customers,
        ),
    )


def build_age_band_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of customer age bands.

    The band from the customer table has a null ``valid_from`` and the current band a null
    ``valid_to``. Each period ends when the next begins. Updates that leave the band unchanged do
    not create a new version.
    """
    updates = (
        feed.filter(all_not_null(*CUSTOMER_KEY))
        .groupBy(*CUSTOMER_KEY, col("recorded_at").alias("valid_from"))
        .agg(max_by("age", "delivery_id").alias("age"))
    )
    states = updates.unionByName(
        deduplicate_customers(customers), allowMissingColumns=True
    ).select(*CUSTOMER_KEY, "valid_from", age_band(col("age")).alias("age_band"))

    def build_periods(df: DataFrame, groups: WindowedGroups) -> DataFrame:
        lagged = groups.with_previous(df, "band_before", "age_band", ["valid_from"])
        band_changes = lagged.filter(~equal_null("age_band", "band_before"))
        numbered = groups.with_row_number(band_changes, "version_no", ["valid_from"])
        return groups.with_previous(
            numbered, "valid_to", "valid_from", [desc("version_no")]
        )

    return apply_per_group(states, find_hot_customers(feed), build_periods).select(
        *CUSTOMER_KEY,
        col("version_no").cast("int"),
        "age_band",
        "valid_from",
        "valid_to",
    )


def with_age_band_at_purchase(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the age band as of the end of each purchase date, its version, and the current band.

    ``periods`` is the output of ``build_age_band_history``. Only each day's last version can be
    valid at the end of that day, so the date range bounds the array searched for each sale.
    """
    timelines = (
        periods.groupBy(*CUSTOMER_KEY, col("valid_from").cast("date").alias("since"))
        .agg(F.max(struct("version_no", "age_band")).alias("last"))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            sort_array(collect_list(struct("last.*", "since")), False).alias("timeline")
        )
    )
    day = col("purchase_date")
    started_periods = F.filter(
        "timeline", lambda period: coalesce(period["since"], day) <= day
    )
    return salted_join(sales, timelines, find_hot_customers(sales)).select(
        *sales.columns,
        get(started_periods, 0)["age_band"].alias("band_at_purchase"),
        get(started_periods, 0)["version_no"].alias("version_no"),
        get("timeline", 0)["age_band"].alias("current_band"),
    )
