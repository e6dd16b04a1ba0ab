"""Per-customer state that can be updated incrementally without reading unchanged bookings.

Each state row holds the ``earliest`` row's date, sale id and booking code, the number of ``settled``
bookings (with an approval or a cancellation), and how many of those are ``purchases``. Classification
depends only on the first booking and on whether there are zero, one or multiple purchases. Only when
these inputs change is a customer *reopened*, meaning all their rows are reclassified. A sales counter
appears in every change batch but almost never needs reclassification.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    isnull,
    least,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType

from fareledger.functions.tickets import all_not_null, sum_or_zero
from fareledger.operators.classification import with_net_status, with_purchase_class
from fareledger.operators.history import (
    HISTORY_ORDER,
    earliest_row,
    history_columns,
    purchase_contribution,
)
from fareledger.operators.legs import merge_partial_aggregates, assign_leg_counts
from fareledger.operators.skew import HotKeys, Transform
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY, SALES, columns

CUSTOMER_STATE_SCHEMA = columns(
    customer_id=LongType(),
    earliest=columns(*(SALES[name] for name in HISTORY_ORDER)),
    settled=LongType(),
    purchases=LongType(),
)


def _purchase_total(prefix: str = "") -> Column:
    """Return the state's purchase count, or null if it has no settled bookings."""
    return when(col(f"{prefix}settled") > 0, col(f"{prefix}purchases"))


def build_customer_states(tallies: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build customer states from ``tallies`` alone. Non-hot customers require a single sort."""
    return hot_keys.route(
        tallies.filter(all_not_null(*CUSTOMER_KEY)),
        _aggregate_customer_states,
        _aggregate_customer_states,
    )


def _aggregate_customer_states(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy(*BOOKING_KEY)
        .agg(
            earliest_row().alias("earliest"),
            purchase_contribution(F.sum("approved"), F.sum("canceled")).alias("stands"),
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.min("earliest").alias("earliest"),
            count("stands").alias("settled"),
            sum_or_zero("stands").alias("purchases"),
        )
    )


def _label_inputs(prefix: str = "") -> Column:
    total = _purchase_total(prefix)
    return struct(col(f"{prefix}earliest.booking_ref"), total > 0, total > 1)


def update_customer_states(
    stored_states: DataFrame,
    old_tallies: DataFrame,
    new_tallies: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Update stored states by replacing the changed bookings' old tallies with their new ones.

    ``is_reopened`` flags customers whose other bookings may need reclassification. This includes
    customers whose earliest row was retracted: the next earliest may be in any booking, so
    ``earliest`` is provisional until ``finalise_customer_states`` checks the unchanged bookings.
    """

    def nest_state(states: DataFrame, name: str) -> DataFrame:
        return states.select(
            *CUSTOMER_KEY, struct("earliest", "settled", "purchases").alias(name)
        )

    def update_count(name: str) -> Column:
        old, removed, added = (
            zeroifnull(f"{prefix}.{name}") for prefix in ("old", "lost", "gained")
        )
        return (old - removed + added).alias(name)

    retained_earliest = when(
        ~equal_null("old.earliest", "lost.earliest"), col("old.earliest")
    )
    is_retracted = isnull("earliest") | (col("earliest") > col("old.earliest"))
    needs_reclassification = all_not_null("old") & (
        is_retracted | (_label_inputs() != _label_inputs("old."))
    )
    return (
        nest_state(stored_states, "old")
        .join(
            nest_state(build_customer_states(old_tallies, hot_keys), "lost"),
            list(CUSTOMER_KEY),
            "left",
        )
        .join(
            nest_state(build_customer_states(new_tallies, hot_keys), "gained"),
            list(CUSTOMER_KEY),
            "full",
        )
        .select(
            *CUSTOMER_KEY,
            "old",
            least(retained_earliest, "gained.earliest").alias("earliest"),
            update_count("settled"),
            update_count("purchases"),
        )
        .select(
            *CUSTOMER_STATE_SCHEMA.names, needs_reclassification.alias("is_reopened")
        )
    )


def finalise_customer_states(
    updated_states: DataFrame, unchanged_tallies: DataFrame
) -> DataFrame:
    """Resolve ``earliest`` in the updated states using the reopened customers' unchanged tallies."""
    earliest_unchanged = unchanged_tallies.groupBy(*CUSTOMER_KEY).agg(
        earliest_row().alias("elsewhere")
    )
    return (
        updated_states.join(earliest_unchanged, list(CUSTOMER_KEY), "left")
        .withColumn("earliest", least("earliest", "elsewhere"))
        .select(*CUSTOMER_STATE_SCHEMA.names)
    )


def classify_from_states(
    tallies: DataFrame, states: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build classified fact rows from tallies and customer states, keeping the tally columns.

    ``tallies`` must cover complete bookings. Tallies of non-hot customers are shuffled once, and
    the states of hot customers are broadcast.
    """

    def make_join_transform(lookup: DataFrame) -> Transform:
        return lambda df: assign_leg_counts(merge_partial_aggregates(df)).join(
            lookup, *CUSTOMER_KEY, "left"
        )

    hot_states = broadcast(states.filter(hot_keys.could_be_hot))
    return (
        hot_keys.route(
            tallies,
            ordinary=make_join_transform(states),
            hot=make_join_transform(hot_states),
        )
        .withColumns(history_columns(col("earliest"), _purchase_total()))
        .transform(with_net_status)
        .transform(with_purchase_class)
    )
