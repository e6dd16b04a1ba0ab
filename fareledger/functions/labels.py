"""Business labels: age bands, purchase classes and placeholders for missing values.

Dashboards filter on these labels, so they must match exactly, including accents and spacing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Placeholder for a missing age or destination after cleaning.
NOT_INFORMED = "Não Informado"

# Age bands as (label, min_age, max_age) with inclusive bounds, followed by the open-ended top band
# and the fallback label for ages that match no band.
AGE_BANDS = (
    ("1-17", None, 17),
    ("18-29", 18, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-60", 50, 60),
)
OLDEST_BAND = "+60"
UNCLASSIFIED_BAND = "Não Classificado"
KNOWN_BANDS = (*(label for label, _, _ in AGE_BANDS), OLDEST_BAND)

# Purchase classes. A "single" buyer has one active booking; a "repeat" buyer has more than one.
NO_PURCHASE = "Sem Compra"
FIRST_OF_SINGLE_BUYER = "Primeira Compra(Única)"
FIRST_OF_REPEAT_BUYER = "Primeira Compra"
FIRST_CANCELED = "Primeira Compra(Cancelada)"
LATER_OF_SINGLE_BUYER = "Compra Única(Recompra)"
LATER_OF_REPEAT_BUYER = "Recompra"
LATER_CANCELED_OF_SINGLE_BUYER = "Compra Cancelada(Recompra)"
LATER_CANCELED_OF_REPEAT_BUYER = "Compra Cancelada"


def fill_null_label(value: Column, label: str = NOT_INFORMED) -> Column:
    """Cast to string and replace nulls with ``label``. Empty strings are left unchanged."""
    return coalesce(value.cast("string"), lit(label))


def age_band(age: Column) -> Column:
    """Map an age in years to its band. Zero and negative ages fall into the youngest band."""
    band = when(age > AGE_BANDS[-1][2], OLDEST_BAND)
    for label, min_age, max_age in AGE_BANDS:
        in_band = age <= max_age if min_age is None else age.between(min_age, max_age)
        band = band.when(in_band, label)
    return band.otherwise(UNCLASSIFIED_BAND)


def purchase_class(
    total_purchases: Column, is_first: Column, is_active: Column
) -> Column:
    """Return the class of a purchase row, or null if no class applies.

    ``total_purchases`` is the customer's number of active bookings, ``is_first`` indicates whether
    the row belongs to the customer's first booking, and ``is_active`` whether it has tickets left.
    """

    def label_by_buyer_type(single_label: str, repeat_label: str) -> Column:
        return when(total_purchases == 1, single_label).otherwise(repeat_label)

    first_class = when(
        is_active, label_by_buyer_type(FIRST_OF_SINGLE_BUYER, FIRST_OF_REPEAT_BUYER)
    ).otherwise(FIRST_CANCELED)
    later_class = when(
        is_active, label_by_buyer_type(LATER_OF_SINGLE_BUYER, LATER_OF_REPEAT_BUYER)
    ).otherwise(
        label_by_buyer_type(
            LATER_CANCELED_OF_SINGLE_BUYER, LATER_CANCELED_OF_REPEAT_BUYER
        )
    )
    buyer_class = when(is_first, first_class).when(~is_first, later_class)
    non_buyer_class = when(~is_active, NO_PURCHASE)
    return when(total_purchases > 0, buyer_class).when(
        total_purchases == 0, non_buyer_class
    )
