"""Declared schemas and the key columns for each grain of the sales data.

From finest to coarsest grain: a *ticket row* is one sale record; a *purchase row* groups a leg's
tickets by date and month label; a *leg* is one direction and destination of a booking; a *booking*
is one customer's booking code. The source enforces no constraints, so any field may be null and
both keys and entire rows may be duplicated.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable ones."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


CUSTOMER_KEY = ("customer_id",)
BOOKING_KEY = (*CUSTOMER_KEY, "booking_ref")
LEG_KEY = (*BOOKING_KEY, "purchase_type", "destination")
PURCHASE_KEY = (
    *BOOKING_KEY,
    "purchase_date",
    "destination",
    "purchase_month",
    "purchase_type",
)

SALES = columns(
    sale_id=LongType(),
    customer_id=LongType(),
    booking_ref=StringType(),
    purchase_date=DateType(),
    purchase_month=StringType(),
    purchase_type=StringType(),
    destination=StringType(),
    sale_status=StringType(),
)

CUSTOMERS = columns(
    customer_id=LongType(),
    signup_date=DateType(),
    signup_month=StringType(),
    age=IntegerType(),
)

DELIVERY = columns(
    delivery_id=LongType(),
    received_at=TimestampNTZType(),
    recorded_at=TimestampNTZType(),
)

SALES_FEED = columns(*DELIVERY, *SALES)
CUSTOMER_FEED = columns(*DELIVERY, *CUSTOMERS)

CSV_LINES = columns(file_name=StringType(), line_no=LongType(), line_text=StringType())

PURCHASE_FACT = columns(
    *(SALES[name] for name in PURCHASE_KEY),
    approved_tickets=LongType(),
    canceled_tickets=LongType(),
    purchase_class=StringType(),
)

CUSTOMER_DIM = columns(
    customer_id=LongType(),
    signup_date=DateType(),
    signup_month=StringType(),
    age=StringType(),
    age_band=StringType(),
)
