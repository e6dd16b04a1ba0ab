"""Strict parsing and normalization of exported text."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, lower, regexp_replace, trim, when

# The pattern that values of each type must match, ordered from the narrowest type to the widest.
# A plain cast is more lenient: it trims spaces and parses "2024-01" as a date.
VALUE_FORMS = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_strict(text: Column, type_name: str) -> Column:
    """Parse text as the given type, returning null if it is malformed, invalid or out of range."""
    if type_name == "string":
        return text
    is_valid = text.rlike(VALUE_FORMS[type_name])
    if type_name == "int":
        # Each failed cast throws an exception inside Spark, which is slow if every value overflows.
        is_valid &= text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    return when(is_valid, text.try_cast(type_name))


def normalize_text(text: Column) -> Column:
    """Lowercase the text, decompose Unicode, strip accents, and collapse and trim spaces."""
    # Spark SQL has no Unicode normalization function, but ships the ICU library for its collations.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lower(text), lit(False)
    )
    unaccented = regexp_replace(decomposed, r"\p{InCombiningDiacriticalMarks}", "")
    return when(text.isNotNull(), trim(regexp_replace(unaccented, " +", " ")))
