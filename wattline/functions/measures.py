"""Column expressions shared by the transforms, gates and analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text a feed uses for a missing measure, compared after trimming and in any case.
MISSING_TOKENS = ("", "na", "n/a", "nan", "null")

# A month written as YYYY-MM with month 01..12.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# Decimal domains of the star schema's measures.
GENERATION_TYPE = DecimalType(12, 2)
PRICE_TYPE = DecimalType(10, 4)

# A number as the feeds write it: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c) -> Column:
    """True when the text is NULL or one of the missing-value tokens."""
    c = col(c)
    # No token begins with a sign, a point or a digit, which most texts do; only others are looked at closely.
    return c.isNull() | (~c.between("+", ":") & F.lower(F.trim(c)).isin(*MISSING_TOKENS))


def measure_text(c) -> Column:
    """The raw text unchanged, or NULL when it is a missing-value token."""
    c = col(c)
    return F.when(~is_missing_token(c), c)


def typed_measure(c, dtype: DecimalType) -> Column:
    """Text to a decimal, rounded half away from zero to the type's scale.

    Missing tokens give NULL. Any other text that is not a number that fits
    fails the query (the cast runs in ANSI mode).
    """
    c = col(c)
    return F.when(~is_missing_token(c), F.trim(c).cast(dtype))


def is_number_text(c) -> Column:
    return F.trim(col(c)).rlike(NUMBER_PATTERN)


def measure_problem(c, dtype: DecimalType) -> Column:
    """'not_a_number', 'out_of_range' or NULL for a raw measure text."""
    c = col(c)
    trimmed = F.trim(c)
    return (F.when(is_missing_token(c), F.lit(None).cast("string"))
            .when(~trimmed.rlike(NUMBER_PATTERN), F.lit("not_a_number"))
            .when(trimmed.try_cast(dtype).isNull(), F.lit("out_of_range")))


def valid_period(c) -> Column:
    """True for a YYYY-MM month, false for any other text, NULL for NULL."""
    return col(c).rlike(PERIOD_PATTERN)


def period_to_date_id(c, strict: bool = True) -> Column:
    """YYYY-MM to the integer YYYYMM.

    With ``strict`` a malformed period fails the query; otherwise it gives NULL.
    NULL stays NULL.
    """
    c = col(c)
    as_int = F.replace(c, F.lit("-"), F.lit("")).cast("int")
    bad = F.raise_error(F.concat(F.lit("malformed period: "), c)) if strict else F.lit(None)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(valid_period(c), as_int).otherwise(bad.cast("int"))


def date_id_to_month_index(c) -> Column:
    """YYYYMM to a running month number, so that month arithmetic is subtraction."""
    c = col(c)
    return (F.floor(c / 100) * 12 + (c % 100) - 1).cast("int")


def period_to_month_index(c) -> Column:
    c = col(c)
    return (F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1)


def month_index_to_period(c) -> Column:
    c = col(c)
    return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"))


def exact_mean(c) -> Column:
    """Mean of a decimal column with 22 or more places, so that a later
    rounding to a few places is exact (Spark's ``avg`` keeps only four more
    places than its input)."""
    c = col(c)
    return F.try_divide(F.sum(c), F.count(c))


def round_to(c, places: int, precision: int) -> Column:
    """Round half away from zero and fix the decimal type."""
    return F.round(col(c), places).cast(DecimalType(precision, places))


def rounded_mean(c, places: int = 2, precision: int = 14) -> Column:
    return round_to(exact_mean(c), places, precision)


def percent_of(part, whole, places: int = 2, precision: int = 24) -> Column:
    """part * 100 / whole rounded; NULL when either is NULL or whole is zero."""
    return round_to(F.try_divide(col(part) * 100, col(whole)), places, precision)


def not_in_keep_null(c, values) -> Column:
    """Keeps rows whose value is not listed, and rows whose value is NULL."""
    values = list(values)
    if not values:
        return F.lit(True)
    return ~F.coalesce(col(c).isin(*values), F.lit(False))
