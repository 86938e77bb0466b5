"""Strict conversions between strings, dates and numbers. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
ID_PATTERN = r"[0-9]{1,18}"

# Strings that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def prevent_pushdown(value: Column) -> Column:
    """Return the value unchanged, but block predicate pushdown through its ``select`` or ``withColumn``.

    Spark pushes a filter below a projection by inlining the column's whole expression once per
    reference. It cannot do so with a generator, and this one always generates exactly one row.
    """
    return F.explode(F.array(value))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def finite_or_null(number: Column | str) -> Column:
    return F.when(is_finite(number), _as_column(number))


def parse_date(text: Column | str) -> Column:
    """Parse a date in yyyy-M-d format. A plain cast would also accept '2020-07' or a timestamp."""
    return F.when(is_full_match(text, DATE_PATTERN), _as_column(text).try_cast("date"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    return F.when(
        is_full_match(text, DECIMAL_PATTERN),
        finite_or_null(_as_column(text).try_cast("double")),
    )


def parse_id(text: Column | str) -> Column:
    """Parse an identifier of 1 to 18 digits, which always fits in a bigint."""
    return F.when(is_full_match(text, ID_PATTERN), _as_column(text).try_cast("bigint"))


def whole_part(number: Column | str) -> Column:
    """Truncate a number towards zero to a bigint; null if it is non-finite or out of range."""
    return F.when(F.abs(number) < 2.0**63, _as_column(number).try_cast("bigint"))


def six_decimals(number: Column) -> Column:
    """Format a double like C's ``%.6f``, rounding its exact value half to even.

    ``format_string`` instead rounds the shortest decimal representation half up, so it formats 1/128
    as 0.007813. ``format_number`` is exact only while a double has at least six decimals of precision;
    for larger values, the integer and fractional parts are formatted separately.
    """

    def format_fixed(value: Column) -> Column:
        return F.call_function("format_number", value, F.lit("0.000000"))

    magnitude = F.abs(number)
    int_part = F.when(
        magnitude < 2.0**63, number.try_cast("bigint").cast("string")
    ).otherwise(_format_large_integer(number))
    combined = F.concat(int_part, F.substring(format_fixed(magnitude % 1), 2, 7))
    return F.when((magnitude >= 2.0**33) & is_finite(number), combined).otherwise(
        format_fixed(number)
    )


def _format_large_integer(number: Column) -> Column:
    """Format a double beyond the bigint range exactly, by repeatedly doubling its leading bits in 18-digit limbs."""
    exponent = F.floor(F.log2(F.abs(number))) - 56
    base = 10**18
    n_limbs = 18
    zeros = F.array_repeat(F.lit(0).cast("bigint"), n_limbs - 1)
    initial_limbs = F.array_append(
        zeros, (F.abs(number) / F.pow(2, exponent)).cast("bigint")
    )

    def double_with_carry(limbs: Column, _: Column) -> Column:
        shifted = F.slice(limbs, 2, n_limbs)
        return F.zip_with(
            limbs,
            shifted,
            lambda high, low: 2 * high % base + F.when(2 * low >= base, 1).otherwise(0),
        )

    limbs = F.aggregate(
        F.sequence(F.lit(1), exponent), initial_limbs, double_with_carry
    )
    digits = F.array_join(
        F.transform(limbs, lambda limb: F.lpad(limb.cast("string"), 18, "0")), ""
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), F.ltrim(digits, F.lit("0")))
