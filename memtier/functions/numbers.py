"""Lenient number reading for JSON members read as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for every 64-bit integer, with room for a fraction.
_DECIMAL = "decimal(38,18)"


def _whole_part(text: Column) -> Column:
    """The part of a plain number before its point, null for any other text."""
    whole = F.regexp_extract(text, r"^\s*([+-]?[0-9]*)\.[0-9]*\s*$", 1)
    return F.when(text.rlike(r"^\s*[+-]?\.[0-9]+\s*$"), F.lit(0)).otherwise(whole.try_cast("bigint"))


def lenient_long(text: Column) -> Column:
    """Text of a JSON number or numeric string as a long, truncated toward zero.

    "38" and 38 give 38, 38.4 gives 38, -3.7 gives -3, 1e3 gives 1000. Null
    for null, for text that is not a number, and for numbers outside 64 bits.
    Integers take the fast path; of a plain fraction only the part before the
    point is read, so no rounding can lift it; only powers of ten go through a
    decimal. JSON numbers without quotes come with the precision of a double.
    """
    return F.coalesce(text.try_cast("bigint"), _whole_part(text), text.try_cast(_DECIMAL).try_cast("bigint"))


_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def not_a_number(text: Column) -> Column:
    """True where text is present but is not a number."""
    return text.isNotNull() & lenient_long(text).isNull() & ~text.rlike(_NUMBER)


def out_of_range(text: Column) -> Column:
    """True where text is a number that 64 bits cannot hold."""
    return lenient_long(text).isNull() & F.coalesce(text.rlike(_NUMBER), F.lit(False))


def strict_long(number: Column) -> Column:
    """A variant that holds a JSON integer as a long; null for quoted numbers, fractions, words or overflow."""
    return F.when(F.schema_of_variant(number) == "BIGINT", F.try_variant_get(number, "$", "bigint"))


def decimal_sum(values: Column) -> Column:
    """Sum without overflow: 64-bit values added as decimal(38,0)."""
    return F.sum(values.cast("decimal(38,0)"))


def exact_sum(values: Column) -> Column:
    """Sum of 64-bit values without overflow, as decimal(38,0).

    The upper and the lower 32 bits are added up as longs, which costs less time
    and memory per group than decimals and is exact for over two billion values.
    """
    upper, lower = (half.cast("decimal(19,0)") for half in _halves(values))
    return (upper * F.lit(1 << 32).cast("decimal(10,0)") + lower).cast("decimal(38,0)")


def _halves(values: Column) -> tuple[Column, Column]:
    """Sums of the upper and of the lower 32 bits."""
    return F.sum(F.shiftright(values, 32)), F.sum(values.bitwiseAND(F.lit(0xFFFFFFFF)))


def truncating_div(total: Column, n: Column) -> Column:
    """total div n, truncated toward zero (-7 div 2 is -3), as a long."""
    return F.call_function("div", total, n).cast("bigint")


def exact_average(values: Column) -> Column:
    """Exact sum of 64-bit values over their number, truncated toward zero.

    A total that surely fits in 64 bits is divided as a long, any other as a decimal.
    """
    upper, lower = _halves(values)
    n = F.count(values)
    short = upper.between(-(1 << 30), (1 << 30) - 1) & (n < 1 << 30)
    as_long = F.call_function("div", F.shiftleft(upper, 32) + lower, n)
    return F.when(short, as_long).otherwise(truncating_div(exact_sum(values), n))


def decimal_average(values: Column) -> Column:
    """The same average from a sum that is kept as a decimal."""
    return truncating_div(decimal_sum(values), F.count(values))
