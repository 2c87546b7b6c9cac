"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.text import _col, strip_ws
from churnlens.schema import NUMBER_PATTERN

_INF = float("inf")


def parse_number(c: str | Column) -> Column:
    """Lenient parse to double: stripped plain decimal text that is finite, else null.

    ``try_cast`` alone accepts ``NaN``, ``1d``, hexadecimal floats and infinities,
    so the text is first matched against a plain-number pattern and the result
    is kept only when finite (``1e999`` overflows to infinity and becomes null).
    """
    text = strip_ws(c)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def _small_int_value(c: str | Column) -> Column:
    lowered = F.lower(strip_ws(c))
    return (
        F.when(lowered == "true", F.lit(1.0))
        .when(lowered == "false", F.lit(0.0))
        .otherwise(parse_number(c))
    )


def small_int_problem(c: str | Column) -> Column:
    """Why text cannot be read as a tinyint flag: missing, unparseable, out_of_range, or null if fine."""
    c = _col(c)
    value = _small_int_value(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(value.isNull(), F.lit("unparseable"))
        .when((value <= -129) | (value >= 128), F.lit("out_of_range"))
    )


def parse_small_int(c: str | Column, column_name: str = "senior_citizen", strict: bool = True) -> Column:
    """Read a flag as tinyint: ``true``/``false`` give 1/0, numbers truncate toward zero.

    With ``strict`` a missing, unparseable or out-of-range value fails the job
    with an error naming the column, when the expression is evaluated;
    otherwise such values become null.
    """
    value = _small_int_value(c)
    ok = value.isNotNull() & (value > -129) & (value < 128)
    parsed = F.when(ok, value.cast("tinyint"))
    if not strict:
        return parsed
    message = F.concat(
        F.lit(f"Column {column_name} has a value that is not a small integer: "),
        F.coalesce(_col(c), F.lit("<missing>")),
    )
    return F.when(ok, value.cast("tinyint")).otherwise(F.raise_error(message))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale by 10^digits, round to the nearest integer with ties to even, unscale.

    This rounds the scaled binary value, so 0.125 gives 0.12 and 0.545 gives
    0.55 at two digits; ``F.round`` and ``F.bround`` round the decimal value
    and differ on such inputs.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


# Exact, order-independent sums of money and other double measures: what a
# value has below 2**40 is read as a decimal with 12 places, so partition order
# cannot change a total or flip a rounding tie, and reruns give identical results.
EXACT_DECIMAL = "decimal(38,12)"
LARGE = float(2**40)


def exact_parts(c: str | Column) -> tuple[Column, Column]:
    """A double value as a decimal below 2**40 and the multiple of 2**40 that is left."""
    value = _col(c)
    rest = value % F.lit(LARGE)
    return rest.cast(EXACT_DECIMAL), value - rest


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column, returned as double; null if all null.

    Each value is split into a multiple of 2**40, summed as a double, and the
    rest, summed as a decimal. Multiples add up without rounding until their
    sum passes 2**93, so no finite value is too large and ordinary sums are
    exact.
    """
    rest, large = exact_parts(c)
    return F.sum(rest).cast("double") + F.sum(large)


def exact_avg(c: str | Column) -> Column:
    """Mean of a double column: the exact sum as a double, divided by the count.

    Null when every value is null. Only the final division is in binary
    floating point, so the result does not depend on partition order.
    """
    n = F.count(_col(c))
    return F.when(n > 0, exact_sum(c) / n)
