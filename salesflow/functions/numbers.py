"""Numeric parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schemas import MONEY, MONEY_SUM


def parse_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a ``bigint``, returning null for other input or on overflow."""
    return F.when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))


def is_plain_decimal(text: Column) -> Column:
    """Check whether ``text`` is a plain decimal number: no padding, exponent, unit, NaN or infinity."""
    return text.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z")


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null for other input."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def is_negative(text: Column) -> Column:
    """Check whether a string in decimal or scientific notation is negative, regardless of magnitude."""
    return text.rlike(r"\A-[0.]*+[1-9]")


def parse_money(text: Column) -> Column:
    """Parse a string in decimal or scientific notation, rounding half up to cents. Return null on overflow.

    Long or scientific-notation values are first normalized to ``0.digits`` times a power of ten and truncated to
    the digits that can affect the result, so that extreme lengths or exponents cannot break the cast.
    """
    mantissa, exponent = (
        F.regexp_extract(text, r"([\d.]++)[eE]?+(.*+)", group) for group in (1, 2)
    )
    digits = F.regexp_replace(mantissa, r"\A[0.]++|\.", "")
    scale = F.length(F.regexp_extract(mantissa, r"\.(\d*+)", 1))
    power = F.length(digits) - scale + F.coalesce(exponent.try_cast("double"), F.lit(0))
    prefix = F.when(text.startswith("-"), "-0.").otherwise("0.")
    return (
        F.when(text.rlike(r"\A[\d.]{1,20}+\z"), text)
        .when((digits == "") | (power < -2), "0")
        .when(
            power <= 20,
            F.concat(
                prefix,
                F.left(digits, F.lit(24)),
                F.lit("e"),
                power.try_cast("int").cast("string"),
            ),
        )
        .try_cast(MONEY)
    )


def null_outside_range(value: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return F.when(value.between(low, high), value)


def bool_to_int(flag: Column) -> Column:
    """Cast true to 1 and false to 0, preserving nulls."""
    return flag.cast("int")


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply ``quantity`` by ``price`` exactly, using a decimal type wide enough to avoid overflow."""
    return (quantity.cast("decimal(19,0)") * price).cast(MONEY_SUM)


def sum_or_zero(value: Column) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none and null on overflow."""
    return F.when(F.count(value) == 0, 0).otherwise(F.try_sum(value))


def money_sum(amount: Column) -> Column:
    """Aggregate monetary amounts exactly with `sum_or_zero`, using the widest decimal type."""
    return sum_or_zero(amount.cast(MONEY_SUM))
