"""Arithmetic that stays exact for any 64-bit input and in any session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity: -1 / 10 is -1."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def unsigned_remainder(value: Column, divisor: int) -> Column:
    """Return ``value`` modulo ``divisor``, interpreting ``value`` as an unsigned 64-bit integer."""
    sign_correction = when(value < 0, 2**64 % divisor).otherwise(0)
    return (pmod(value, lit(divisor)) + sign_correction) % divisor


def exact_product(value: Column, count: Column) -> Column:
    """Multiply a 64-bit value by a row count, using decimals to avoid overflow."""
    return value.cast("decimal(19,0)") * count.cast("decimal(18,0)")


def exact_sum(values: Column) -> Column:
    """Sum an array of 64-bit values exactly. The 32-bit halves are summed as longs because decimals are slow."""
    high_sum = aggregate(
        values, lit(0).cast("long"), lambda acc, x: acc + shiftright(x, 32)
    )
    low_sum = aggregate(
        values, lit(0).cast("long"), lambda acc, x: acc + x.bitwiseAND(2**32 - 1)
    )
    return (
        high_sum.cast("decimal(19,0)") * 2**32 + low_sum.cast("decimal(19,0)")
    ).cast("decimal(38,0)")


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))
