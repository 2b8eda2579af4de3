"""Exact rounding, null-safe sums and deterministic pseudorandom numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_BITS = 52


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers and round to the nearest integer, with ties rounded away from zero.

    Uses integer arithmetic because a floating-point quotient cannot always represent ties exactly.
    """
    divisor = F.lit(divisor)
    quotient = F.call_function("div", dividend, divisor)
    return quotient + F.call_function("div", dividend % divisor * 2, divisor)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal place."""
    return divide_half_up(part * 1000, total) / 10


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def format_whole_number(value: Column | str) -> Column:
    """Format a number for a dashboard card: rounded half up to an integer, without separators."""
    return F.round(value).cast("bigint").cast("string")


def hashed_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(str(seed)), *keys), 64 - _UNIFORM_BITS
    )
    return (hash_bits + 0.5) / float(2**_UNIFORM_BITS)
