"""Column-expression helpers shared by the jobs. All are Spark built-ins, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seconds since 1970 that fall in years 1 to 9999, the range of a timestamp.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar month of a timestamp in zone ``tz`` as the integer yyyyMM (null stays null)."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz), col_(ts))
    return (F.year(wall) * 100 + F.month(wall)).cast("int")


def unit_hash(seed: int | str, *keys: Column | str) -> Column:
    """A reproducible uniform draw in [0, 1) from ``seed`` and the key columns.

    The first 8 hex digits of md5(seed:key…) read as an integer and divided by 2^32. It depends
    only on the values, never on partitioning or row order, unlike ``rand(seed)``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col_(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def tag_terms(tag: Column | str) -> Column:
    """Lower-cased tag text split on '|' and white space, empty pieces dropped; null gives []."""
    parts = F.split(F.lower(col_(tag)), r"[|\s]+")
    return F.coalesce(F.filter(parts, lambda x: x != F.lit("")), F.array().cast("array<string>"))


def int_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward negative infinity, null when dividing by zero."""
    return F.floor(F.try_divide(a, b)).cast("long")
