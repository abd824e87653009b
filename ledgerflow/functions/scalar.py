"""Small scalar expressions: parity, greeting prefix and count-map helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix the greeting function puts before its argument.
GREETING_PREFIX = "hello1 "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def remainder_flag(col: Column | str, divisor: int = 2) -> Column:
    """Remainder with the sign of the dividend (-3 gives -1), unlike ``pmod``."""
    return _c(col) % F.lit(divisor)


def is_even(col: Column | str) -> Column:
    """True for even values (0 and -2 included); null stays null and so is not kept."""
    return remainder_flag(col) == F.lit(0)


def in_range(col: Column | str, lo: int = 10, hi: int = 20) -> Column:
    """``lo <= value <= hi``, both ends included."""
    return _c(col).between(F.lit(lo), F.lit(hi))


def concat_prefix(col: Column | str, prefix: str = GREETING_PREFIX) -> Column:
    """``prefix`` followed by the value; a null value gives null."""
    return F.concat(F.lit(prefix), _c(col))


def map_get_default(m: Column | str, key: Column | str, default: int = 0) -> Column:
    """Value of ``key`` in map ``m``, or ``default`` when the key is absent."""
    k = F.lit(key) if isinstance(key, str) and not isinstance(key, Column) else key
    return F.coalesce(F.try_element_at(_c(m), k), F.lit(default).cast("bigint"))


def single_count_map(key: Column | str, value: Column | str) -> Column:
    """A one-entry map ``{key: value}``."""
    return F.create_map(_c(key), _c(value).cast("bigint"))


def count_entry(word: Column | str, cnt: Column | str) -> Column:
    """``word=count`` text, count in decimal without padding."""
    return F.concat(_c(word), F.lit("="), _c(cnt).cast("string"))
