"""Reproducible, partition-independent random order and draws from a row key.

A row's place in "hash order" is its MD5 digest of ``seed:key`` (lower-case
hex), with the key breaking ties. Unlike ``rand()`` or ``randomSplit`` the
result does not depend on how the data is partitioned, so reruns, restarts
and other engines agree row for row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Leading digits of the hash that a draw is made of.
DRAW_DIGITS = 8


def _seed_col(seed: int | Column) -> Column:
    return F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")


def hash_order(key: Column | str, seed: int | Column = 42) -> Column:
    """Lower-case hex MD5 of ``seed + ':' + key`` (key written in decimal)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(_seed_col(seed), F.lit(":"), k.cast("string")))


def uniform_draw(key: Column | str, seed: int | Column = 42) -> Column:
    """A draw in [0, 1): the first eight hex digits of :func:`hash_order` over 2^32."""
    h = hash_order(key, seed)
    return F.conv(F.substring(h, 1, DRAW_DIGITS), 16, 10).cast("double") / F.lit(4294967296.0)


def draw_limit(share: Column) -> Column:
    """The text that :func:`hash_order` of a row is below exactly if its :func:`uniform_draw` is below ``share``.

    The first ``DRAW_DIGITS`` digits of the hash are enough to compare with it, which spares turning each row's
    digits into a number. A share of 1 or more is above every digest.
    """
    above = F.ceil(F.greatest(share, F.lit(0.0)) * F.lit(4294967296.0))
    return F.when(above >= 4294967296, F.lit("g")).otherwise(F.lpad(F.lower(F.hex(above)), DRAW_DIGITS, "0"))
