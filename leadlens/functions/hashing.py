"""Deterministic hash columns used for draws and stand-in weights.

Draws are made by hashing row content with a seed instead of a random stream,
so a selection is the same however the data is partitioned or recomputed
after a lost executor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first eight hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def stand_in_weight(term: Column | str) -> Column:
    """Fixed term weight (h mod 2001 - 1000) / 1024 with h = md5_prefix_int('w:' + term).

    Every weight is a multiple of 1/1024 below 1 in size, so sums of them are
    exact in binary floating point and equal scores are real ties.
    """
    t = F.col(term) if isinstance(term, str) else term
    h = md5_prefix_int(F.concat(F.lit("w:"), t))
    return (F.pmod(h, F.lit(2001)) - 1000).cast("double") / 1024.0


def uniform(*cols: Column) -> Column:
    """A value in [0, 1) that is a deterministic function of the columns."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / _TWO_53
