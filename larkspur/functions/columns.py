"""Small Column -> Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_int(col: Column | str) -> Column:
    """Text code compared as an integer: '0100' and '100' give 100, junk gives NULL."""
    return _c(col).try_cast("bigint")


# Seeded hashes are whole numbers from 0 up to this one, itself left out.
HASH_RANGE = 2**60


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A deterministic long in [0, 2^60) from ``md5('<seed>:<key>:...')``.

    The value depends only on the seed and the key, never on partitioning or
    row order, so a split or a sample drawn from it is the same on any layout.
    The first 15 hex digits of the digest are read as a base-16 long.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(_c(k).cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def income_class(col: Column | str = "income") -> Column:
    """Income text trimmed of blanks and of one final '.'; NULL stays NULL."""
    t = F.trim(_c(col))
    return F.when(t.endswith("."), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)


def income_label(col: Column | str = "income") -> Column:
    """0 for '<=50K' (trimmed, one final '.' removed), 1 for other text, NULL for NULL."""
    cls = income_class(col)
    return F.when(cls.isNull(), F.lit(None).cast("int")).when(cls == "<=50K", F.lit(0)).otherwise(F.lit(1))
