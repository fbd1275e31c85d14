"""Repeatable pseudo-random numbers derived from row content.

``DataFrame.randomSplit`` and ``sample`` draw from a per-partition generator,
so the same seed gives different rows when the input is partitioned
differently. Deriving the number from a seed and the row's key (or, without a
key, the whole row) makes splits and samples repeatable on any cluster layout.
Identical rows get identical numbers, which is harmless: they are
interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def uniform(seed: int, columns: Sequence[str | Column], salt: str = "split") -> Column:
    """A number in [0, 1) that depends only on ``seed``, ``salt`` and the row.

    Different salts give independent numbers for the same row, so a sample, a
    split and the folds cut from one of its parts do not line up.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
