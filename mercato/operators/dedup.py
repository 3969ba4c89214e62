"""Keep one row per key, chosen by an explicit order.

Implemented as a grouped ``min``/``max`` over a struct of order and payload:
the aggregation is partial, so repeated copies of a hot key collapse on the
map side before the shuffle, and the choice is deterministic as long as the
order key is unique within a group (callers pass tie-breakers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], first: bool) -> DataFrame:
    # Columns that give the order stand in the struct once, ahead of the others.
    named = [o for o in order if isinstance(o, str)]
    ranks = [(F.col(o) if isinstance(o, str) else o).alias(f"_{i}") for i, o in enumerate(order)]
    place = {o: f"_{i}" for i, o in enumerate(order) if isinstance(o, str)}
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*ranks, *[F.col(c).alias(f"_of_{c}") for c in payload if c not in named])
    out = df.groupBy(*keys).agg((F.min if first else F.max)(packed).alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[place.get(c, f"_of_{c}")].alias(c) for c in payload])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``."""
    return _pick(df, keys, order, True)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``."""
    return _pick(df, keys, order, False)
