"""Growing registers that many rows are looked up in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a register up to which every executor gets a copy of it: a few hundred MB.
MOST_COPIED = 2_000_000


def lookup(register: DataFrame, key: str, members: DataFrame | None = None) -> DataFrame:
    """``register`` for a join by its unique ``key``: copied to all executors, so that the other side needs no shuffle.

    A longer one is dealt out by key, so that adaptive execution may split the rows of a frequent key.
    ``members`` are the register's keys, if they are cheaper to count."""
    count = (register if members is None else members).count()
    return F.broadcast(register) if count <= MOST_COPIED else register.repartition(key)
