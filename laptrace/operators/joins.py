"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a per-session or per-driver side that is broadcast.
BROADCAST_ROW_LIMIT = 200_000


def attach(big: DataFrame, small: DataFrame, on, how: str = "left", row_bound: int | None = None) -> DataFrame:
    """Join a small side (one row per key) onto a big one.

    ``row_bound`` is a proven upper bound on ``small``'s rows (for example the
    number of listed sessions).  Within the limit the small side is broadcast,
    so the big side keeps its partitioning and is not shuffled.  Without a
    bound, or beyond the limit, a plain join lets adaptive execution measure
    the small side at run time: it broadcasts when that side turns out small
    and otherwise falls back to a sort-merge join with skew splitting.
    """
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
