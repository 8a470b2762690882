"""Star-schema joins and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension or lookup may have to be broadcast. Every joined
# side here is a handful of short columns, so this bounds the broadcast to tens of MB.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows. Costs one scan that stops early:
    only `max_rows + 1` rows are ever counted."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after checking its row count; otherwise leave the
    join strategy to Spark (sort-merge, or a runtime switch by adaptive execution)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column,
               cols: Sequence[Column | str] | None = None) -> DataFrame:
    """Inner equi-join; unmatched rows on either side vanish, NULL keys never match."""
    out = left.join(right, on, "inner")
    return out.select(*cols) if cols else out


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join to a small lookup on shared column names: every row of `df` is kept,
    a miss gives NULL. The lookup is broadcast when its size is proven small."""
    return df.join(maybe_broadcast(lookup, max_rows), on, "left")


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL aligned by column name; a column missing on one side is an error."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
