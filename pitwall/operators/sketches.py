"""Approximate aggregates with stated error bounds, built on Spark's mergeable sketches.

All three are computed per partition and merged, so no group is ever gathered whole:
HyperLogLog++ registers for distinct counts, Greenwald-Khanna summaries for quantiles, and
bounded frequent-item counters for heavy hitters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, alias: str,
                    rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of `col` per group (HyperLogLog++, relative
    standard deviation `rsd`; 0.01 keeps every estimate well inside 5%)."""
    return df.groupBy(*keys).agg(
        F.greatest(F.approx_count_distinct(col, rsd).cast("double"), F.lit(1.0)).alias(alias))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                     probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of `col` per group: each returned value is a value of the
    column whose rank is within n / accuracy of the requested rank. Also returns n."""
    q = F.percentile_approx(col, list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of `col` holding at least `min_share` of the non-NULL rows, with their counts.

    Pass 1 finds candidates with Spark's frequent-items sketch at half the support, which
    returns every value above the support (and possibly some below). Its output is bounded
    by 2 / min_share values. Pass 2 counts only those candidates, exactly, with a filter
    and a partially aggregated group-by, then applies the threshold to the exact counts.
    """
    rows = df.select(col).filter(F.col(col).isNotNull())
    support = min_share / 2
    found = rows.stat.freqItems([col], support).collect()[0][0]
    candidates = [v for v in found if v is not None]
    n = rows.count()
    counts = (rows.filter(F.col(col).isin(candidates) if candidates else F.lit(False))
              .groupBy(col).agg(F.count(F.lit(1)).alias("entries")))
    return (counts.filter(F.col("entries") >= F.lit(min_share * n))
            .select(col, "entries", (F.col("entries") / F.lit(float(n))).alias("share")))
