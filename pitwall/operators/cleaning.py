"""Generic cleaning operators: projection, strict renames, NULL-key handling and
deterministic de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename. Unlike `withColumnsRenamed`, an unknown source column raises."""
    have = set(df.columns)
    unknown = [c for c in mapping if c not in have]
    if unknown:
        raise ValueError(f"cannot rename unknown columns {unknown}; have {df.columns}")
    return df.withColumnsRenamed(dict(mapping))


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where at least one key column is NULL."""
    return df.filter(any_null(keys))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where every key column is set; the filter reaches the Parquet scan."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under `order`. NULL keys form one group.

    Written as `row_number() = 1`, which Spark plans as a partial group limit before the
    shuffle and a final one after it. Each map task forwards at most one row per key, so
    a key holding a large share of the rows never lands whole in one task, and the
    survivor does not depend on input order or partitioning when `order` is total.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_survivor_rank", F.row_number().over(w))
            .filter(F.col("_survivor_rank") == 1)
            .drop("_survivor_rank"))
