"""Mixing sources to target weights by weighted fair queueing.

Every document of a source gets a virtual finish time: the words its source has sent up to
and including it, in shuffled order, divided by the source's target. Taken in the order of
these times, all sources advance towards their targets together, and cutting the queue at
the total budget gives each source close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.text import free_name
from pitwall.session import shared_dir

# Documents in one block of a running total. A block is sorted in one task.
BLOCK_ROWS = 10_000


def running_total(df: DataFrame, group: Sequence[str], block: str, order: Sequence[str],
                  value: str, alias: str) -> DataFrame:
    """Add the running total of `value` within each group, in the order of `block` and then
    of `order`. Only a block is ever sorted in one task; the totals of a group's earlier
    blocks come from an aggregate with one row per block."""
    keys = [*group, block]
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
              .drop("_sum"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_inside", F.sum(value).over(inside)).join(blocks, keys)
            .withColumn(alias, F.col("_before") + F.col("_inside")).drop("_before", "_inside"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Words to take from each source. sizes: `source` (any value, null included), `size`.

    Sources in code-point order, null last, get `weights` in turn, repeating. They share the
    total size by weight, but none gets more than `max_repeats` times its own size; what
    exceeds that is shared by weight among the others until none is above. Returns `number`
    (0-based), `source`, `source_size`, `weight`, `target`. Works on one row per source.
    """
    by_code = Window.orderBy(F.col("source").isNull(), "source")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_code) - 1)
               .withColumn("weight", F.element_at(
                   F.array(*[F.lit(float(w)) for w in weights]),
                   (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(max_repeats)))
    # In the order in which sources fill up, `level` is what a unit of weight gets if all
    # earlier sources are full. The first source that does not fill up at it sets the level.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    level = ((F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    first_open = F.min(F.when(F.col("most") / F.col("weight") > F.col("level"),
                              F.struct("position", "level"))).over(Window.partitionBy())
    return (sources.withColumn("level", level).withColumn("position", F.row_number().over(filling))
            .withColumn("open", first_open)
            .withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("open.level"),
                                                             F.col("most"))))
            .select("number", "source", "source_size", "weight", "target"))


def mix_sources(docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 42,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Choose documents so that each source gives close to its target (see
    `source_targets`), repeating small sources up to `max_repeats` times.

    Returns one row per document: `id`, `source`, `size`, `source_size`, `target`, `copies`
    (times the document is taken) and `taken` (copies x size). The order depends only on
    ids, sources, sizes and `seed`, so a rerun gives the same mix. A null size counts as 0;
    documents of size 0 are taken once at most. Other columns are ignored; an empty table
    gives an empty result. Ids must be unique and not null.
    """
    shared_dir(docs.sparkSession)
    sized = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                         F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"))
             .checkpoint(eager=True))
    sources = source_targets(sized, weights, max_repeats).checkpoint(eager=True)
    n_blocks = max(1, sized.count() // block_rows)
    draw = F.xxhash64(F.col("id"), F.lit(seed))
    queue = (sized.join(F.broadcast(sources) if sources.count() <= 100_000 else sources,
                        sized["source"].eqNullSafe(sources["source"]))
             .select("id", sized["source"], "size", "number", "source_size", "target",
                     draw.alias("draw"))
             .withColumn("block", F.floor((F.col("draw") / 2.0 ** 64 + 0.5) * n_blocks)))
    queue = running_total(queue, ["number"], "block", ["draw", "id"], "size", "sent")
    # A source's second and third pass follow its first in the same order.
    passes = F.sequence(F.lit(0), F.when(F.col("size") > 0, max_repeats - 1).otherwise(0))
    finish = F.when(F.col("target") > 0, (F.col("source_size") * F.col("pass") + F.col("sent"))
                    / F.col("target")).otherwise(0.0)
    queue = (queue.withColumn("pass", F.explode(passes)).withColumn("finish", finish)
             .withColumn("block", F.floor(F.col("finish") * n_blocks)))
    queue = running_total(queue, [], "block", ["finish", "number", "draw", "id", "pass"], "size", "total")
    budget = F.col("total") <= F.lit(sources.agg(F.sum("source_size")).first()[0] or 0)
    return (queue.groupBy("id", "source", "size", "source_size", "target")
            .agg(F.sum(budget.cast("long")).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def take_mix(docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
             **options) -> DataFrame:
    """`docs` as mixed: a document taken several times appears as often, one not taken is
    left out. Columns are unchanged, whatever their names."""
    copies = free_name(docs, "copies")
    mix = (mix_sources(docs, size_col, id_col, source_col, **options).filter(F.col("copies") > 0)
           .select(F.col("id").alias(id_col), F.array_repeat(F.lit(1), F.col("copies").cast("int")).alias(copies)))
    return docs.join(mix, id_col).withColumn(copies, F.explode(copies)).select(*[f"`{c}`" for c in docs.columns])
