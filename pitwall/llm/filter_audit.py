"""How the filters of a corpus interact: what each removes, in every order they could run in.

A document is described by the set of filters that it fails, one bit each. What happens to it
in each order of the filters follows from that set alone. So every set is mapped to one big
integer with a field for each step of each order, 1 where such a document is removed. The sum
of these integers over a part of the corpus holds the removals of all steps at once; a field is
as wide as a count of rows, so none runs over into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.text import WORD

FIELD_BYTES = 8  # wider than any count of rows
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

# What a text fails, by the name of the filter. The texts are not null.
TEXT_FILTERS: dict[str, Callable[[Column, Column], Column]] = {
    "A": lambda text, words: F.size(words) < 200,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
    "C": lambda text, words: 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
COPY = "E"  # identical to the text of a smaller id


def step_fields(n_filters: int) -> list[int]:
    """By set of failed filters, the integer whose fields say at which step of each order a
    document with that set is removed. Orders are those of `permutations`."""
    def packed(failed: int) -> int:
        total = 0
        for order, filters in enumerate(permutations(range(n_filters))):
            step = next((s for s, f in enumerate(filters) if failed >> f & 1), None)
            if step is not None:
                total += 1 << 8 * FIELD_BYTES * (order * n_filters + step)
        return total

    return [packed(failed) for failed in range(1 << n_filters)]


def audit(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Count what every step of every order of `filters` does to each part of a corpus.

    failures: `part` (string), `failed` (bit i set: fails the i-th filter), `good`, `toxic`
    (booleans) and `n`, the number of documents like that. Each filter is named by one letter.
    Returns for each part, `filter_order` and `step` (from 1) the documents `kept` after the
    step, `removed` by it, `redundant` (failing its filter but removed before), `unique_fails`
    (failing no other filter), the good and toxic ones among the removed, and `shapley`: the
    filter's removals summed over all orders. An empty table gives an empty result.
    """
    k = len(filters)
    fields = step_fields(k)
    orders = np.array(list(permutations(range(k))))
    names = ["".join(filters[i] for i in order) for order in orders]
    width = FIELD_BYTES * factorial(k) * k

    def unpack(total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes(width, "little"), "<u8").astype(np.int64).reshape(-1, k)

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        # Equal rows were counted, so an integer enters the sum as often as its set occurs.
        rows = rows.to_pylist()
        removed, good, toxic = (unpack(sum(r["n"] * fields[r["failed"]] for r in rows if r.get(label, True)))
                                for label in ("", "good", "toxic"))
        fails = np.array([removed[orders[:, 0] == f, 0][0] for f in range(k)])
        alone = np.array([removed[orders[:, -1] == f, -1][0] for f in range(k)])
        shapley = np.array([removed[orders == f].sum() for f in range(k)])
        kept = sum(r["n"] for r in rows) - removed.cumsum(axis=1)
        values = [kept, removed, fails[orders] - removed, alone[orders], good, toxic, shapley[orders]]
        part = pa.array([key[0].as_py()] * orders.size, pa.string())
        steps = np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders))
        return pa.table([part, pa.array(np.repeat(names, k)), pa.array(steps), *[pa.array(v.ravel()) for v in values]],
                        ["part", "filter_order", "step", *COUNTS])

    # At most 4 * 2^k rows of a part are left to add up, whatever its size.
    return (failures.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).groupBy("part")
            .applyInArrow(count, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)))


def text_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """What `audit` takes for the filters `TEXT_FILTERS` and `COPY`, in that order.

    labels: `id_col`, `quality` and `toxic`; a document is good (toxic) if any of its rows says
    1. Null texts count as empty, a null part as the empty string, a null id as larger than all
    others. Of rows that repeat both text and id, all but one count as copies. Other columns
    are ignored.
    """
    text, words = F.col("text"), F.col("words")
    failed = sum((F.coalesce(fails(text, words), F.lit(False)).cast("int") * (1 << i)
                  for i, fails in enumerate(TEXT_FILTERS.values())), F.lit(0))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
            .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
            .select("id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    alike = (rows.join(known, "id", "left")
             .groupBy("digest", "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    # One row of each text is no copy: the first one. Large groups of copies are counted by now.
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    copy = F.col("failed") + (1 << len(TEXT_FILTERS))
    kinds = F.when(F.row_number().over(order) == 1, F.array(
        F.struct("failed", F.lit(1).cast("long").alias("n")), F.struct(copy.alias("failed"), (F.col("n") - 1).alias("n")))
    ).otherwise(F.array(F.struct(copy.alias("failed"), "n")))
    return (alike.select("part", "good", "toxic", kinds.alias("kinds")).select("part", "good", "toxic", F.inline("kinds")))
