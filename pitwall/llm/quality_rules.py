"""Quality rules on text statistics: fixed limits, and outliers among texts of one kind.

The fixed limits catch short and repetitive texts. The others are compared with the texts of
their own language and source: the minimum-covariance-determinant estimate (Rousseeuw) finds
the three quarters of a group whose statistics vary least, and a text far from them, by
Mahalanobis distance, is rejected. Junk therefore can't widen the limits that it is judged by.

Equal vectors on a grid are counted once before the estimates are fitted, so the steps that
repeat read a table that stops growing with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.text import WORD
from pitwall.session import new_work_dir, shared_dir

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CORE = 0.75  # share of a group that an estimate rests on
# The covariance of the nearest three quarters of normal vectors is smaller than that of all by this factor.
CORE_SHRINKS = 1.4121
MOST_DISTANCE = 20.515  # 0.999 quantile of chi-square with 5 degrees of freedom
GRID = 4  # cells per unit


def text_statistics(text: Column, words: Column) -> dict[str, Column]:
    """`COUNTS` of a text that is not null. words: its words, in order."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
    }


def count_statistics(docs: DataFrame, id_col: str, text_col: str, group_cols: Sequence[str]) -> DataFrame:
    """`id`, `kind` (the values of `group_cols`) and `COUNTS` of every text, null as empty.

    Repeated windows of three words meet when a text's windows are sorted by hash. A window
    brings in as many words as it starts before the next repeated one, three at most.
    """
    words, windows, found = F.col("words"), F.col("windows"), F.col("found")
    n = F.size(words) - 2

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

    def start(w: Column, i: Column) -> Column:
        again = (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"])
        return F.when(again, w["at"])

    kind = F.to_json(F.struct(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(group_cols)]))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), kind.alias("kind"), text.alias("text"))
            .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
            .select("id", "kind", "words", *[c.cast("long").alias(k) for k, c in text_statistics(F.col("text"), words).items()])
            .withColumn("windows", F.when(n > 1, F.sort_array(F.transform(F.sequence(F.lit(0), n - 1), window))))
            .drop("words")
            .withColumn("found", F.sort_array(F.array_compact(F.transform("windows", start))))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                F.transform("found", lambda at, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - at, F.lit(3)))),
                F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"))
            .select("id", "kind", *COUNTS))


def statistic_vector() -> list[Column]:
    """The statistics on a scale where usual texts are spread evenly. One unit is the least
    difference that counts, however alike the texts of a group are."""
    def share(count: str) -> Column:
        return F.log(0.01 + F.col(count) / F.col("n_words"))

    return [F.log("n_words") / 0.5, F.log(F.col("word_chars") / F.col("n_words")) / 0.1,
            share("n_symbols") / 0.7, share("n_dup_lines") / 0.7, share("n_repeat_words")]


V = range(len(COUNTS))


def distance(rows: DataFrame) -> DataFrame:
    """Add `distance`, the squared Mahalanobis distance of the vector `v0`, `v1`, ... from the
    centre `m0`, ... under the covariance whose lower triangular root is `l00`, `l10`, ..."""
    for i in V:
        left = sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z{i}", (F.col(f"v{i}") - F.col(f"m{i}") - left) / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum(F.col(f"z{i}") ** 2 for i in V)).drop(*[f"z{i}" for i in V])


def with_root(sums: DataFrame) -> DataFrame:
    """Estimates (see `distance`) and their `log_det` from the sums of n cases: `n`, `s0`, ...
    and of products `s00`, `s10`, ..."""
    out = sums.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in V})
    for j in V:
        def rest(i: int) -> Column:
            spread = CORE_SHRINKS * (F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}"))
            return spread - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))

        out = out.withColumn(f"l{j}{j}", F.sqrt(F.greatest(1 + rest(j), F.lit(1.0))))
        out = out.withColumns({f"l{i}{j}": rest(i) / F.col(f"l{j}{j}") for i in range(j + 1, len(V))})
    return out.withColumn("log_det", 2 * sum(F.log(f"l{i}{i}") for i in V)).select("kind", "start", *ESTIMATE, "log_det")


ESTIMATE = [f"m{i}" for i in V] + [f"l{i}{j}" for i in V for j in range(i + 1)]


def fit_cores(vectors: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each `kind` (see `distance`).

    vectors: `kind` and `v0`, `v1`, ... Each group starts from three centres, the quartiles of
    its statistics. A step takes the nearest three quarters of the group and estimates anew from
    them, which never raises the determinant. The smallest determinant wins.
    """
    shared_dir(vectors.sparkSession)
    cells = (vectors.groupBy("kind", *[(F.round(F.col(f"v{i}") * GRID) / GRID).alias(f"v{i}") for i in V])
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    quartiles = cells.groupBy("kind").agg(*[F.percentile(f"v{i}", F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.col("n"))
                                            .alias(f"q{i}") for i in V])
    best = (quartiles.withColumn("start", F.explode(F.array(*map(F.lit, range(3)))))
            .select("kind", "start", *[F.get(f"q{i}", "start").alias(f"m{i}") for i in V],
                    *[(F.greatest((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(1.0)) if i == j
                       else F.lit(0.0)).alias(f"l{i}{j}") for i in V for j in range(i + 1)],
                    F.lit(float("inf")).alias("log_det")).checkpoint())
    products = {f"s{i}": F.col(f"v{i}") for i in V} | {f"s{i}{j}": F.col(f"v{i}") * F.col(f"v{j}") for i in V for j in range(i + 1)}
    sums = ["n", *products]
    nearer = Window.partitionBy("kind", "start").orderBy("ring")
    while True:
        # Rings of nearly equal distance are summed first; their number has a bound.
        rings = (distance(cells.join(best, "kind")).groupBy("kind", "start", F.round(F.log(F.col("distance") + 1e-3), 2).alias("ring"))
                 .agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * c).alias(k) for k, c in products.items()]))
        core = (rings.withColumn("inside", F.sum("n").over(nearer) - F.col("n"))
                .withColumn("all", F.sum("n").over(Window.partitionBy("kind", "start")))
                .filter(F.col("inside") < CORE * F.col("all")).groupBy("kind", "start").agg(*[F.sum(c).alias(c) for c in sums]))
        found = with_root(core).select("kind", "start", F.struct("log_det", *ESTIMATE).alias("new"))
        better = F.col("new.log_det") < F.col("log_det") - 0.01
        best = (best.join(found, ["kind", "start"])
                .select("kind", "start", *[F.when(better, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
                                           for c in [*ESTIMATE, "log_det"]], better.alias("better")).checkpoint())
        if best.filter("better").isEmpty():
            return best.groupBy("kind").agg(F.min(F.struct("log_det", *ESTIMATE)).alias("e")).select("kind", "e.*")
        best = best.drop("better")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          group_cols: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Judge every document by its text statistics.

    Returns one row per row of `docs`: `id`, `COUNTS`, `base_failed` (under 50 words, or over
    half of the words in repeated windows of three), `distance` (from the core of its group;
    null if `base_failed`) and `kept`. Null texts count as empty, null group values form groups
    of their own, other columns are ignored, an empty table gives an empty result. A group of
    any size is judged; one text alone is its own core and stays.
    """
    path = new_work_dir(docs.sparkSession, "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = count_statistics(docs, id_col, text_col, group_cols).withColumn("base_failed", failed)
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    vectors = [F.when(~F.col("base_failed"), v).alias(f"v{i}") for i, v in enumerate(statistic_vector())]
    rows = counts.select("*", *vectors)
    cores = fit_cores(rows.filter("not base_failed"))
    return (distance(rows.join(cores, "kind", "left"))
            .select("id", *COUNTS, "base_failed", "distance",
                    (~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE)).alias("kept")))
