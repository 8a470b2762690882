"""Small summaries of landed result files, saved once and merged to answer for any seasons.

A summary holds the number of rows, a HyperLogLog sketch of the drivers and a KLL sketch of the
laps completed, for each season in a file. Sketches merge without loss, so a question about many
seasons never reads the results again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DRIVERS_SIZE = 14  # log2 of registers: a standard error of 0.8 %
LAPS_SIZE = 1000  # rank error of about 0.3 %


def save_summaries(results: DataFrame, path: str) -> None:
    """Summarise the files of `results` that have no summary below `path` yet. All rows of a file
    must come together."""
    rows = results.filter(F.col("season").isNotNull())
    try:
        rows = rows.join(results.sparkSession.read.parquet(path).select("file_name").distinct(), "file_name", "left_anti")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    (rows.groupBy("file_name", "season")
     .agg(F.count(F.lit(1)).alias("result_rows"), F.hll_sketch_agg("driverId", F.lit(DRIVERS_SIZE)).alias("drivers"),
          F.kll_sketch_agg_bigint(F.col("laps").cast("long"), F.lit(LAPS_SIZE)).alias("laps"))
     .write.mode("append").parquet(path))


def season_spans(spark: SparkSession, path: str) -> DataFrame:
    """For every span of seasons: rows, estimated drivers and approximate median of laps, from
    the summaries alone. Summaries are merged by season, then season by season from each first
    one on."""
    seasons = (spark.read.parquet(path).groupBy("season")
               .agg(F.sum("result_rows").alias("result_rows"), F.hll_union_agg("drivers").alias("drivers"),
                    F.kll_merge_agg_bigint("laps").alias("laps")))
    earlier = F.collect_list("season").over(Window.orderBy("season"))  # one row per season, all told
    spans = seasons.withColumn("earlier", earlier).withColumn("first_season", F.explode("earlier"))
    so_far = Window.partitionBy("first_season").orderBy("season").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select("first_season", F.col("season").alias("last_season"), F.sum("result_rows").over(so_far).alias("result_rows"),
                          F.hll_union_agg("drivers").over(so_far).alias("drivers"), F.kll_merge_agg_bigint("laps").over(so_far).alias("laps"))
    median = F.when(F.kll_sketch_get_n_bigint("laps") > 0, F.kll_sketch_get_quantile_bigint("laps", F.lit(0.5)))
    return merged.select("first_season", "last_season", "result_rows",
                         F.hll_sketch_estimate("drivers").cast("double").alias("drivers_estimate"), median.cast("int").alias("laps_p50"))
