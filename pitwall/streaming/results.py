"""Structured Streaming jobs over a watched landing folder of result files.

Every job uses the file source with a checkpoint folder: the source's log records which
files each micro-batch read, so after a stop or an executor loss the job resumes from the
last committed batch, a file is never read twice, and files landed while it was stopped
are picked up on the next start. Sinks are exactly-once: the Parquet file sink keeps its
own commit log, and foreachBatch writers replace per-batch or per-season outputs, so a
replayed batch rewrites the same data instead of appending it again.

Each `run_*` function processes everything that has landed and returns (trigger
`availableNow`), which suits scheduled runs; pass `trigger_seconds` for a continuously
running query instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions import utc_date
from pitwall.plans import refresh, standings
from pitwall.sources.files import base_name
from pitwall.sources.schemas import RESULTS, SPRINTS, LandingSource

# Timestamp layout of a landed_at field carried inside landing files.
LANDED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The landing folders keep files for years: let the source consider files of any age.
_MAX_FILE_AGE = "36500d"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Spark looks up every file of a batch in a task of its own, up to 10,000 tasks, which takes
    longer than reading small files. Let a few tasks per core share them, unless the session
    has its own number. The file source takes this setting from the session it reads with."""
    if spark.conf.get(_LISTING_TASKS) == "10000":
        spark.conf.set(_LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)


def watch(spark: SparkSession, source: LandingSource, folder: str,
          max_files_per_trigger: int | None = None, with_landed_at: bool = False) -> DataFrame:
    """A streaming read of the landing folder under the source's fixed schema, with the
    audit and lineage columns of the bronze table (file_name is the file's name).

    With `with_landed_at`, the files also carry each row's landing time as a `landed_at`
    field; otherwise `landed_at` is the file's modification time (millisecond precision).
    """
    list_in_few_tasks(spark)
    schema = source.schema
    if with_landed_at:
        schema = schema.add("landed_at", "timestamp")
    reader = (spark.readStream.schema(schema).option("mode", "FAILFAST")
              .option("timestampFormat", LANDED_AT_FORMAT)
              .option("maxFileAge", _MAX_FILE_AGE))
    if source.fmt == "json_array":
        reader = reader.option("multiLine", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.json(folder)
    path = F.col("_metadata.file_path")
    modified = F.col("_metadata.file_modification_time")
    df = df.withColumns({
        "time_stamp": F.current_timestamp(),
        "file_path": path,
        "file_name": base_name(path),
        "file_modified": modified,
    })
    if not with_landed_at:
        df = df.withColumn("landed_at", F.col("file_modified"))
    return df


def run_writer(writer, trigger_seconds: int | None) -> StreamingQuery:
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def query_dir(spark: SparkSession, folder: str, checkpoint: str) -> str:
    """The part of `folder` that belongs to the query that keeps `checkpoint`. A new checkpoint
    gives the query a new id and counts batches from 0 again; these are no replays."""
    query_id = spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
    return f"{folder.rstrip('/')}/query={query_id}"


def run_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
               trigger_seconds: int | None = None) -> StreamingQuery:
    """Append each newly landed result file's rows, once, to the bronze table at
    `table_path` (Parquet file sink, exactly-once through its commit log)."""
    df = watch(spark, RESULTS, landing).drop("landed_at")
    writer = (df.writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_writer(writer, trigger_seconds)


def run_upsert(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
               staging_root: str, trigger_seconds: int | None = None) -> StreamingQuery:
    """Clean each arriving batch as the silver job does and merge it by key into the silver
    results at `table_path`; a replayed batch merges to the same result."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        refresh.merge_results(s, batch, table_path,
                              f"{query_dir(s, staging_root, checkpoint)}/batch={batch_id}")
    writer = (watch(spark, RESULTS, landing, with_landed_at=True).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return run_writer(writer, trigger_seconds)


def run_live_standings(spark: SparkSession, results_landing: str, sprints_landing: str,
                       state_root: str, trigger_seconds: int | None = None
                       ) -> StreamingQuery:
    """Keep drivers' standings current while race and sprint files land.

    One stream reads both folders, so only one batch at a time writes the standings. It
    merges race and sprint rows into a current-results table each (latest version per key),
    then recomputes the standings of the seasons the batch touched from both current tables
    and replaces those seasons' partitions of the standings table. A
    correction therefore replaces the earlier version's points, and a restart resumes
    from the checkpoint without counting any file twice.
    """
    root = state_root.rstrip("/")
    current = {"results": f"{root}/current_results", "sprints": f"{root}/current_sprints"}
    table = f"{root}/standings"

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        staging = f"{query_dir(s, f'{root}/staging', f'{root}/checkpoint')}/batch={batch_id}"
        batch = batch.drop("url").persist()  # every use of a batch would parse all of its files again
        for kind, path in current.items():
            refresh.merge_results(s, batch.filter(F.col("kind") == kind).drop("kind"), path, f"{staging}/{kind}")
        seasons = [r[0] for r in batch.filter(F.col("season").isNotNull())
                   .select("season").distinct().collect()]
        if seasons:
            refresh_standings(s, current, table, seasons, f"{staging}/standings")
        batch.unpersist()

    sources = [watch(spark, source, folder, with_landed_at=True).withColumn("kind", F.lit(kind))
               for kind, source, folder in (("results", RESULTS, results_landing),
                                            ("sprints", SPRINTS, sprints_landing))]
    writer = (sources[0].unionByName(sources[1]).writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return run_writer(writer, trigger_seconds)


_CURRENT_DDL = (
    "constructor_id string, date date, driver_id string, grid int, laps int, car_number int, "
    "points float, finish_position int, finish_position_text string, race_name string, "
    "round int, season int, status string, time_stamp timestamp, file_path string, "
    "file_name string")


def _current_or_empty(spark: SparkSession, path: str, seasons: list[int]) -> DataFrame:
    """The current rows of `seasons`, or no rows when nothing has been merged yet."""
    try:
        return refresh.read_merged(spark, path).filter(F.col("season").isin(seasons))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], _CURRENT_DDL)


def refresh_standings(spark: SparkSession, current: dict[str, str], table: str,
                      seasons: list[int], staging: str) -> None:
    """Recompute the standings of `seasons` from the current tables and replace those
    seasons in the standings table."""
    r = _current_or_empty(spark, current["results"], seasons)
    s = _current_or_empty(spark, current["sprints"], seasons)
    table_rows = standings.driver_standings(r, s).select("season", "driver_id", "points", "wins",
                                                         "races")
    table_rows.write.mode("overwrite").partitionBy("season").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(table))


def read_standings(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/standings").select(
        "season", "driver_id", "points", "wins", "races")


def run_landing_lag(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                    trigger_seconds: int | None = None) -> StreamingQuery:
    """Per landed file: its UTC landing day, rows and late rows (race date at least 8 days
    before that day), written once per micro-batch under `out_root/batch=<id>` so a
    replayed batch replaces its own output."""
    def per_file(batch: DataFrame, batch_id: int) -> None:
        day = utc_date("landed_at")
        late = F.col("date").isNotNull() & (F.datediff(day, F.col("date")) >= 8)
        (batch.groupBy(day.alias("landed_day"), "file_name")
         .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows"))
         .write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/batch={batch_id}"))
    writer = (watch(spark, RESULTS, landing, with_landed_at=True).writeStream
              .foreachBatch(per_file)
              .option("checkpointLocation", checkpoint))
    return run_writer(writer, trigger_seconds)


def read_landing_lag(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows, files and late rows per landing day over everything processed so far."""
    per_file = spark.read.parquet(out_root)
    return per_file.groupBy("landed_day").agg(
        F.count_distinct("file_name").alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"))


def run_late_alerts(spark: SparkSession, landing: str, alerts_path: str, checkpoint: str,
                    max_lag_days: int = 30, trigger_seconds: int | None = None
                    ) -> StreamingQuery:
    """Emit every result row landing more than `max_lag_days` after its race, once, to the
    alert table at `alerts_path`."""
    df = watch(spark, RESULTS, landing, with_landed_at=True)
    lag = F.datediff(utc_date("landed_at"), F.col("date"))
    alerts = (df.filter(F.col("date").isNotNull() & (lag > max_lag_days))
              .select(*RESULTS.schema.fieldNames(), "file_name", "landed_at",
                      lag.alias("lag_days")))
    writer = (alerts.writeStream.format("parquet").option("path", alerts_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_writer(writer, trigger_seconds)
