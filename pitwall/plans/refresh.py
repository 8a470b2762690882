"""Table maintenance: the full bronze-silver-gold refresh, the incremental merge of newly
landed results, the season-partitioned export of the fact table and the lookup rebuild."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from pitwall.plans import bronze, gold, silver
from pitwall.session import new_work_dir
from pitwall.sources.schemas import NATIONALITY_REGION_DDL
from pitwall.sources.tables import (
    create_layers,
    create_or_replace_table,
    insert_values,
    layer_db,
    overwrite_table,
    replacing,
    row_counts,
)

# Output name of each table of a refresh, in build order (every table after its inputs).
BRONZE_TABLES = ("circuits", "races", "constructors", "drivers", "results", "sprints")


def rebuild_lookup(spark: SparkSession, name: str, pairs: DataFrame) -> DataFrame:
    """Replace `name` with a fresh typed lookup that holds just the given pairs, bound by
    position. It is filled before it takes the name: if that fails, the old pairs stay."""
    with replacing(spark, name) as new:
        create_or_replace_table(spark, new, NATIONALITY_REGION_DDL)
        insert_values(gold.nationality_region(pairs), new)
    return spark.table(name)


SILVER_KEYS = {
    "circuits": ["circuitId"], "races": ["season", "round"], "constructors": ["constructorId"],
    "drivers": ["driverId"], "results": list(silver.RESULT_GRAIN),
    "sprints": list(silver.RESULT_GRAIN),
}


def full_refresh(spark: SparkSession, landing_dir: str, warehouse: str, prefix: str,
                 lookup_pairs: DataFrame, report_path: str | None = None) -> DataFrame:
    """Rebuild all seventeen tables from the landing files, in dependency order.

    Creates the layer databases under `warehouse`, ingests the six bronze tables, cleans
    the six silver tables, rebuilds the gold lookup, then the three dimensions and the
    fact table. Each table is replaced only after its new rows are fully written, so a
    failing step stops the run and every table not yet replaced keeps its old contents.
    Returns one row per table written: table_name and row_count. With `report_path`,
    the cleaning report of each silver table (NULL-key rows, whole-row duplicates before
    and after) is written there as Parquet.
    """
    create_layers(spark, warehouse, prefix)
    b, s, g = (layer_db(prefix, x) for x in ("bronze", "silver", "gold"))
    stamp = F.lit(datetime.now(timezone.utc))  # one ingestion time for the run
    written = []

    def put(df: DataFrame, db: str, table: str, replace_schema: bool = False) -> str:
        name = f"{db}.{table}"
        overwrite_table(df, name, replace_schema=replace_schema)
        written.append((f"{db.rsplit('_', 1)[-1]}.{table}", name))
        return name

    for table in BRONZE_TABLES:
        df = bronze.BRONZE_BUILDERS[table](spark, landing_dir).withColumn("time_stamp", stamp)
        put(df, b, table)
    put(silver.silver_circuits(spark.table(f"{b}.circuits")), s, "circuits")
    put(silver.silver_races(spark.table(f"{b}.races")), s, "races")
    put(silver.silver_constructors(spark.table(f"{b}.constructors")), s, "constructors")
    put(silver.silver_drivers(spark.table(f"{b}.drivers")), s, "drivers")
    put(_silver_from_bronze(spark.table(f"{b}.results")), s, "results", replace_schema=True)
    put(_silver_from_bronze(spark.table(f"{b}.sprints")), s, "sprints")
    if report_path:
        reports = [silver.cleaning_report(f"silver.{t}", spark.table(f"{b}.{t}"),
                                          spark.table(f"{s}.{t}"), keys)
                   for t, keys in SILVER_KEYS.items()]
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        out.write.mode("overwrite").parquet(report_path)
    lookup_name = f"{g}.nationality_region"
    rebuild_lookup(spark, lookup_name, lookup_pairs)
    written.append(("gold.nationality_region", lookup_name))
    lookup = spark.table(lookup_name)
    put(gold.dim_races(spark.table(f"{s}.races"), spark.table(f"{s}.circuits")), g, "dim_races")
    put(gold.dim_drivers(spark.table(f"{s}.drivers"), lookup), g, "dim_drivers")
    put(gold.dim_constructors(spark.table(f"{s}.constructors"), lookup), g, "dim_constructors")
    put(gold.fact_season_results(spark.table(f"{s}.results"), spark.table(f"{s}.sprints")),
        g, "fact_season_results")
    counts = row_counts(spark, [full for _, full in written])
    names = spark.createDataFrame(written, "table_name string, full_name string")
    return (counts.withColumnRenamed("table_name", "full_name")
            .join(F.broadcast(names), "full_name").select("table_name", "row_count"))


def save_table(rows: DataFrame, name: str, replace_schema: bool = False) -> DataFrame:
    """Overwrite table `name` with `rows` and return it read back."""
    overwrite_table(rows, name, replace_schema)
    return rows.sparkSession.table(name)


def clean_table(bronze_rows: DataFrame, clean: Callable[[DataFrame], DataFrame], name: str,
                keys: Sequence[str], replace_schema: bool = False) -> DataFrame:
    """Run one cleaning job: overwrite the silver table `name` with the cleaned rows, report
    NULL keys and whole-row duplicates before and after in the table `<name>_cleaning_report`,
    and return the silver table read back."""
    cleaned = save_table(clean(bronze_rows), name, replace_schema)
    overwrite_table(silver.cleaning_report(name, bronze_rows, cleaned, keys), f"{name}_cleaning_report")
    return cleaned


def new_layer(spark: SparkSession, layer: str) -> str:
    """The database of one layer of a fresh set of layers below the shared folder."""
    prefix = f"pitwall_{uuid.uuid4().hex[:8]}"
    create_layers(spark, new_work_dir(spark, "warehouse"), prefix)
    return layer_db(prefix, layer)


def clean_once(spark: SparkSession, bronze: DataFrame, table: str,
               clean: Callable[[DataFrame], DataFrame], database: str | None = None) -> DataFrame:
    """One cleaning job into `database`, by default a fresh silver layer. The race results'
    table may change its columns from run to run; the others keep theirs."""
    return clean_table(bronze, clean, f"{database or new_layer(spark, 'silver')}.{table}",
                       SILVER_KEYS[table], replace_schema=table == "results")


def _silver_from_bronze(bronze_results: DataFrame) -> DataFrame:
    """Silver results from a bronze table (whose file_name is the landing file's name)."""
    return silver.silver_results(bronze_results)


# Incremental merge ---------------------------------------------------------------------

MERGE_COLUMNS = silver.SILVER_RESULT_COLUMNS + ["time_stamp", "file_path", "file_name",
                                                "landed_at"]


def merge_results(spark: SparkSession, batch: DataFrame, table_path: str,
                  staging_path: str) -> None:
    """Merge raw result rows (landing fields, file_name, landed_at, plus optional lineage)
    into the silver results kept at `table_path`, partitioned by season.

    Only the seasons the batch touches are read and rewritten (partition pruning on the
    read, dynamic partition overwrite on the write). Within them, stored rows and the
    batch's rows compete under the silver survivor rule, the same rule that cleans a
    full table, so the outcome does not depend on how the landings were split into
    batches, and merging a batch twice changes nothing. The merged seasons are first
    written to `staging_path`, so the table is never read and rewritten in one job. If a
    replayed batch finds them complete there, only the final write is repeated: the run
    before may have stopped between removing a season and writing it.
    """
    if _complete(spark, staging_path):
        _replace_seasons(spark, staging_path, table_path)
        return
    if "time_stamp" not in batch.columns:
        batch = batch.withColumn("time_stamp", F.current_timestamp())
    if "file_path" not in batch.columns:
        batch = batch.withColumn("file_path", F.lit(None).cast("string"))
    arriving = silver.current_results(batch, keep_landed_at=True).select(*MERGE_COLUMNS).persist()
    seasons = [r[0] for r in arriving.select("season").distinct().collect()]
    if not seasons:
        arriving.unpersist()
        return
    try:
        stored = (spark.read.parquet(table_path).filter(F.col("season").isin(seasons))
                  .select(*MERGE_COLUMNS))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        stored = None  # first merge: the table does not exist yet
    both = arriving if stored is None else stored.unionByName(arriving)
    merged = silver.current_results(_as_landing(both), keep_landed_at=True).select(*MERGE_COLUMNS)
    merged.hint("rebalance", "season").write.mode("overwrite").partitionBy("season").parquet(staging_path)
    arriving.unpersist()
    _replace_seasons(spark, staging_path, table_path)


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` was finished."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def _replace_seasons(spark: SparkSession, staging_path: str, table_path: str) -> None:
    staged = spark.read.parquet(staging_path).select(*MERGE_COLUMNS)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season").parquet(table_path))


_TO_LANDING = {v: k for k, v in silver.RESULT_RENAMES.items()}


def _as_landing(df: DataFrame) -> DataFrame:
    """Silver-named rows back under landing names, so the one survivor rule applies.
    url is not kept in silver and is compared as NULL on both sides."""
    return df.withColumnsRenamed(_TO_LANDING).withColumn("url", F.lit(None).cast("string"))


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged silver results, in silver column order (landed_at left out)."""
    cols = silver.SILVER_RESULT_COLUMNS + ["time_stamp", "file_path", "file_name"]
    return spark.read.parquet(table_path).select(*cols)


def landing_batches(df: DataFrame, bounds: Sequence) -> list[DataFrame]:
    """Split raw rows into consecutive landed_at ranges: [b0, b1), [b1, b2), ... with open
    ends, each a filter on the same scan."""
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi))
        out.append(df.filter(cond))
    return out


# Export ---------------------------------------------------------------------------------

def export_by_season(fact: DataFrame, out_dir: str) -> None:
    """Write the fact table below `out_dir`, one sub-folder per season (NULL season in its
    own), replacing any earlier export. Readers filtering on season touch only that
    season's sub-folder."""
    fact.hint("rebalance", "season").write.mode("overwrite").partitionBy("season").parquet(out_dir)


def read_export(spark: SparkSession, out_dir: str, season: int | None = None) -> DataFrame:
    """Rows of the export, in fact-table column order; with `season`, only that season's
    sub-folder is listed and read."""
    df = spark.read.parquet(out_dir)
    if season is not None:
        df = df.filter(F.col("season") == F.lit(season))
    return df.select(*gold.FACT_COLUMNS)

