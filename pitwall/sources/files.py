"""Typed file scans with strict parsing, and the ingestion audit columns.

Every reader uses FAILFAST: a record that does not fit the schema raises when the column
is read. Note that Spark parses lazily, so a malformed value in a column that a query does
not read goes unnoticed; ingest jobs therefore write every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.sources.schemas import LandingSource, schema_of


def _schema(schema: StructType | str) -> StructType:
    return schema_of(schema) if isinstance(schema, str) else schema


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV with a header line; fields bind to the schema by position, an empty field is NULL."""
    return (spark.read.schema(_schema(schema))
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str,
                    recursive: bool = False) -> DataFrame:
    """One JSON object per line, bound by exact field name. Works on a file or a folder;
    only files directly inside a folder are read unless `recursive` is set."""
    reader = (spark.read.schema(_schema(schema))
              .option("mode", "FAILFAST")
              .option("dateFormat", "yyyy-MM-dd"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: StructType | str,
                        recursive: bool = False) -> DataFrame:
    """Pretty-printed JSON files, each one array whose elements become rows.

    A multi-line file cannot be split, so parallelism comes from the number of files.
    """
    reader = (spark.read.schema(_schema(schema))
              .option("multiLine", True)
              .option("mode", "FAILFAST")
              .option("dateFormat", "yyyy-MM-dd"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.json(path)


def ingestion_time() -> Column:
    """One timestamp shared by every row of a query, fresh for each action."""
    return F.current_timestamp()


def base_name(path: Column) -> Column:
    """Name of the file at a URL-encoded path, as it appears on storage. A plus sign stands
    for itself in paths, not for a space."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def add_audit_columns(df: DataFrame, time_stamp: Column | None = None,
                      with_modified: bool = False) -> DataFrame:
    """Append time_stamp, file_path and file_name (and file_modified) from the scan's
    hidden `_metadata` column. Must be applied directly to a file scan.

    `file_name` is the decoded base name of `file_path`, as it appears on storage.
    """
    path = F.col("_metadata.file_path")
    cols = {
        "time_stamp": time_stamp if time_stamp is not None else ingestion_time(),
        "file_path": path,
        "file_name": base_name(path),
    }
    if with_modified:
        cols["file_modified"] = F.col("_metadata.file_modification_time")
    return df.withColumns(cols)


def read_landing(spark: SparkSession, source: LandingSource, path: str) -> DataFrame:
    """Scan one landing source at `path` under its fixed schema."""
    if source.fmt == "csv":
        return read_csv(spark, path, source.ddl)
    if source.fmt == "jsonl":
        return read_json_lines(spark, path, source.ddl)
    if source.fmt == "json_array":
        return read_json_multiline(spark, path, source.ddl)
    raise ValueError(f"unknown landing format {source.fmt!r}")


def read_table_file(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landing table kept as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
