"""Writing and reading binary records as plain files of any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(df: DataFrame, column: str, path: str, most: int = 0) -> None:
    """Write the binary values of `column`, each followed by one zero byte, into files below
    `path`, in the order of partitions and rows. A file holds `most` values, if that is set. Spark's text writer copies the bytes as they
    are and commits whole tasks only, so a lost executor leaves no partial files."""
    df.select(F.col(column).cast("string")).write.option("lineSep", "\0") \
        .option("maxRecordsPerFile", most).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below `path` that holds data: `file` (its name), `content`."""
    name = F.element_at(F.split("path", "/"), -1)
    return (spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
            .select(name.alias("file"), "content"))
