"""Catalog tables: layer namespaces, reads, and a schema-checked, failure-safe overwrite.

Without a transactional table format, a plain Parquet `saveAsTable` overwrite both accepts
a changed schema silently and loses the old table if the write dies midway. The sink here
checks the schema first, writes the new rows to a staging table, and only then swaps the
staging table in: the old table is renamed aside, the new one renamed in, and the old one
dropped last. If the second step fails, the old table gets its name back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.sources.schemas import schema_of

LAYERS = ("bronze", "silver", "gold")


class SchemaMismatchError(ValueError):
    """The new rows do not have the target table's column names and types."""


def layer_db(prefix: str, layer: str) -> str:
    return f"{prefix}_{layer}"


def create_layers(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Create (if absent) one database per layer, each stored at `<root>/<layer>`,
    and return the names of the databases that exist for this prefix."""
    for layer in LAYERS:
        db = layer_db(prefix, layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root.rstrip('/')}/{layer}'")
    existing = {row[0] for row in spark.sql("SHOW DATABASES").collect()}
    return [layer_db(prefix, layer) for layer in LAYERS if layer_db(prefix, layer) in existing]


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def same_shape(a: StructType, b: StructType) -> bool:
    """Same column names (case ignored) and types, in the same order."""
    if len(a.fields) != len(b.fields):
        return False
    return all(x.name.lower() == y.name.lower() and x.dataType == y.dataType
               for x, y in zip(a.fields, b.fields))


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")


@contextmanager
def replacing(spark: SparkSession, name: str) -> Iterator[str]:
    """Give the name of a new table to create and fill. It takes the place of `name` when the
    block ends; after an error it is dropped and the old table stays as it was."""
    new = f"{name}__staging_{uuid.uuid4().hex[:12]}"
    try:
        yield new
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    if not table_exists(spark, name):
        rename_table(spark, new, name)
        return
    old = new.replace("__staging_", "__old_")
    rename_table(spark, name, old)
    try:
        rename_table(spark, new, name)
    except Exception:
        rename_table(spark, old, name)
        raise
    spark.sql(f"DROP TABLE {old}")


def overwrite_table(df: DataFrame, name: str, replace_schema: bool = False,
                    partition_by: Sequence[str] | None = None,
                    fmt: str = "parquet") -> None:
    """Make table `name` hold exactly the rows of `df`.

    If the table exists and `replace_schema` is false, the new rows must have the same
    column names (case ignored) and types in the same order, otherwise
    SchemaMismatchError is raised and the table is untouched. The rows are first written
    to a staging table; a failure there leaves the old table readable as it was.
    """
    spark = df.sparkSession
    if not replace_schema and table_exists(spark, name):
        old = spark.table(name).schema
        if not same_shape(old, df.schema):
            raise SchemaMismatchError(
                f"{name}: table has {old.simpleString()}, new rows have {df.schema.simpleString()}")
    with replacing(spark, name) as new:
        writer = df.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(new)


def overwrite_table_schema(df: DataFrame, name: str, **kwargs) -> None:
    """Replace the rows and the schema of `name` together."""
    overwrite_table(df, name, replace_schema=True, **kwargs)


def create_or_replace_table(spark: SparkSession, name: str, ddl: str) -> None:
    """Leave an empty table with the given columns, whether or not one existed."""
    empty = spark.createDataFrame([], schema_of(ddl))
    overwrite_table(empty, name, replace_schema=True)


def insert_values(rows: DataFrame, name: str) -> None:
    """Append `rows` to table `name`, binding values by position, whatever the columns' names."""
    rows.write.insertInto(name)


def row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per table: table_name and row_count."""
    frames = [spark.table(n).groupBy().count().selectExpr(f"'{n}' AS table_name",
                                                          "count AS row_count")
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
