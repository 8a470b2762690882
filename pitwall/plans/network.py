"""Driver graphs: finishing-order PageRank and teammate connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import digits_only
from pitwall.operators.graph import connected_components, pagerank
from pitwall.operators.ordering import position_in_group


def finishing_order_edges(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every classified driver) and edges (each car to the car directly ahead of it
    in the same race, weight 1 per occurrence, self-edges dropped)."""
    rows = results.filter(digits_only("finish_position_text")
                          & F.col("finish_position").isNotNull()) \
        .select("season", "round", "driver_id", "finish_position")
    # Order within each race by a balanced numbering (a race never sorts in one task),
    # then pair every car with the car one place ahead by an equi-join on the number.
    placed = position_in_group(rows, ["season", "round"], ["finish_position", "driver_id"],
                               "_place")
    ahead = placed.select("season", "round", F.col("driver_id").alias("ahead"),
                          (F.col("_place") + 1).alias("_place"))
    edges = (placed.join(ahead, ["season", "round", "_place"])
             .filter(F.col("ahead") != F.col("driver_id"))
             .select(F.col("driver_id").alias("src"), F.col("ahead").alias("dst"),
                     F.lit(1.0).alias("weight")))
    nodes = placed.select(F.col("driver_id").alias("id")).distinct()
    return nodes, edges


def driver_strength_rank(results: DataFrame) -> DataFrame:
    """PageRank over who finished directly behind whom; rank flows to the car ahead."""
    nodes, edges = finishing_order_edges(results)
    return pagerank(nodes, edges).select(F.col("id").alias("driver_id"), "score")


def teammate_components(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Connected groups of drivers linked by sharing a constructor in the same session,
    season and round; a driver without teammates is a group of one."""
    def members(df: DataFrame, session: str) -> DataFrame:
        return df.select(F.col("driver_id").alias("id"),
                         F.concat_ws("\u0001", F.lit(session), F.col("season").cast("string"),
                                     F.col("round").cast("string"), F.col("constructor_id"))
                         .alias("group"))
    m = members(results, "R").unionByName(members(sprints, "S"))
    vertices = m.select("id").distinct()
    cc = connected_components(vertices, m)
    return cc.select(F.col("id").alias("driver_id"), "component", "size")
