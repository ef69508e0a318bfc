"""Reachability and shortest path lengths to a set of target nodes in a directed graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.joins import tiled_join
from tierwatch.sources.scratch import discard, stage, stage_counted

# BFS levels are read as a single union, which is materialized once it reaches this many levels.
_LEVELS_PER_PLAN = 24


def find_shortest_paths(edges: DataFrame, final_edges: DataFrame) -> DataFrame:
    """Return `(source, target)` pairs linked by zero or more `edges`, then one of `final_edges`.

    Both inputs have `source` and `target` columns. The result adds `steps`, the shortest path
    length. A breadth-first search runs backwards from the targets and keeps only unvisited pairs,
    so it stores only result rows and terminates on cycles. `edges` is scanned once per iteration.
    """
    frontier, frontier_size = stage_counted(
        final_edges.distinct().withColumn("steps", F.lit(1))
    )
    levels, depth = [frontier], 1
    while frontier_size:
        depth += 1
        suffixes = frontier.select(F.col("source").alias("via"), "target")
        extended_paths = tiled_join(
            edges.withColumnRenamed("target", "via"), suffixes, "via"
        )
        pairs = extended_paths.select("source", "target").distinct()
        unvisited = pairs.join(
            reduce(DataFrame.union, levels), pairs.columns, "left_anti"
        )
        frontier, frontier_size = stage_counted(
            unvisited.withColumn("steps", F.lit(depth))
        )
        if len(levels) == _LEVELS_PER_PLAN:
            old_levels = levels
            levels = [stage(reduce(DataFrame.union, levels))]
            discard(*old_levels)
        levels.append(frontier)
    return reduce(DataFrame.union, levels)
