"""Deterministic, size-bounded sampling for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart.operators.joins import lookup_category

# Each level holds about one percent fewer rows than the one below.
_LEVELS_PER_HALVING = 64
_DRAW_BITS = 52


def bounded_sample(
    df: DataFrame, group_col: str, cost: Column, budget: int
) -> DataFrame:
    """Sample rows by ``doc_id`` hash, up to a total cost of ``budget`` per ``group_col`` value.

    A group that fits the budget is kept in full. Rows are hashed into a few thousand levels of
    geometrically decreasing size, which are selected from the highest down while they fit. This
    avoids sorting or collecting a group's rows.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _DRAW_BITS) + 1
    ) / 2**_DRAW_BITS
    level = F.floor(-_LEVELS_PER_HALVING * F.log2(uniform))
    candidates = df.where(cost <= budget).withColumn("_level", level)
    level_window = Window.partitionBy(group_col).orderBy(F.desc("_level"))
    cutoffs = (
        candidates.groupBy(group_col, "_level")
        .agg(F.sum(cost).alias("_cost"))
        .withColumn("_spent", F.sum("_cost").over(level_window))
        .where(F.col("_spent") <= budget)
        .groupBy(group_col)
        .agg(F.min("_level").alias("_cut_off"))
    )
    is_sampled = F.col("_level") >= F.col("_cut_off")
    return (
        lookup_category(candidates, cutoffs, group_col)
        .where(is_sampled)
        .select(*df.columns)
    )
