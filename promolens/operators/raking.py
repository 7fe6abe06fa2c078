"""Raking (iterative proportional fitting): weight one group to match another's marginal distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import lookup
from promolens.session import write_through


def rake(
    df: DataFrame, attributes: Sequence[str], is_target_col: str, passes: int
) -> DataFrame:
    """Return the rows outside the target group with a fitted ``weight`` column.

    Each pass rescales the weights one attribute at a time, so that each value's total weight equals
    its target row count. Rows with identical attributes share a weight, so fitting needs only the
    counts per combination (cell). Each pass joins one table of scaling factors per attribute to the cells.
    """
    with_cell = df.withColumn("_cell", F.struct(*attributes))
    counts = with_cell.groupBy("_cell").agg(
        F.count_if(is_target_col).alias("targets"),
        F.count_if(~F.col(is_target_col)).alias("members"),
    )
    cells = write_through(counts.withColumn("weight", F.lit(1.0)), "raking")
    factor = F.expr(
        "zeroifnull(try_divide(sum(targets), sum(members * weight))) AS factor"
    )
    for _ in range(passes):
        for attribute in attributes:
            # Wrap the value in a struct to make the join null-safe.
            keyed = cells.withColumn("_value", F.struct(F.col("_cell")[attribute]))
            with_factor = lookup(keyed, keyed.groupBy("_value").agg(factor), "_value")
            cells = with_factor.selectExpr(
                "_cell", "targets", "members", "weight * factor AS weight"
            )
        cells = write_through(cells, "raking")
    return lookup(
        with_cell.filter(~F.col(is_target_col)),
        cells.select("_cell", "weight"),
        "_cell",
    ).drop("_cell")
