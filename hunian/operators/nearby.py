"""The nearest rows on two whole numbers, by grid cells searched in widening rings.

Rows that share both numbers form one point, of which only the first few by id can ever
be among the nearest, and all that search from one point search once.  A point looks
through its own grid cell and the eight around it.  Whatever lies within one cell's width
is then known, so a point with enough rows that near is done; the others look again
in cells four times as wide.  Cells, not groups, are dealt over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hunian.operators.dedupe import first_per_key

#: Width of the first cells.  The denser the rows, the more points are done before wider cells bring many rows together.
FIRST_WIDTH = 1


def _around(name: str, width: int):
    """The cell of a number and its two neighbours."""
    cell = F.floor(F.col(name) / F.lit(width))
    return F.explode(F.array(cell - 1, cell, cell + 1)).alias(f"_{name}")


def nearest_rows(points: DataFrame, rows: DataFrame, group: str, x: str, y: str, row_id: str, k: int) -> DataFrame:
    """(group, x, y, nearest): for each distinct point, the ``k`` rows of its group with the least |dx| + |dy|.

    ``nearest`` holds structs (distance, row_id, row), nearest first, ties by ``row_id``; it has fewer where the
    group has fewer, and a point of a group without rows is left out.  Rows and points with a null in ``group``,
    ``x`` or ``y`` take no part.  ``x`` and ``y`` are whole numbers.
    """
    place = [group, x, y]
    known = rows.dropna(subset=place).withColumn("_row", F.struct(*rows.columns))
    nth = F.row_number().over(Window.partitionBy(*place).orderBy(row_id))
    known = known.select(*place, F.col(row_id).alias("_id"), "_row", nth.alias("_nth")).where(F.col("_nth") <= k).drop("_nth").checkpoint()
    # A point of a group with few rows has seen enough once it has seen them all.
    sizes = known.groupBy(group).agg(F.least(F.count("*"), F.lit(k)).alias("_enough"))
    open_ = points.select(*place).dropna().distinct().join(sizes, group).checkpoint()
    found, width = None, FIRST_WIDTH
    while not open_.isEmpty():
        cells = known.select(
            F.col(group), F.floor(F.col(x) / F.lit(width)).alias(f"_{x}"), F.floor(F.col(y) / F.lit(width)).alias(f"_{y}"),
            F.col(x).alias("_at_x"), F.col(y).alias("_at_y"), "_id", "_row")
        looking = open_.select("*", _around(x, width)).select("*", _around(y, width))
        met = looking.join(cells, [group, f"_{x}", f"_{y}"])
        far = F.abs(F.col(x) - F.col("_at_x")) + F.abs(F.col(y) - F.col("_at_y"))
        near = met.withColumn("_far", far).where(F.col("_far") <= width)
        order = Window.partitionBy(*place).orderBy("_far", "_id")
        best = near.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= k)
        listed = best.groupBy(*place, "_enough").agg(F.sort_array(F.collect_list(
            F.struct("_nth", F.col("_far").alias("distance"), F.col("_id").alias("row_id"), F.col("_row").alias("row")))).alias("_best"))
        nearest = F.transform("_best", lambda b: F.struct(b["distance"], b["row_id"], b["row"])).alias("nearest")
        done = listed.where(F.size("_best") >= F.col("_enough")).select(*place, nearest).checkpoint()
        found = done if found is None else found.unionByName(done)
        open_ = open_.join(done.select(*place), place, "left_anti").checkpoint()
        width *= 4
    if found is None:
        item = f"struct<distance:bigint,row_id:{rows.schema[row_id].dataType.simpleString()},row:{rows.schema.simpleString()}>"
        return points.select(*place, F.lit(None).cast(f"array<{item}>").alias("nearest")).limit(0)
    return found
