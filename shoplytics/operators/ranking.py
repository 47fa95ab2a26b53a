"""Ordered views: newest rows, leaderboards and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import run_dir


def newest_rows(df: DataFrame, order: list[Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own best ``n``), so only ``n`` rows per task reach the final step; the
    position is then numbered over those ``n`` rows alone.
    """
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.orderBy("position")


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..N in ``order`` without funnelling rows through one task.

    Rows are range-partitioned and sorted by the order, then stored once with
    each row's partition and place in it. Sizes and positions both come from
    that copy: another run of the range partitioning could draw other borders.
    Only one row for each partition is combined in one place and broadcast.
    ``order`` must be total (no ties) for the numbering to be reproducible.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    path = run_dir(df.sparkSession, "positions")
    ranged.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    located = (df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright(F.col("_id"), 33))
               .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    sizes = located.groupBy("_part").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = located.join(F.broadcast(offsets), "_part")
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_id", "_part", "_local", "_offset"))


def newest_first(df: DataFrame, column: str = "window_end") -> DataFrame:
    """Rows sorted newest first by ``column``."""
    return df.orderBy(F.col(column).desc())
