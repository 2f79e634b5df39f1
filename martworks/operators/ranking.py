"""Numbering the rows of a table in one global order, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.operators.lineage import materialize

# Spark numbers the rows of partition p from p * 2**33 on.
_PARTITION_BITS = 33


def number_rows(df: DataFrame, name: str, *order: str | Column) -> DataFrame:
    """``df`` with ``name``, each row's place (from 1) when all rows stand in ``order``.

    Rows are dealt to range partitions and sorted there, so every partition holds one
    stretch of the order; what comes before it is a running sum over one row per
    partition. Rows that tie in ``order`` share a partition, so end it with a column that
    tells rows apart.
    """
    place = f"{name}_in_partition"
    stretches = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                            .withColumn(place, F.monotonically_increasing_id()))
    partition = F.shiftright(place, _PARTITION_BITS).alias("part")
    sizes = stretches.groupBy(partition).agg(F.count("*").alias("rows"))
    # One row per partition: a single task adds them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ahead")))
    mask = (1 << _PARTITION_BITS) - 1
    numbered = stretches.join(offsets, partition == F.col("part"))
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns],
                           (F.col("ahead") + F.col(place).bitwiseAND(F.lit(mask)) + 1).alias(name))


def rows_before(df: DataFrame, column: str, name: str, descending: bool = False) -> DataFrame:
    """Each distinct value of ``column`` with ``name``, the number of rows whose value comes
    strictly before it. Rows are counted per value first, so only distinct values are dealt
    out and added up."""
    order = F.col(column).desc() if descending else F.col(column)
    values = df.groupBy(column).agg(F.count("*").alias("rows"))
    dealt = materialize(values.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    ahead = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a single task adds them up.
    offsets = dealt.groupBy("part").agg(F.sum("rows").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(ahead.orderBy("part")), F.lit(0)).alias("offset"))
    inside = F.coalesce(F.sum("rows").over(ahead.partitionBy("part").orderBy(order)), F.lit(0))
    return dealt.withColumn("inside", inside).join(F.broadcast(offsets), "part").select(
        column, (F.col("inside") + F.col("offset")).alias(name))
