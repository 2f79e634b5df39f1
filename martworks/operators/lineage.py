"""Materialising intermediate results.

Spark recomputes a DataFrame for every branch that reads it, and does not reliably
share the shuffle between branches (a window output that feeds both a summary and a
join back is computed twice). :func:`materialize` writes the DataFrame once to the
shared checkpoint folder (``spark.checkpoint.dir``) and continues from those files:
each branch reads them, the plan keeps its partitioning, and lineage is cut, so a
lost executor never forces a recomputation from the raw feeds. The shuffle files that led
there are freed at once, not when the driver next collects garbage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martworks.session import shared_dir


# Read when a DataFrame is made, so it holds for that one only.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df`` under the shared checkpoint folder."""
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        once = df.select("*")
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return once.checkpoint(eager=True)
