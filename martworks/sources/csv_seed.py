"""Headered CSV seeds loaded into typed tables.

Every column is read as text through an explicit all-text schema (no inference
pass), then only the declared columns are cast: integers, booleans and zoneless
timestamps. Undeclared columns stay text byte for byte. Casts run under ANSI rules,
so a value that does not parse fails the load instead of becoming NULL. A trailing
``Z`` on a time is dropped without shifting the clock, so ``2024-01-05T10:23:00Z``
and ``2024-01-05 10:23:00`` load as the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


# Stands for an empty unquoted field while parsing, so that it alone becomes NULL and a
# quoted empty field stays empty text (the parser would otherwise map both to NULL).
UNQUOTED_EMPTY = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headered CSV with every column as text.

    An empty unquoted field is NULL and a quoted empty field is empty text.
    """
    return (spark.read.schema(text_schema(columns))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path))


def cast_declared(value: Column, data_type: T.DataType) -> Column:
    """Cast one text column to its declared type (ANSI: bad text raises)."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.regexp_replace(value, "Z$", "").cast("timestamp_ntz")
    if isinstance(data_type, T.BooleanType):
        return value.cast("boolean")
    return value.cast(data_type)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a seed CSV; columns of type string stay text, the others are cast."""
    raw = read_csv_text(spark, path, [f.name for f in schema.fields])
    return raw.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType)
         else cast_declared(F.col(f.name), f.dataType)).alias(f.name)
        for f in schema.fields])


def multiset_mismatches(loaded: DataFrame, source: DataFrame) -> DataFrame:
    """Loaded rows without an equal source row, as a multiset (NULL equals NULL):
    one output row per surplus copy."""
    cols = loaded.columns
    tagged = (loaded.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_s"))
              .unionByName(source.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_s"))))
    # Hardly any row repeats, so counting before the shuffle would only fill a task's memory.
    counts = tagged.repartition(*cols).groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_s").alias("_s"))
    return counts.where(F.col("_l") > F.col("_s")).select(
        *cols, (F.col("_l") - F.col("_s")).alias("surplus"))
