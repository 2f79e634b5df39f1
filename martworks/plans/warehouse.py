"""Publishing: namespaces, views and atomically replaced tables in the session catalog.

Parquet tables cannot be updated in place, and overwriting a table that the same job
reads fails. Every table write therefore goes to a fresh version folder under the
namespace's location, and the catalog entry is then repointed in one metadata step
(a table whose columns change is dropped and re-created over the new folder).
Readers of the old version are not disturbed, a failed write leaves the previous
version in force, and old versions stay on storage until a retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.sources.raw import RAW_SCHEMAS, RAW_TABLES, raw_path

# Default namespace of each deployment target.
TARGET_SCHEMAS = {"dev": "dbt_dev", "prod": "analytics"}

STAGING = "staging"
MARTS = "marts"
SNAPSHOTS = "snapshots"

#: Codec of table files. Versions stay on storage, so small files matter more than fast ones.
COMPRESSION = "zstd"


def generate_schema_name(custom_schema: str | None, target_schema: str) -> str:
    """A custom namespace is used as given, trimmed; without one, the target's."""
    if custom_schema is None:
        return target_schema
    return custom_schema.strip()


class Warehouse:
    """The catalog namespaces one deployment target publishes into."""

    def __init__(self, spark: SparkSession, target: str = "dev",
                 target_schema: str | None = None):
        self.spark = spark
        self.target = target
        self.target_schema = target_schema or TARGET_SCHEMAS.get(target, target)

    # -- namespaces -------------------------------------------------------------
    def namespace(self, custom_schema: str | None = None) -> str:
        name = generate_schema_name(custom_schema, self.target_schema)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")
        return name

    def location(self, namespace: str) -> str:
        return self.spark.catalog.getDatabase(namespace).locationUri.rstrip("/")

    def qualified(self, custom_schema: str | None, name: str) -> str:
        return f"`{self.namespace(custom_schema)}`.`{name}`"

    def exists(self, custom_schema: str | None, name: str) -> bool:
        ns = generate_schema_name(custom_schema, self.target_schema)
        return self.spark.catalog.tableExists(f"`{ns}`.`{name}`")

    def table(self, custom_schema: str | None, name: str) -> DataFrame:
        return self.spark.table(self.qualified(custom_schema, name))

    # -- sources ------------------------------------------------------------------
    def register_raw(self, raw_dir: str, tables: Sequence[str] = RAW_TABLES) -> None:
        """Expose each raw feed as a view over its files in the target namespace.

        No data is copied; columns are cast to the feed's declared types.
        """
        ns = self.namespace(None)
        for name in tables:
            columns = ", ".join(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in RAW_SCHEMAS[name].fields)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{ns}`.`{name}` AS SELECT {columns} "
                f"FROM parquet.`{raw_path(raw_dir, name)}`")

    def raw_name(self, name: str) -> str:
        return self.qualified(None, name)

    # -- views ----------------------------------------------------------------------
    def publish_view(self, custom_schema: str | None, name: str, select_sql: str) -> DataFrame:
        """Publish a SELECT as a view; no rows are stored."""
        qualified = self.qualified(custom_schema, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {select_sql}")
        return self.spark.table(qualified)

    # -- tables -----------------------------------------------------------------------
    def write_table(self, custom_schema: str | None, name: str, df: DataFrame,
                    sort_within: Sequence[str] | None = None,
                    partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace a table with ``df``'s rows in one metadata step; returns the table."""
        ns = self.namespace(custom_schema)
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        path = f"{self.location(ns)}/{name}/v-{version}-{uuid.uuid4().hex[:8]}"
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.point_table(ns, name, path, df.schema, partition_by)
        return self.spark.table(f"`{ns}`.`{name}`")

    def point_table(self, namespace: str, name: str, path: str, schema,
                    partition_by: Sequence[str] | None = None) -> None:
        """Make the catalog table ``namespace.name`` read the files at ``path``."""
        qualified = f"`{namespace}`.`{name}`"
        spark = self.spark
        same_shape = (spark.catalog.tableExists(f"`{namespace}`.`{name}`")
                      and not partition_by
                      and _schema_key(spark.table(qualified).schema) == _schema_key(schema))
        if same_shape:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {qualified}")
            return
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partition = ""
        if partition_by:
            partition = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING parquet{partition} LOCATION '{path}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")


def _schema_key(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class BucketedTable:
    """A table split into key buckets, of which a run replaces some in one step.

    Three catalog objects make it up. ``<name>_files`` holds every version of every bucket
    that was ever written, as partitions. ``<name>_buckets`` is a small table that says from
    which run to which run a version was in force. ``<name>`` is a view that joins the two, for
    readers. A run writes the new versions first, which nobody sees, and then replaces the small
    table in one catalog step. So readers never see half a run, a failed run changes nothing,
    and the rows as of any earlier run can be read back for as long as their files are kept.
    """

    BUCKET = "key_bucket"
    VERSION = "bucket_version"
    #: Part of a bucket that one task merges, of so many.
    SLICE, SLICES = "bucket_slice", 4
    #: The last run of a version that is still in force.
    OPEN_END = (1 << 63) - 1

    def __init__(self, warehouse: Warehouse, custom_schema: str | None, name: str,
                 schema, bucket_of, spec: str = ""):
        self.warehouse = warehouse
        self.spec = spec
        self.spark = warehouse.spark
        self.namespace = warehouse.namespace(custom_schema)
        self.name = name
        self.schema = schema
        self.bucket_of = bucket_of
        self.qualified = f"`{self.namespace}`.`{name}`"
        self.files = f"`{self.namespace}`.`{name}_files`"
        self.versions = f"`{self.namespace}`.`{name}_buckets`"
        self.root = f"{warehouse.location(self.namespace)}/{name}_files"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.files.replace("`", ""))

    def stored_spec(self) -> str | None:
        """The bucketing rule recorded with the table (None when there is no table)."""
        if not self.exists():
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.files}").collect()
        return {r[0]: r[1] for r in rows}.get("bucket_spec", "")

    def create_if_missing(self) -> None:
        """Create the table, recording its bucketing rule; an existing table must have
        been bucketed by the same rule, or rows would land in the wrong buckets."""
        stored = self.stored_spec()
        if stored is not None:
            if stored != self.spec:
                raise ValueError(f"{self.qualified} is bucketed by {stored!r}, not {self.spec!r}")
            return
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.warehouse.write_table(self.namespace, f"{self.name}_buckets", self.spark.createDataFrame(
            [], f"{self.BUCKET} bigint, {self.VERSION} string, from_run bigint, to_run bigint, label string"))
        self.spark.sql(f"CREATE TABLE {self.files} ({ddl}, `{self.VERSION}` string, `{self.BUCKET}` bigint) "
                       f"USING parquet PARTITIONED BY (`{self.VERSION}`, `{self.BUCKET}`) "
                       f"LOCATION '{self.root}' TBLPROPERTIES ('bucket_spec' = '{self.spec}')")
        columns = ", ".join(f"f.`{f.name}`" for f in self.schema.fields)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified} AS SELECT {columns}, f.`{self.BUCKET}` "
                       f"FROM {self.files} f JOIN {self.versions} v USING (`{self.VERSION}`, `{self.BUCKET}`) "
                       f"WHERE v.to_run = {self.OPEN_END}")

    def last_run(self) -> int:
        """The number of the latest run, from 1; 0 before the first."""
        self.create_if_missing()
        return self.spark.table(self.versions).agg(F.max("from_run")).first()[0] or 0

    def last_label(self) -> str | None:
        """The greatest label given to a run so far."""
        self.create_if_missing()
        return self.spark.table(self.versions).agg(F.max("label")).first()[0]

    def in_force(self, run: int | None = None) -> dict[int, str]:
        """The version of each bucket after ``run`` (one small row per bucket)."""
        self.create_if_missing()
        end = F.col("to_run") == self.OPEN_END if run is None else F.lit(run).between(
            F.col("from_run"), F.col("to_run"))
        return {r[0]: r[1] for r in self.spark.table(self.versions).where(end).select(
            self.BUCKET, self.VERSION).collect()}

    def read(self, run: int | None = None) -> DataFrame:
        """All rows now, or as they were after ``run``."""
        return self._read(self.in_force(run))

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        """Stored rows of the given buckets; partition pruning skips the rest."""
        chosen = set(buckets)
        return self._read({b: v for b, v in self.in_force().items() if b in chosen})

    def _read(self, versions: dict[int, str]) -> DataFrame:
        buckets: dict[str, list[int]] = {}
        for bucket, version in versions.items():
            buckets.setdefault(version, []).append(bucket)
        wanted = F.lit(False)
        for version, some in buckets.items():
            wanted = wanted | ((F.col(self.VERSION) == version) & F.col(self.BUCKET).isin(some))
        return self.spark.table(self.files).where(wanted).drop(self.VERSION)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.BUCKET, self.bucket_of().cast("bigint"))

    def touched(self, df_with_bucket: DataFrame) -> list[int]:
        """Bucket numbers present in a batch (one small row per bucket)."""
        return sorted(r[0] for r in df_with_bucket.select(self.BUCKET).distinct().collect())

    def drop(self) -> None:
        """Remove the catalog entries (files stay where they are)."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.files}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.versions}")

    def deal(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` dealt to tasks by bucket and slice. What is then grouped by bucket, slice and
        ``key`` needs no other shuffle, and neither does storing it."""
        part = F.pmod(F.xxhash64(key), F.lit(self.SLICES))
        return self.with_bucket(rows).withColumn(self.SLICE, part).repartition(self.BUCKET, self.SLICE)

    def replace_buckets(self, rows: DataFrame, buckets: list[int] | None, label: str | None = None,
                        dealt: bool = False) -> None:
        """Make ``rows`` (with the bucket column) the whole content of ``buckets``; ``None``
        means every bucket, so the rows become the whole table. ``label`` is kept with the run.
        ``dealt`` says that :meth:`deal` has dealt the rows out."""
        run = self.last_run() + 1
        version = f"{run}-{uuid.uuid4().hex}"
        path = f"{self.root}/{self.VERSION}={version}"
        # Rebalanced on the bucket: adaptive execution splits a large bucket over
        # several tasks and merges small ones, so files stay few and evenly sized.
        rows = rows.select(*[f.name for f in self.schema.fields], self.BUCKET)
        ((rows if dealt else rows.hint("rebalance", self.BUCKET))
         .write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(self.BUCKET).parquet(path))
        written = sorted(self._written_buckets(path))
        if written:
            self.spark.sql(f"ALTER TABLE {self.files} ADD " + " ".join(
                f"PARTITION (`{self.VERSION}` = '{version}', `{self.BUCKET}` = {b})" for b in written))
        before = self.spark.table(self.versions)
        replaced = F.col("to_run") == self.OPEN_END
        if buckets is not None:
            replaced = replaced & F.col(self.BUCKET).isin(list(buckets))
        added = self.spark.createDataFrame([(b, version, run, self.OPEN_END, label) for b in written], before.schema)
        after = before.withColumn("to_run", F.when(replaced, F.lit(run - 1)).otherwise(F.col("to_run")))
        self.warehouse.write_table(self.namespace, f"{self.name}_buckets", after.unionByName(added).coalesce(1))

    def _written_buckets(self, path: str) -> set[int]:
        """Buckets that received files, from the folder names (no data is read)."""
        schema = T.StructType([*self.schema.fields, T.StructField(self.BUCKET, T.LongType())])
        files = self.spark.read.schema(schema).parquet(path).inputFiles()
        marker = f"/{self.BUCKET}="
        return {int(f.split(marker, 1)[1].split("/", 1)[0]) for f in files if marker in f}
