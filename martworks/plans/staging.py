"""Staging models: one SELECT per raw feed that types and filters it.

Each model is written once as Spark SQL over a ``{source}`` relation. Jobs compose it
directly over a raw DataFrame (:func:`stage`), and :func:`publish_staging` publishes
the same text as a view in the staging namespace over the catalog's raw feeds.
Nothing is trimmed or re-cased here; cleaning rules that change values belong to the
marts and reports that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.functions.expressions import cents_to_dollars_sql, normalize_price_unit_sql
from martworks.plans.warehouse import STAGING, Warehouse
from martworks.sources.raw import read_raw

# Order statuses staging accepts, compared exactly (case and blanks count).
ORDER_STATUSES = ("pending", "completed", "cancelled")
# Customer statuses the checks accept.
CUSTOMER_STATUSES = ("active", "inactive")

_ORDER_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)



def orders_staging_sql(carry: tuple[str, ...] = ()) -> str:
    """The order staging SELECT; ``carry`` adds raw columns (e.g. ``loaded_at``)
    for jobs that need the landing metadata staging itself drops."""
    extra = "".join(f",\n               {c}" for c in carry)
    return f"""
        SELECT order_id,
               customer_id,
               product_id,
               {cents_to_dollars_sql('amount_cents')} AS amount_dollars,
               status,
               CAST(ordered_at AS TIMESTAMP_NTZ) AS ordered_at{extra}
        FROM {{source}}
        WHERE order_id IS NOT NULL
          AND status IN ({_ORDER_STATUS_LIST})"""


STAGING_SQL: dict[str, str] = {
    "stg_customers": """
        SELECT customer_id,
               first_name,
               last_name,
               first_name || ' ' || last_name AS full_name,
               email,
               CAST(created_at AS TIMESTAMP_NTZ) AS created_at,
               status
        FROM {source}
        WHERE customer_id IS NOT NULL""",
    "stg_orders": "",
    "stg_products": f"""
        SELECT product_id,
               product_name,
               category,
               {cents_to_dollars_sql('price_cents')} AS price_dollars,
               is_active
        FROM {{source}}
        WHERE product_id IS NOT NULL
          AND is_active = true""",
    "stg_product2": f"""
        SELECT product_id,
               product_name,
               category,
               {normalize_price_unit_sql('price', 'is_dollar')} AS price_dollars,
               is_active
        FROM {{source}}
        WHERE product_id IS NOT NULL
          AND is_active = true""",
    "stg_customer_profile_history": """
        SELECT customer_id,
               full_name,
               email,
               status,
               CAST(updated_at AS TIMESTAMP_NTZ) AS updated_at
        FROM {source}
        WHERE customer_id IS NOT NULL
          AND updated_at IS NOT NULL""",
    "stg_customer_snapshot_source": """
        SELECT customer_id,
               full_name,
               email,
               status,
               CAST(updated_at AS TIMESTAMP_NTZ) AS updated_at,
               CAST(snapshot_at AS TIMESTAMP_NTZ) AS snapshot_at
        FROM {source}
        WHERE customer_id IS NOT NULL
          AND updated_at IS NOT NULL""",
}

# The raw feed each staging model reads.
STAGING_SOURCES = {
    "stg_customers": "raw_customers",
    "stg_orders": "raw_orders",
    "stg_products": "raw_products",
    "stg_product2": "raw_products2",
    "stg_customer_profile_history": "raw_customer_profile_history",
    "stg_customer_snapshot_source": "raw_customer_snapshot",
}

STAGING_SQL["stg_orders"] = orders_staging_sql()

STAGING_MODELS = tuple(STAGING_SQL)


def stage(spark: SparkSession, model: str, source: DataFrame) -> DataFrame:
    """Apply a staging model to a raw DataFrame."""
    return spark.sql(STAGING_SQL[model], source=source)


def stage_from_dir(spark: SparkSession, raw_dir: str, model: str) -> DataFrame:
    """Apply a staging model to its raw feed read from ``raw_dir``."""
    return stage(spark, model, read_raw(spark, raw_dir, STAGING_SOURCES[model]))


def publish_staging(warehouse: Warehouse, raw_dir: str, models=STAGING_MODELS,
                    schema: str | None = STAGING) -> dict[str, DataFrame]:
    """Register the raw feeds and publish the staging models as views."""
    warehouse.register_raw(raw_dir)
    out = {}
    for model in models:
        source = warehouse.raw_name(STAGING_SOURCES[model])
        select_sql = STAGING_SQL[model].replace("{source}", source)
        out[model] = warehouse.publish_view(schema, model, select_sql)
    return out


def _staging_job(model: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return publish_staging(Warehouse(spark), raw_dir, models=(model,))[model]
    job.__name__ = model
    job.__doc__ = f"Publish the {model} view over the feeds in ``raw_dir`` and return it."
    return job


stg_customers = _staging_job("stg_customers")
stg_orders = _staging_job("stg_orders")
stg_products = _staging_job("stg_products")
stg_product2 = _staging_job("stg_product2")
stg_customer_profile_history = _staging_job("stg_customer_profile_history")
stg_customer_snapshot_source = _staging_job("stg_customer_snapshot_source")
