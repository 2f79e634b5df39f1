"""Column functions: the scalar building blocks of the staging and history models."""

from martworks.functions.expressions import (
    NULL_MARKER,
    OPEN_END,
    cents_to_dollars,
    cents_to_dollars_sql,
    normalize_price_unit_sql,
    change_hash,
    coalesce_default,
    concat_full_name,
    normalize_price_unit,
    to_timestamp_ntz,
    validity_end,
)

__all__ = [
    "NULL_MARKER",
    "OPEN_END",
    "cents_to_dollars",
    "cents_to_dollars_sql",
    "normalize_price_unit_sql",
    "change_hash",
    "coalesce_default",
    "concat_full_name",
    "normalize_price_unit",
    "to_timestamp_ntz",
    "validity_end",
]
