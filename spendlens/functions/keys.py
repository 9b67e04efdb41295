"""The purchase signature: product code, industry code and the five vendor flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Signature parts, in key order.
SIGNATURE = [
    "product_or_service_code",
    "naics_code",
    "sbg_flag",
    "women_owned_flag",
    "veteran_owned_flag",
    "minority_owned_business_flag",
    "foreign_government",
]

KEY_SEPARATOR = "_"


def signature_key(parts: list[str] | None = None, separator: str = KEY_SEPARATOR) -> Column:
    """The parts joined with '_'. Null when any part is null (`concat`, not `concat_ws`),
    so an incomplete signature never prints like a complete one."""
    parts = parts or SIGNATURE
    pieces: list[Column] = []
    for i, name in enumerate(parts):
        if i:
            pieces.append(F.lit(separator))
        pieces.append(F.col(name))
    return F.concat(*pieces)


def with_signature_key(df: DataFrame, name: str = "addkey") -> DataFrame:
    return df.withColumn(name, signature_key())


def complete_signature(parts: list[str] | None = None) -> Column:
    """True when no signature part is null: only such signatures can match."""
    cond = None
    for name in parts or SIGNATURE:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond
