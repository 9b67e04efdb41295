"""Readers for the transaction archive, delimited extract files and the older-schema extract."""

from spendlens.sources.archive import (
    ACTION_COLUMNS, read_award_actions, read_parquet, read_table, register_table,
)

__all__ = [
    "ACTION_COLUMNS", "read_award_actions",
    "read_parquet", "read_table",
    "register_table",
]
