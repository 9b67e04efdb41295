"""Vendor socio-economic flag normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five vendor flags: the one stored value that means "yes", and the tag it becomes.
# Every other value, null and other spellings included, becomes the string 'FALSE'.
FLAG_TAGS = {
    "sbg_flag": ("Y", "SBG"),
    "women_owned_flag": ("YES", "WO"),
    "veteran_owned_flag": ("YES", "VO"),
    "minority_owned_business_flag": ("YES", "MB"),
    "foreign_government": ("YES", "FG"),
}

NO_TAG = "FALSE"


def recode_flag(column: str | Column, yes_value: str, tag: str) -> Column:
    """Case-sensitive: only `yes_value` exactly becomes `tag`; anything else, null too, 'FALSE'."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col == F.lit(yes_value), F.lit(tag)).otherwise(F.lit(NO_TAG))


def recode_flags(df: DataFrame) -> DataFrame:
    """Overwrite the five flags with their tags in one projection.

    Apply once: the output holds tags, not stored values, so a second pass would turn every
    tag into 'FALSE'."""
    return df.withColumns({name: recode_flag(name, yes, tag) for name, (yes, tag) in FLAG_TAGS.items()})
