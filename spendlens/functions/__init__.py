"""Column expressions: flag recoding, signature keys, fiscal years, dates, currency and labels."""

from spendlens.functions.dates import fiscal_year, fiscal_year_bounds, parse_iso_date
from spendlens.functions.flags import FLAG_TAGS, recode_flags
from spendlens.functions.keys import SIGNATURE, signature_key, with_signature_key
from spendlens.functions.money import format_currency
from spendlens.functions.labels import keyword_label, probability_to_label

__all__ = [
    "FLAG_TAGS", "SIGNATURE", "fiscal_year", "fiscal_year_bounds", "format_currency",
    "keyword_label", "parse_iso_date", "probability_to_label", "recode_flags",
    "signature_key", "with_signature_key",
]
