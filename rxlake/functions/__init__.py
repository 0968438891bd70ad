"""Column expressions shared by the transforms."""

from rxlake.functions.columns import (
    RECORD_LIST,
    full_address,
    lenient_date,
    normalised_key,
    parse_records,
    physician_key,
    presence_count,
    ratio,
    strict_date,
    weight_class,
    year_text_filter,
)

__all__ = [
    "RECORD_LIST",
    "full_address",
    "lenient_date",
    "normalised_key",
    "parse_records",
    "physician_key",
    "presence_count",
    "ratio",
    "strict_date",
    "weight_class",
    "year_text_filter",
]
