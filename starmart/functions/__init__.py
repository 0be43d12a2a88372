"""Column expressions shared by every layer; all are built-in Spark functions."""

from starmart.functions.calendar import age_in_years, calendar_attributes, date_key, date_of_key, year_month
from starmart.functions.keys import (
    UNKNOWN_ID_KEY,
    UNKNOWN_VERSION_KEY,
    composite_key,
    md5_key,
    versioned_key,
)
from starmart.functions.text import clean_text

__all__ = [
    "UNKNOWN_ID_KEY",
    "UNKNOWN_VERSION_KEY",
    "age_in_years",
    "calendar_attributes",
    "clean_text",
    "composite_key",
    "date_key",
    "date_of_key",
    "md5_key",
    "versioned_key",
    "year_month",
]
