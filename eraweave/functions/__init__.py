"""Column expressions shared by every job.

All helpers return :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions`` only, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from eraweave.functions.dates import concat_date_parts, cast_to_date, valid_date, date_reason, utc_day
from eraweave.functions.globs import glob_to_like, glob_matches
from eraweave.functions.numbers import (
    SENTINEL_TOKENS,
    is_decimal_token,
    reading_value,
)
from eraweave.functions.tokens import (
    BYTE_ORDER_MARK,
    strip_bom,
    split_whitespace,
    split_keep_leading_empty,
    starts_with_whitespace,
)

__all__ = [
    "BYTE_ORDER_MARK",
    "SENTINEL_TOKENS",
    "cast_to_date",
    "concat_date_parts",
    "date_reason",
    "glob_matches",
    "glob_to_like",
    "is_decimal_token",
    "reading_value",
    "split_keep_leading_empty",
    "split_whitespace",
    "starts_with_whitespace",
    "strip_bom",
    "utc_day",
    "valid_date",
]
