"""Numeric readings from verbatim tokens.

A reading is a decimal number with an optional sign and either '.' or ','
as decimal mark.  Missing markers, sentinels and junk become NULL; no unit
conversion is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that senders use for "no reading"; they parse as numbers but are not.
SENTINEL_TOKENS = ("-999", "-99.9", "9999.9")

_DECIMAL = r"^[+-]?[0-9]+([.,][0-9]+)?$"


def is_decimal_token(token: Column) -> Column:
    """True when the token is a decimal number ('.' or ',' as mark)."""
    return F.coalesce(token.rlike(_DECIMAL), F.lit(False))


def reading_value(token: Column) -> Column:
    """DOUBLE value of a reading token, NULL for markers, sentinels and junk."""
    return F.when(
        is_decimal_token(token) & ~token.isin(*SENTINEL_TOKENS),
        F.replace(token, F.lit(","), F.lit(".")).try_cast("double"),
    )
