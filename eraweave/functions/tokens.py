"""Tokenising archive lines.

A record line holds fields separated by runs of blanks, tabs or carriage
returns.  Tokens are the maximal runs of non-whitespace, so repeated
separators, right-aligned columns, trailing blanks and CRLF endings all give
the same tokens.  A leading byte-order mark is not part of the first token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode byte-order mark some senders put at the start of a file.
BYTE_ORDER_MARK = "﻿"

_NON_SPACE_RUN = r"\S+"


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 2**31 - 1)).otherwise(line)


def split_whitespace(line: Column) -> Column:
    """Tokens of a line: every maximal run of non-whitespace characters.

    Leading and trailing whitespace yield no empty token.
    """
    return F.regexp_extract_all(line, F.lit(_NON_SPACE_RUN), 0)


def starts_with_whitespace(line: Column) -> Column:
    """True when the first character is whitespace (an indented line)."""
    return line.rlike(r"^\s")


def split_keep_leading_empty(line: Column) -> Column:
    """Tokens where an indented line gets an empty first token.

    This is the splitting rule for layouts whose first field is a filler
    that is left empty by indenting the line.
    """
    tokens = split_whitespace(line)
    return F.when(starts_with_whitespace(line), F.concat(F.array(F.lit("")), tokens)).otherwise(tokens)
