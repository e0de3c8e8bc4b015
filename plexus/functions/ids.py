"""Parsing of comma-separated id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is an id when, after trimming white space, it is an optionally signed
# run of ASCII digits that fits a 64-bit integer.
ID_TOKEN = r"^[+-]?[0-9]+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def token_id(token: Column) -> Column:
    """The id a single list token holds, or null for junk (``x12``, ``12a``, '')."""
    trimmed = strip_space(token)
    return F.when(trimmed.rlike(ID_TOKEN), trimmed.try_cast("bigint"))


def is_junk_token(token: Column) -> Column:
    """True for a present token that holds no id."""
    return token.isNotNull() & token_id(token).isNull()
