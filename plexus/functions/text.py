"""Article text normalisation and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: two or more Unicode letters, Unicode digits or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def clean_text(text: Column) -> Column:
    """Remove line breaks, ASCII digits and both quote marks, strip, lower-case.

    Line breaks are deleted, not replaced, so the words on either side join.
    Stripping removes any Unicode white space at both ends.
    """
    removed = F.regexp_replace(text, "[\\r\\n0-9\"']", "")
    stripped = F.regexp_replace(removed, "(?U)^\\s+|\\s+$", "")
    return F.lower(stripped)


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens in text order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0)


def strict_json(text: Column) -> Column:
    """A variant of the one JSON value that ``text`` holds; null if anything follows it.

    The parser ignores what follows the first value, but not inside an array or
    object. Text can close one of them early, but not both.
    """
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull(),
                  F.try_variant_get(listed, "$[0]", "variant"))
