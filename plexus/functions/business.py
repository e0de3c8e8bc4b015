"""Business-row fields: the category list and the state inside an address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_list(text: Column) -> Column:
    """``List(a, b)`` to ``[a, b]``.

    Drops the first five characters and the last one, splits on ', ' and drops
    empty pieces, keeping order and inner spaces. ``List()`` gives an empty
    array and null stays null. A category holding ', ' is split too, as the
    stored text cannot tell the two apart.
    """
    inner = F.substring(text, 6, F.greatest(F.length(text) - 6, F.lit(0)))
    return F.when(text.isNotNull(), F.array_remove(F.split(inner, ", "), ""))


def address_state(address: Column) -> Column:
    """Second-to-last token of the address split on single spaces, or null."""
    parts = F.split(address, " ")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))
