"""Rendering arrays as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_list(items: Column, sep: str = ",", open_: str = "", close: str = "",
                empty: str | None = None, item=None) -> Column:
    """Join array elements as text, with optional brackets and an empty marker.

    ``item`` maps each element to a string Column (default: cast to string).
    A null element is written as an empty string.
    """
    render = item or (lambda x: x.cast("string"))
    joined = F.array_join(F.transform(items, lambda x: F.coalesce(render(x), F.lit(""))), sep)
    text = F.concat(F.lit(open_), joined, F.lit(close))
    if empty is not None:
        text = F.when(F.size(items) == 0, F.lit(empty)).otherwise(text)
    return text


def common_members(a: Column, b: Column) -> Column:
    """Ids present in both lists, ascending, without repeats."""
    return F.array_sort(F.array_intersect(a, b))


def common_count(a: Column, b: Column) -> Column:
    """Number of distinct ids present in both lists."""
    return F.size(F.array_intersect(a, b))
