"""Delimited text reports.

A report is a DataFrame with one string column ``value``, one line per row.
Reports are written by the executors in parallel; nothing is collected to the
driver. When the DataFrame ends in a sort, Spark writes range-partitioned part
files in order, so reading the parts by name gives the report in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_field(col: Column) -> Column:
    """A column as report text, null written as an empty field."""
    return F.coalesce(col.cast("string"), F.lit(""))


def tab_line(*cols: Column) -> Column:
    """Fields joined by tabs, nulls kept as empty fields."""
    return F.concat_ws("\t", *[text_field(c) for c in cols])


def write_report(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` DataFrame as text part files under ``path``."""
    if lines.columns != ["value"]:
        raise ValueError(f"a report needs exactly one column named value, got {lines.columns}")
    lines.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a side table (quarantine rows, run statistics) as Parquet."""
    df.write.mode(mode).parquet(path)
