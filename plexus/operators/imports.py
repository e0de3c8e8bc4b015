"""Import report: which raw profile and rating lines are usable, and why the others are not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.operators.ratings import rating_fault
from plexus.sources.text_layouts import parse_lines

ACCEPTED = "accepted"


def judge_lines(lines: DataFrame, source: str) -> DataFrame:
    """(source, line, outcome) for lines (``value``) of the table ``source``; repeated lines stay.

    Ratings with the right fields must also be usable ones, without a ``rating_fault``.
    """
    reason = F.col("reason")
    if source == "ratings":
        reason = F.coalesce(reason, F.when(rating_fault().isNotNull(), F.lit("invalid value")))
    return parse_lines(lines, source).select(F.lit(source).alias("source"), "line",
                                             F.coalesce(reason, F.lit(ACCEPTED)).alias("outcome"))


def import_report(lines: dict[str, DataFrame], quarantine_path: str) -> DataFrame:
    """(source, outcome, n_lines) over the lines of each source.

    Rejected lines are written to ``quarantine_path``, unchanged, with their source and reason.
    """
    judged = None
    for source, rows in lines.items():
        part = judge_lines(rows, source)
        judged = part if judged is None else judged.unionByName(part)
    (judged.where(F.col("outcome") != ACCEPTED).withColumnRenamed("outcome", "reason")
     .write.parquet(quarantine_path))
    return judged.groupBy("source", "outcome").agg(F.count("*").alias("n_lines"))
