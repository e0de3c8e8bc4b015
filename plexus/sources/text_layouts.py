"""Readers for the line-oriented text layouts the jobs also accept.

* adjacency lines: an id, white space, ``id,id,...`` (the list may be missing)
* profile lines: ten comma-separated fields, no header
* business, review and rating lines: fields separated by ``::``

Every reader returns the same columns and types as the matching Parquet table
in ``plexus.sources.tables``. Lines with the wrong number of fields are
malformed records, not data: readers leave them out, and ``parse_lines`` gives
each its reason, so that jobs can keep them in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.sources.tables import SCHEMAS, holds_parquet, read_table


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """``id list`` lines, with any white space between the two, to ``(user_id, friends)``; a bad id drops the line."""
    parts = F.split(F.ltrim(F.col("value")), r"\s+", 2)
    return (spark.read.text(path)
            .select(F.trim(_field(parts, 0)).try_cast("bigint").alias("user_id"),
                    _field(parts, 1).alias("friends"))
            .where(F.col("user_id").isNotNull()))


def parse_lines(lines: DataFrame, name: str) -> DataFrame:
    """The fields of table ``name`` in each line, the ``line`` itself and the ``reason`` if it is malformed.

    ``lines`` has one column, ``value``. Empty fields count, also at the end. A
    line with the right number of fields is malformed if one that the table
    needs is not of its type.
    """
    fields = SCHEMAS[name].fields
    parts = F.split(F.col("value"), "," if name == "profiles" else "::")
    typed = [(_field(parts, i) if field.dataType.simpleString() == "string"
              else _field(parts, i).try_cast(field.dataType)).alias(field.name) for i, field in enumerate(fields)]
    unreadable = F.lit(False)
    for field in fields:
        if not field.nullable:
            unreadable = unreadable | F.col(field.name).isNull()
    reason = (F.when(F.col("_n") < len(fields), F.lit("too few fields"))
              .when(F.col("_n") > len(fields), F.lit("too many fields"))
              .when(unreadable, F.lit("invalid value")))
    return (lines.select(*typed, F.col("value").alias("line"), F.size(parts).alias("_n"))
            .withColumn("reason", reason).drop("_n"))


def with_malformed_lines(quarantined: DataFrame, path: str, name: str) -> DataFrame:
    """``quarantined`` rows of an input of table ``name``, and the lines that its reader left out.

    Those have their text in ``line`` and no other column than ``reason``.
    """
    spark = quarantined.sparkSession
    if _is_parquet(spark, path):
        return quarantined
    malformed = parse_lines(spark.read.text(path), name).where("reason is not null").select("line", "reason")
    return quarantined.unionByName(malformed, allowMissingColumns=True)


def _well_formed(spark: SparkSession, path: str, name: str) -> DataFrame:
    return parse_lines(spark.read.text(path), name).where("reason is null").drop("line", "reason")


def read_profiles_text(spark: SparkSession, path: str) -> DataFrame:
    return _well_formed(spark, path, "profiles")


def read_businesses_text(spark: SparkSession, path: str) -> DataFrame:
    return _well_formed(spark, path, "businesses")


def read_reviews_text(spark: SparkSession, path: str) -> DataFrame:
    return _well_formed(spark, path, "reviews")


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    return _well_formed(spark, path, "ratings")


TEXT_READERS = {
    "friend_lists": read_adjacency_text,
    "profiles": read_profiles_text,
    "businesses": read_businesses_text,
    "reviews": read_reviews_text,
    "ratings": read_ratings_text,
}


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or holds_parquet(spark, path)


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input of a job from a Parquet file/folder or a text file/folder.

    Paths ending in ``.parquet`` (or folders of Parquet parts) are read with the
    explicit Parquet schema; anything else is read as the table's text layout.
    """
    if _is_parquet(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if name in TEXT_READERS:
        return TEXT_READERS[name](spark, path)
    return read_table(spark, path, name)
