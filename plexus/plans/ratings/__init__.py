"""Rating jobs: validation, timestamp splits, baselines, ALS predictions and tuning.

Query functions take ``(spark, data_dir)`` and read the raw ``ratings`` table.
``run_tune_als`` is the batch job: it takes a ratings path (Parquet or the
``::``-separated text layout) and reports split sizes, the candidate table and
the chosen model's test RMSE.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from plexus.operators.recommend_items import recommend_items
from plexus.sources.tables import read_table
from plexus.sources.text_layouts import read_input, with_malformed_lines

RANK = 8
REG = 0.1
ITERATIONS = 10
SEED = 1
RECOMMENDED = 10
SIMILAR = 10
# Candidates in listed order: rank, then regularisation, then iterations.
CANDIDATES = [(rank, reg, iters) for rank in (8, 12) for reg in (0.1, 10.0) for iters in (10, 20)]

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("n_factors", T.IntegerType(), False),
    T.StructField("reg", T.DoubleType(), False),
    T.StructField("iterations", T.IntegerType(), False),
    T.StructField("validation_rmse", T.DoubleType(), True),
    T.StructField("is_best", T.BooleanType(), False),
])


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


@dataclass
class TuningRun:
    candidates: DataFrame
    test_rmse: DataFrame
    split_sizes: DataFrame
