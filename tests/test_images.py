"""Image queries: SQL statements, the logits example and model laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plexus.operators import images as I
from plexus.plans import images as jobs
from plexus.plans.images import sql_statements as sql
from tests.oracle import assert_matches

CASES = [
    ("validate_images", sql.VALIDATE_IMAGES_SQL),
    ("prepare_images", sql.PREPARE_IMAGES_SQL),
    ("evaluate_logits", sql.EVALUATE_LOGITS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, tables, name, statement):
    data_dir = request.getfixturevalue(tables)
    assert_matches(getattr(jobs, name)(spark, data_dir), statement, data_dir)


def test_logits_example(spark):
    df = spark.createDataFrame([([0.0, 0.0], 0), ([1000.0, 0.0], 1)], "logits array<double>, label int")
    row = I.evaluate_logits(df).first()
    assert (row.n, row.n_correct, row.accuracy) == (2, 1, 0.5)
    assert row.mean_loss == pytest.approx(500.3466, abs=1e-4)


def test_quarantine_reasons(spark):
    # Made-up malformed images for the test.
    good = list(range(784))
    good = [p % 256 for p in good]
    rows = [(1, good, 3), (2, None, 1), (3, good[:783], 1), (4, good[:-1] + [300], 1),
            (5, good, None), (6, good, 12), (7, good[:-1] + [None], 2)]
    df = spark.createDataFrame(rows, "image_id long, pixels array<int>, label int")
    valid, quarantine = I.validate_images(df)
    assert [r.image_id for r in valid.collect()] == [1]
    assert {r.image_id: r.reason for r in quarantine.collect()} == {
        2: "missing pixels", 3: "wrong pixel count", 4: "pixel out of range",
        5: "missing label", 6: "label out of range", 7: "missing pixel value"}


def test_kmeans_is_near_a_fixed_point(spark, sf_mid):
    clusters = jobs.kmeans_images(spark, sf_mid)
    prepared = jobs.prepare_images(spark, sf_mid)
    rows = prepared.join(clusters, "image_id").select("features", "cluster").collect()
    x = np.array([r.features for r in rows])
    c = np.array([r.cluster for r in rows])
    assert c.min() >= 0 and c.max() < 10
    centres = {k: x[c == k].mean(axis=0) for k in set(c)}
    keys = sorted(centres)
    dist = np.stack([((x - centres[k]) ** 2).sum(axis=1) for k in keys], axis=1)
    nearest = np.array(keys)[dist.argmin(axis=1)]
    assert (nearest == c).mean() >= 0.99


def test_images_are_dealt_into_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(I, "IMAGES_IN_TASK", 50)
    # Made-up blank images, all in one part.
    one_part = spark.range(0, 2000, 1, 1).selectExpr("id AS image_id", "array_repeat(0, 784) AS pixels", "1 AS label")
    vectors = jobs._vectors(one_part)
    sizes = [r["count"] for r in vectors.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 40 and max(sizes) < 100
    assert vectors.columns == ["image_id", "label", "vec"]
