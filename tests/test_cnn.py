"""Convolutional scoring: NumPy layers against hand-computed values, Spark against NumPy."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from plexus.operators import cnn as C
from plexus.plans import images as jobs
from plexus.sources.tables import SCHEMAS


def _naive_conv(x, w, b):
    n, c, h, wd = x.shape
    o, _, kh, kw = w.shape
    out = np.zeros((n, o, h, wd))
    for ni in range(n):
        for oi in range(o):
            for i in range(h):
                for j in range(wd):
                    total = b[oi]
                    for ci in range(c):
                        for di in range(kh):
                            for dj in range(kw):
                                y, xx = i + di - kh // 2, j + dj - kw // 2
                                if 0 <= y < h and 0 <= xx < wd:
                                    total += x[ni, ci, y, xx] * w[oi, ci, di, dj]
                    out[ni, oi, i, j] = total
    return out


def test_conv_matches_hand_computation():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2, 2, 6, 5))
    for k in (3, 5):
        w = rng.normal(size=(3, 2, k, k))
        b = rng.normal(size=3)
        assert np.allclose(C.conv2d(x, w, b), _naive_conv(x, w, b))


def test_paired_windows_match_hand_computation():
    rng = np.random.default_rng(4)
    for height, width, rows in ((6, 6, 3), (5, 7, 3), (4, 1, 3), (6, 5, 1), (6, 6, 5)):
        x, w, b = rng.normal(size=(2, 2, height, width)), rng.normal(size=(3, 2, rows, 3)), rng.normal(size=3)
        assert np.allclose(C.conv_pairs(x, C.paired_weights(w), b), _naive_conv(x, w, b), rtol=0, atol=1e-12)


def test_scoring_pairs_the_windows_three_pixels_wide(monkeypatch):
    rng = np.random.default_rng(5)
    layers = [{"kind": "conv", "weight": rng.normal(size=(2, 1, 5, 5)), "bias": np.zeros(2)},
              {"kind": "conv", "weight": rng.normal(size=(3, 2, 3, 3)), "bias": np.ones(3)}, {"kind": "flatten"}]
    image = rng.random((1, 784))
    want = C.conv2d(C.conv2d(image.reshape(1, 1, 28, 28), layers[0]["weight"], layers[0]["bias"]),
                    layers[1]["weight"], layers[1]["bias"]).reshape(1, -1)
    whole, widths = C.conv2d, []
    monkeypatch.setattr(C, "conv2d", lambda x, weight, bias: widths.append(weight.shape[3]) or whole(x, weight, bias))
    assert np.allclose(C.forward(C.prepared_layers(layers), image), want, rtol=0, atol=1e-12)
    assert widths == [5]


def test_scaling_after_a_convolution_becomes_part_of_it():
    rng = np.random.default_rng(6)

    def scaling(channels):
        return {"kind": "batchnorm", "mean": rng.normal(size=channels), "var": rng.random(channels) + 1,
                "gamma": rng.normal(size=channels), "beta": rng.normal(size=channels)}

    # The first and the last one follow no convolution.
    layers = [scaling(1), {"kind": "conv", "weight": rng.normal(size=(3, 1, 5, 5)), "bias": rng.normal(size=3)}, scaling(3), scaling(3),
              {"kind": "conv", "weight": rng.normal(size=(2, 3, 3, 3)), "bias": rng.normal(size=2)}, {"kind": "relu"}, scaling(2),
              {"kind": "flatten"}]
    images = rng.random((3, 784))
    ready = C.prepared_layers(layers)
    assert [layer["kind"] for layer in ready] == ["batchnorm", "conv", "conv", "relu", "batchnorm", "flatten"]
    assert np.allclose(C.forward(ready, images), C.forward(layers, images), rtol=0, atol=1e-10)


def test_pool_batchnorm_dense():
    x = np.arange(16, dtype=float).reshape(1, 1, 4, 4)
    assert C.max_pool(x, 2).tolist() == [[[[5.0, 7.0], [13.0, 15.0]]]]
    layers = [{"kind": "batchnorm", "mean": np.array([1.0]), "var": np.array([4.0]),
               "gamma": np.array([2.0]), "beta": np.array([0.5]), "eps": 0.0},
              {"kind": "dropout"}, {"kind": "flatten"},
              {"kind": "dense", "weight": np.ones((2, 784)), "bias": np.array([0.0, 1.0])}]
    images = np.ones((1, 784))
    out = C.forward(layers, images)
    assert np.allclose(out, [[784 * 0.5, 784 * 0.5 + 1.0]])


def test_convolutions_hold_the_windows_of_one_image_at_a_time():
    rng = np.random.default_rng(2)
    layers = [{"kind": "conv", "weight": rng.normal(size=(8, 1, 5, 5)), "bias": np.zeros(8)},
              {"kind": "conv", "weight": rng.normal(size=(8, 8, 5, 5)), "bias": np.zeros(8)},
              {"kind": "maxpool", "size": 2}, {"kind": "flatten"}]
    images = rng.random((32, 784))
    tracemalloc.start()
    C.forward(layers, images)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * 8 * 25 * 784 * 8 / 4


def test_equal_images_get_equal_results_anywhere_in_a_batch():
    rng = np.random.default_rng(3)
    layers = [{"kind": "conv", "weight": rng.normal(size=(4, 1, 3, 3)), "bias": np.zeros(4)}, {"kind": "flatten"},
              {"kind": "dense", "weight": rng.normal(size=(10, 4 * 784)), "bias": rng.normal(size=10)}]
    images = rng.random((32, 784))
    want = C.forward(layers, images)
    for size in (1, 7, 32):
        assert (C.forward(layers, images[::-1][:size]) == want[::-1][:size]).all()


def test_spark_scores_equal_numpy(spark, sf_mid):
    prepared = jobs.prepare_images(spark, sf_mid).limit(50)
    rng = np.random.default_rng(1)
    layers = [{"kind": "conv", "weight": rng.normal(size=(2, 1, 3, 3)), "bias": np.zeros(2)},
              {"kind": "relu"}, {"kind": "maxpool", "size": 2}, {"kind": "flatten"},
              {"kind": "dense", "weight": rng.normal(size=(10, 392)), "bias": np.zeros(10)}]
    rows = C.score_images(prepared, layers).select("features", "output", "prediction").collect()
    x = np.array([r.features for r in rows])
    want = C.forward(layers, x)
    got = np.array([r.output for r in rows])
    assert np.allclose(got, want)
    assert [r.prediction for r in rows] == list(want.argmax(axis=1))


def test_stored_network_scores_every_valid_image(spark, sf_mid):
    scores = jobs.cnn_digit_scores(spark, sf_mid).cache()
    assert scores.columns == ["image_id", "label", "prediction", "probabilities"]
    assert scores.count() == jobs.validate_images(spark, sf_mid).count()
    assert scores.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] >= 0.95
    rows = scores.join(jobs.validate_images(spark, sf_mid).select("image_id", "pixels"), "image_id").collect()
    assert np.allclose([sum(r.probabilities) for r in rows], 1)
    assert len({(*r.pixels, *r.probabilities) for r in rows}) == len({tuple(r.pixels) for r in rows}) < len(rows)


def test_newest_network_is_taken(spark):
    def dense(bias):
        return [("flatten", None, None, None, None, None), ("dense", 2, 2, None, [1.0, 2.0, 3.0, 4.0], bias)]

    table = spark.createDataFrame([(7, dense([5.0, 6.0])), (3, dense([0.0, 0.0]))], SCHEMAS["networks"])
    flatten, last = C.newest_network(table)
    assert flatten == {"kind": "flatten"}
    assert last["weight"].tolist() == [[1, 2], [3, 4]] and last["bias"].tolist() == [5, 6]
