"""Scoring images with a supplied convolutional network, in Arrow batches.

A network is a list of layers (plain dicts of NumPy arrays), applied in order
to batches of 1 x 28 x 28 images:

* ``{"kind": "conv", "weight": (out, in, kh, kw), "bias": (out,)}`` - stride 1,
  size-preserving zero padding
* ``{"kind": "relu"}``, ``{"kind": "maxpool", "size": 2}``, ``{"kind": "flatten"}``
* ``{"kind": "batchnorm", "mean", "var", "gamma", "beta", "eps"}`` - per channel
* ``{"kind": "dense", "weight": (out, in), "bias": (out,)}``
* ``{"kind": "softmax"}`` - outputs as probabilities
* dropout layers may be listed and do nothing when scoring

Scoring runs through ``predict_batch_udf``: each task receives NumPy batches
of images over Arrow and the layer weights once per Python worker, so no
image passes through the driver. Equal images get equal results wherever they
stand in a batch.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIDE = 28
# Images that the dense layers take at once.
BATCH = 32


def conv2d(x: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Stride-1 convolution with size-preserving zero padding. ``x``: (N, C, H, W)."""
    n, c, h, w = x.shape
    out, _, kh, kw = weight.shape
    # Rows keep their padding, so the pixels under one weight are a single run of the flat image.
    wide = w + kw - 1
    padded = np.zeros((n, c, h + kh, wide))
    padded[:, :, kh // 2:kh // 2 + h, kw // 2:kw // 2 + w] = x
    flat = padded.reshape(n, c, -1)
    columns = np.empty((n, c, kh * kw, h * wide))
    for place in range(kh * kw):
        start = place // kw * wide + place % kw
        columns[:, :, place] = flat[:, :, start:start + h * wide]
    total = weight.reshape(out, -1) @ columns.reshape(n, -1, h * wide) + bias[:, None]
    return total.reshape(n, out, h, wide)[:, :, :, :w]


def paired_weights(weight: np.ndarray) -> np.ndarray:
    """The weights that ``conv_pairs`` needs of windows three pixels wide: (4, out, in, kh)."""
    left, middle, right = np.moveaxis(weight.astype(np.float64), 3, 0)
    return np.stack([left, (left + middle + right) / 2, (left - middle + right) / 2, right])


def conv_pairs(x: np.ndarray, paired: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """``conv2d`` for windows three pixels wide, with a third fewer multiplications.

    Two neighbouring outputs of a row take six products for each row of their
    windows. Four are enough (Winograd's minimal filtering): they multiply sums
    and differences of the pixels by those of the weights, and both outputs are
    sums of them.
    """
    n, c, h, w = x.shape
    _, out, _, kh = paired.shape
    pairs = (w + 1) // 2
    padded = np.zeros((n, c, h + kh - 1, 2 * pairs + 2))
    padded[:, :, kh // 2:kh // 2 + h, 1:w + 1] = x
    # The four pixels under each pair of windows.
    p0, p1, p2, p3 = (padded[..., i:i + 2 * pairs:2] for i in range(4))
    columns = np.empty((4, n, c, kh, h * pairs))
    for part, mixed in zip(columns, (p0 - p2, p1 + p2, p2 - p1, p1 - p3)):
        flat = mixed.reshape(n, c, -1)
        for row in range(kh):
            part[:, :, row] = flat[:, :, row * pairs:(row + h) * pairs]
    m0, m1, m2, m3 = paired.reshape(4, 1, out, -1) @ columns.reshape(4, n, c * kh, -1)
    m1 += bias[:, None]
    total = np.empty((n, out, h * pairs, 2))
    total[..., 0] = m0 + m1 + m2
    total[..., 1] = m1 - m2 - m3
    return total.reshape(n, out, h, 2 * pairs)[..., :w]


def max_pool(x: np.ndarray, size: int) -> np.ndarray:
    h, w = (side // size * size for side in x.shape[2:])
    return reduce(np.maximum, (x[:, :, i:h:size, j:w:size] for i in range(size) for j in range(size)))


def dense(x: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """``x``: (N, inputs). Rows are filled up to whole batches: products of another width may round differently."""
    filled = np.zeros((-(-len(x) // BATCH) * BATCH, x.shape[1]))
    filled[:len(x)] = x
    return (weight @ filled.T).T[:len(x)] + bias


def _scaling(layer: dict) -> tuple[np.ndarray, np.ndarray]:
    """What a batchnorm layer multiplies each channel by, and what it adds then."""
    scale = layer["gamma"] / np.sqrt(layer["var"] + layer.get("eps", 1e-5))
    return scale, layer["beta"] - layer["mean"] * scale


def _apply(x: np.ndarray, layer: dict) -> np.ndarray:
    kind = layer["kind"]
    if kind == "conv":
        if "paired" in layer:
            return conv_pairs(x, layer["paired"], layer["bias"])
        return conv2d(x, layer["weight"], layer["bias"])
    if kind == "relu":
        return np.maximum(x, 0.0)
    if kind == "maxpool":
        return max_pool(x, layer.get("size", 2))
    if kind == "batchnorm":
        shape = (1, -1, 1, 1) if x.ndim == 4 else (1, -1)
        scale, shift = _scaling(layer)
        return x * scale.reshape(shape) + shift.reshape(shape)
    if kind == "flatten":
        return x.reshape(x.shape[0], -1)
    if kind == "dense":
        return dense(x, layer["weight"], layer["bias"])
    if kind == "softmax":
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)
    if kind == "dropout":
        return x
    raise ValueError(f"unknown layer kind {kind!r}")


def prepared_layers(layers: list[dict]) -> list[dict]:
    """``layers`` with what doesn't depend on the images worked out: the same outputs for less work an image.

    A batchnorm right after a convolution becomes part of its weights and bias,
    and windows three pixels wide get the weights that ``conv_pairs`` takes.
    """
    joined: list[dict] = []
    for layer in layers:
        if layer["kind"] == "batchnorm" and joined and joined[-1]["kind"] == "conv":
            conv, (scale, shift) = joined.pop(), _scaling(layer)
            layer = conv | {"weight": conv["weight"] * scale[:, None, None, None], "bias": conv["bias"] * scale + shift}
        joined.append(layer)
    return [layer | {"paired": paired_weights(layer["weight"])}
            if layer["kind"] == "conv" and layer["weight"].shape[3] == 3 else layer for layer in joined]


def forward(layers: list[dict], images: np.ndarray) -> np.ndarray:
    """Apply ``layers`` to a (N, 784) batch of unit-interval pixels.

    Up to the flatten layer, each image passes all layers before the next one
    starts, so what they hand on stays in the processor's cache. The layers
    after it take the whole batch and read their weights once.
    """
    x = images.reshape(-1, 1, SIDE, SIDE).astype(np.float64)
    cut = next((i for i, layer in enumerate(layers) if layer["kind"] == "flatten"), 0)
    if cut and len(x):
        x = np.concatenate([reduce(_apply, layers[:cut], image[None]) for image in x])
        layers = layers[cut:]
    return reduce(_apply, layers, x)


def network_udf(layers: list[dict], batch_size: int = BATCH):
    """A batch UDF from an ``array<double>`` pixel column to the network output."""

    def make_predict_fn():
        local = [{k: (np.asarray(v) if isinstance(v, (list, np.ndarray)) else v)
                  for k, v in layer.items()} for layer in layers]
        ready = prepared_layers(local)

        def predict(batch: np.ndarray) -> np.ndarray:
            return forward(ready, batch).reshape(batch.shape[0], -1)
        return predict

    return predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                             batch_size=batch_size, input_tensor_shapes=[[SIDE * SIDE]])


def score_images(prepared: DataFrame, layers: list[dict], output_col: str = "output"
                 ) -> DataFrame:
    """``prepared`` (with ``features`` pixels / 255) plus the network output and argmax."""
    scorer = network_udf(layers)
    scored = prepared.withColumn(output_col, scorer(F.col("features")))
    out = F.col(output_col)
    return scored.withColumn(
        "prediction", (F.array_position(out, F.array_max(out)) - 1).cast("int"))


def newest_network(networks: DataFrame) -> list[dict]:
    """The layers of the network with the largest ``network_id``, ready for ``forward``.

    ``networks`` stores each layer's weights as one flat list. A stored
    ``batch_norm`` is value times weight plus bias.
    """
    newest = networks.agg(F.max("network_id")).first()[0]
    if newest is None:
        raise ValueError("the table of networks is empty")
    row = networks.where(F.col("network_id") == newest).select("layers").limit(1).toArrow()
    stored = row.column("layers").combine_chunks().flatten()
    weights, biases = (stored.field(stored.type.get_field_index(name)) for name in ("weights", "bias"))
    sizes = zip(*(stored.field(stored.type.get_field_index(name)).to_pylist()
                  for name in ("kind", "n_in", "n_out", "window")))
    layers = []
    for i, (kind, n_in, n_out, window) in enumerate(sizes):
        if kind in ("conv", "dense", "batch_norm"):
            weight, bias = (np.array(x[i].values, np.float64) for x in (weights, biases))
        if kind == "conv":
            layers.append({"kind": "conv", "weight": weight.reshape(n_out, n_in, window, window), "bias": bias})
        elif kind == "dense":
            layers.append({"kind": "dense", "weight": weight.reshape(n_out, n_in), "bias": bias})
        elif kind == "batch_norm":
            layers.append({"kind": "batchnorm", "mean": np.zeros(n_out), "var": np.ones(n_out),
                           "gamma": weight, "beta": bias, "eps": 0.0})
        elif kind == "max_pool":
            layers.append({"kind": "maxpool", "size": window})
        else:
            layers.append({"kind": kind})
    return layers
