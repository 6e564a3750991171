"""Distributed batch inference and transfer-learning embeddings.

A model is any picklable object with ``predict(batch) -> array`` plus its
input geometry (``input_height``, ``input_width``, ``layout``, ``scale``,
``offset``).  It is broadcast once; each task loads it from the broadcast at
the start of an iterator pandas UDF and reuses it for every Arrow batch,
predicting ``batch_size`` rows at a time so Python memory stays bounded
whatever Arrow hands over.

Two model kinds ship with the library:

* :class:`PooledLinearNetwork` - stretch, scale, average per channel over a
  grid of cells, then a ReLU linear layer; built from a row of a model
  table (``models``).
* :class:`OnnxNetwork` - serialized ONNX bytes run by ONNX Runtime, for
  pretrained backbones exported from other frameworks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from lensfold.functions.images import DecodeError, decode_image, normalize, portions, resize_rgb


class PooledLinearNetwork:
    """Grid-pooled linear network with a ReLU output.

    The image (RGB, ``input_height x input_width``, values scaled as
    ``v / scale + offset``) is averaged per channel over ``grid x grid`` equal
    cells, numbered row by row from the top left.  The pooled vector is
    ordered ``cell * 3 + channel`` for ``NHWC`` and ``channel * grid^2 +
    cell`` for ``NCHW``; output ``o`` is ``max(0, bias[o] + weights[o] . x)``.
    """

    def __init__(self, name, input_height, input_width, layout, scale, offset, grid, weights, bias):
        self.name = name
        self.input_height = int(input_height)
        self.input_width = int(input_width)
        self.layout = layout
        self.scale = float(scale)
        self.offset = float(offset)
        self.grid = int(grid)
        b = np.asarray(bias, dtype=np.float64)
        self.bias = b
        self.weights = np.asarray(weights, dtype=np.float64).reshape(len(b), -1)
        if self.weights.shape[1] != self.grid * self.grid * 3:
            raise ValueError("weights do not match grid * grid * 3 pooled inputs")

    @property
    def output_width(self) -> int:
        return int(self.bias.shape[0])

    @classmethod
    def from_row(cls, row) -> "PooledLinearNetwork":
        return cls(
            row["name"], row["input_height"], row["input_width"], row["layout"], row["scale"],
            row["offset"], row["grid"], row["weights"], row["bias"],
        )

    def pool(self, batch: np.ndarray) -> np.ndarray:
        """Per-cell channel means of a batch in the model's layout."""
        g = self.grid
        x = np.asarray(batch, dtype=np.float64)
        if self.layout == "NCHW":
            n, c, h, w = x.shape
            rows = x.reshape(n, c, g, h // g, w).sum(axis=3)
            cells = rows.reshape(n, c, g, g, w // g).sum(axis=4) / ((h // g) * (w // g))
            return cells.reshape(n, c * g * g)
        n, h, w, c = x.shape
        rows = x.reshape(n, g, h // g, w, c).sum(axis=2)
        cells = rows.reshape(n, g, g, w // g, c).sum(axis=3) / ((h // g) * (w // g))
        return cells.reshape(n, g * g * c)

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Outputs for a batch of scaled tensors.  Each row is summed in a
        fixed order, so a row's result never depends on its batch."""
        return self._linear(self.pool(batch))

    def predict_pixels(self, batch: np.ndarray) -> np.ndarray:
        """Outputs for a batch of unscaled ``NHWC`` uint8 images.

        A cell mean of ``v / scale + offset`` is ``mean(v) / scale +
        offset``, so the cells are summed as integers (exactly) and scaled
        once, instead of scaling every pixel first.
        """
        n, h, w, c = batch.shape
        g = self.grid
        rows = batch.reshape(n, g, h // g, w, c).sum(axis=2, dtype=np.int64)
        cells = rows.reshape(n, g, g, w // g, c).sum(axis=3)
        means = cells / float((h // g) * (w // g)) / self.scale + self.offset
        if self.layout == "NCHW":
            return self._linear(means.transpose(0, 3, 1, 2).reshape(n, c * g * g))
        return self._linear(means.reshape(n, g * g * c))

    def _linear(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(_product(x, self.weights) + self.bias, 0.0).astype(np.float32)


def _product(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights.T`` with each row summed in an order that does not depend
    on the size of the batch, unlike a BLAS product."""
    return np.einsum("ij,kj->ik", x, weights, optimize=False)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


ACTIVATIONS = {"relu": lambda x: np.maximum(x, 0.0), "softmax": _softmax}


class LayeredNetwork(PooledLinearNetwork):
    """A pooled network with several dense layers, cut after one of them.

    ``geometry`` is the row of a model table that says how images are pooled;
    ``layers`` are rows of ``name, activation, weights, bias`` in the order in
    which they apply.  ``layer`` names the layer to return.  By default that is
    the next-to-last one: the features below the classifier.
    """

    def __init__(self, geometry, layers, layer: str | None = None):
        names = [row["name"] for row in layers]
        if layer is None:
            layer = names[max(0, len(names) - 2)]
        if layer not in names:
            raise ValueError(f"no layer {layer!r} in the network; it has {names}")
        kept = layers[: names.index(layer) + 1]
        super().__init__(
            geometry["name"], geometry["input_height"], geometry["input_width"], geometry["layout"], geometry["scale"],
            geometry["offset"], geometry["grid"], kept[0]["weights"], kept[0]["bias"],
        )
        self.layers = []
        for row in kept:
            bias = np.asarray(row["bias"], dtype=np.float64)
            weights = np.asarray(row["weights"], dtype=np.float64).reshape(len(bias), -1)
            self.layers.append((weights, bias, row["activation"]))

    @property
    def output_width(self) -> int:
        return len(self.layers[-1][1])

    def _linear(self, x: np.ndarray) -> np.ndarray:
        for weights, bias, activation in self.layers:
            x = ACTIVATIONS[activation](_product(x, weights) + bias)
        return x.astype(np.float32)


def _message(number: int, body: bytes) -> bytes:
    """A protobuf field that holds a message or text of under 128 bytes."""
    if len(body) > 127:
        raise ValueError("the name of an ONNX layer may have at most 120 bytes")
    return bytes([number << 3 | 2, len(body)]) + body


def with_layer_output(model: bytes, layer: str) -> bytes:
    """ONNX model bytes whose graph also returns the inner tensor ``layer``.

    Protobuf merges a repeated message into the first one, so appending a
    graph (field 7) with one more output (field 12) named ``layer`` (field 1)
    adds it to the model's own graph.
    """
    return model + _message(7, _message(12, _message(1, layer.encode())))


class OnnxNetwork:
    """ONNX model bytes run with ONNX Runtime on the executors.

    ``output`` names the graph output to return, ``layer`` any inner tensor,
    for example the features below the classifier.  The session is created
    lazily, once per Python worker, with one intra-op thread per task.
    """

    def __init__(
        self, model_bytes: bytes, input_height=224, input_width=224, layout="NHWC", scale=127.5, offset=-1.0, output=None, layer=None
    ):
        self.model_bytes = bytes(model_bytes) if layer is None else with_layer_output(bytes(model_bytes), layer)
        output = layer or output
        self.input_height, self.input_width = int(input_height), int(input_width)
        self.layout, self.scale, self.offset, self.output = layout, float(scale), float(offset), output
        self._session = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_session"] = None
        return state

    def predict(self, batch: np.ndarray) -> np.ndarray:
        if self._session is None:
            import onnxruntime as ort

            opts = ort.SessionOptions()
            opts.intra_op_num_threads = 1
            self._session = ort.InferenceSession(self.model_bytes, opts, providers=["CPUExecutionProvider"])
        name = self._session.get_inputs()[0].name
        outs = [self.output] if self.output else None
        return np.asarray(self._session.run(outs, {name: batch.astype(np.float32)})[0], dtype=np.float32)


def load_network(spark: SparkSession, models_path: str, model_id: int) -> PooledLinearNetwork:
    """Build the network of one row of a model table (a few kilobytes)."""
    rows = spark.read.parquet(models_path).where(F.col("model_id") == F.lit(model_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model {model_id} not found once in {models_path}")
    return PooledLinearNetwork.from_row(rows[0].asDict())


def load_layers(spark: SparkSession, models_path: str, model_id: int, layers_path: str, layer: str | None = None) -> LayeredNetwork:
    """The network of a layer table up to ``layer``, pooling images as model
    ``model_id`` does (one row per layer comes to the driver)."""
    geometry = spark.read.parquet(models_path).where(F.col("model_id") == F.lit(model_id)).head()
    if geometry is None:
        raise ValueError(f"model {model_id} not found in {models_path}")
    return LayeredNetwork(geometry, spark.read.parquet(layers_path).orderBy("layer_id").collect(), layer)


def _chunks(n: int, size: int):
    for start in range(0, n, size):
        yield start, min(n, start + size)


def batch_inference(
    df: DataFrame,
    column: str,
    model,
    input_shape,
    output: str = "outputs",
    batch_size: int = 32,
) -> DataFrame:
    """Add ``output``: the model applied to each row's flat tensor, flattened.

    ``column`` holds flat float arrays reshaped to ``input_shape`` (in the
    model's own layout).  Rows are predicted ``batch_size`` at a time; the
    result does not depend on batching or partitioning.
    """
    bc = df.sparkSession.sparkContext.broadcast(model)
    shape = tuple(int(s) for s in input_shape)

    @F.pandas_udf(ArrayType(FloatType()))
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = bc.value
        for series in batches:
            out = [None] * len(series)
            present = [i for i, v in enumerate(series) if v is not None]
            for lo, hi in _chunks(len(present), batch_size):
                idx = present[lo:hi]
                x = np.stack([np.asarray(series.iloc[i], dtype=np.float32).reshape(shape) for i in idx])
                y = net.predict(x).reshape(len(idx), -1)
                for j, i in enumerate(idx):
                    out[i] = y[j].astype(np.float32)
            yield pd.Series(out, dtype=object)

    return df.withColumn(output, infer(F.col(column)))


EMBEDDING_TYPE = StructType([StructField("features", ArrayType(FloatType())), StructField("error", StringType())])


def _pixels(data, height, width) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(int(height), int(width), 3)


def embed_images(df: DataFrame, model, content: str = "content", output: str = "embedding", **options) -> DataFrame:
    """Add ``output``: a struct of ``features`` and ``error`` per encoded image.

    Decoding, the bicubic stretch to the model's input size, scaling and
    prediction run in one iterator pandas UDF, so full-size tensors never
    cross to the JVM.  An image that does not decode gets null features and
    the problem in ``error``.  ``options`` are those of :func:`_embedder`.
    """
    return df.withColumn(output, _embedder(df.sparkSession, model, decode_image, **options)(F.col(content)))


def _unless_known(content, known) -> np.ndarray | None:
    px = decode_image(content)
    return None if known else px


def embed_new_images(df: DataFrame, model, known: Column, output: str = "embedding", **options) -> DataFrame:
    """:func:`embed_images` that only checks the images for which ``known`` is
    true: they get neither features nor, if they decode, an error."""
    return df.withColumn(output, _embedder(df.sparkSession, model, _unless_known, **options)("content", known))


def embed_pixels(df: DataFrame, model, output: str = "embedding", **options) -> DataFrame:
    """:func:`embed_images` for decoded images: columns ``data`` (RGB bytes),
    ``height`` and ``width``."""
    return df.withColumn(output, _embedder(df.sparkSession, model, _pixels, **options)("data", "height", "width"))


def _embedder(spark: SparkSession, model, load, size=None, scale=None, offset=None, layout=None, batch_size: int = 32):
    """UDF from the columns that ``load`` turns into pixels to an embedding.

    ``size``, ``scale``, ``offset`` and ``layout`` replace the model's own.
    """
    height, width = size or (model.input_height, model.input_width)
    scale = model.scale if scale is None else scale
    offset = model.offset if offset is None else offset
    layout = layout or model.layout
    bc = spark.sparkContext.broadcast(model)

    def embed(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        net = bc.value
        # Models that take raw pixels skip the per-pixel scaling step.
        raw = hasattr(net, "predict_pixels") and layout == "NHWC" and (scale, offset) == (net.scale, net.offset)
        for columns in portions(batches, 8 * batch_size):
            feats = [None] * len(columns[0])
            errors = [None] * len(columns[0])
            tensors, where = [], []

            def flush():
                if not tensors:
                    return
                stacked = np.stack(tensors)
                y = (net.predict_pixels(stacked) if raw else net.predict(stacked)).reshape(len(tensors), -1)
                for j, i in enumerate(where):
                    feats[i] = y[j].astype(np.float32)
                tensors.clear()
                where.clear()

            for i, values in enumerate(zip(*columns)):
                try:
                    px = load(*values)
                except DecodeError as exc:
                    errors[i] = str(exc)
                    continue
                if px is None:
                    continue
                resized = resize_rgb(px, height, width)
                if raw:
                    tensors.append(resized)
                else:
                    t = normalize(resized, scale, offset)
                    tensors.append(t.transpose(2, 0, 1) if layout == "NCHW" else t)
                where.append(i)
                if len(tensors) >= batch_size:
                    flush()
            flush()
            yield pd.DataFrame({"features": feats, "error": errors})

    # Marked so, it runs once: Spark would repeat the inference for a filter on ``error``.
    return F.pandas_udf(embed, EMBEDDING_TYPE).asNondeterministic()


def spread_for_inference(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give inference enough tasks.

    With ``partitions`` the rows are spread round-robin over that many
    partitions.  Otherwise rows are only shuffled when the input has fewer
    partitions than the cluster has cores (a few large files, for example);
    a scan that is already parallel is left alone, since shuffling encoded
    images costs more than it gains.  Call it on the scan, before any join:
    counting the partitions of a shuffled table would run the shuffle.
    """
    if partitions:
        return df.repartition(partitions)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * 2)
    return df


def embedding_features(col: str = "embedding") -> Column:
    return F.col(f"{col}.features")
