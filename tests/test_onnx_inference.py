"""ONNX models run on the executors through batch inference.

The test encodes a small ONNX graph by hand (protobuf fields written
directly): a global average pool, ReduceMean over height and width of an
NHWC tensor, so its output is the per-channel mean.
"""

import numpy as np
import pytest

from lensfold.operators.inference import OnnxNetwork, batch_inference


def _varint(v):
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num, wire, payload):
    return _varint((num << 3) | wire) + payload


def _int(num, v):
    return _field(num, 0, _varint(v))


def _bytes(num, b):
    b = b.encode() if isinstance(b, str) else b
    return _field(num, 2, _varint(len(b)) + b)


def _tensor_value(name, dims):
    shape = b"".join(_bytes(1, _bytes(2, d) if isinstance(d, str) else _int(1, d)) for d in dims)
    tensor_type = _int(1, 1) + _bytes(2, shape)  # elem_type 1 = float
    return _bytes(1, name) + _bytes(2, _bytes(1, tensor_type))


def global_pool_model(top: bytes = b"") -> bytes:
    """``y`` is the pooled input; ``top`` holds further fields of the graph."""
    axes = _bytes(1, "axes") + b"".join(_int(8, a) for a in (1, 2)) + _int(20, 7)  # INTS
    keep = _bytes(1, "keepdims") + _int(3, 0) + _int(20, 2)  # INT
    node = _bytes(1, "x") + _bytes(2, "y") + _bytes(4, "ReduceMean") + _bytes(5, axes) + _bytes(5, keep)
    graph = (
        _bytes(1, node)
        + _bytes(2, "pool")
        + _bytes(11, _tensor_value("x", ["n", 4, 4, 3]))
        + (top or _bytes(12, _tensor_value("y", ["n", 3])))
    )
    opset = _bytes(1, "") + _int(2, 13)
    return _int(1, 8) + _bytes(7, graph) + _bytes(8, opset)


def test_onnx_model_in_batch_inference(spark):
    pytest.importorskip("onnxruntime")
    net = OnnxNetwork(global_pool_model(), input_height=4, input_width=4)
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in rng.integers(0, 8, 48)]) for i in range(50)] + [(50, None)]
    df = spark.createDataFrame(rows, "id int, tensor array<float>").repartition(3)
    got = {r["id"]: r["outputs"] for r in batch_inference(df, "tensor", net, (4, 4, 3), batch_size=7).collect()}
    assert got[50] is None
    for i, t in rows[:50]:
        want = np.asarray(t, dtype=np.float32).reshape(4, 4, 3).mean(axis=(0, 1))
        np.testing.assert_allclose(got[i], want, rtol=1e-6)


def test_onnx_inner_layer():
    pytest.importorskip("onnxruntime")
    # The pooling model with one more node on top: z = -y.
    top = _bytes(1, _bytes(1, "y") + _bytes(2, "z") + _bytes(4, "Neg")) + _bytes(12, _tensor_value("z", ["n", 3]))
    model = global_pool_model(top)
    x = np.random.default_rng(1).random((2, 4, 4, 3), dtype=np.float32)
    mean = x.mean(axis=(1, 2))
    np.testing.assert_allclose(OnnxNetwork(model).predict(x), -mean, rtol=1e-5)
    np.testing.assert_allclose(OnnxNetwork(model, layer="y").predict(x), mean, rtol=1e-5)
