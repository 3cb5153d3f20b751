"""Per-partition sums of the logistic loss and its derivatives, computed over compressed blocks of rows."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = (
    "n_rows BIGINT, n_positive BIGINT, positive BINARY, numbers BINARY, slots BINARY"
)
SUMS_SCHEMA = "position BIGINT, value DOUBLE"


class CoefficientLayout(NamedTuple):
    """Layout of a model's ``size`` coefficients: intercept, numeric features, then one-hot encoded text features."""

    n_numeric: int
    n_text: int
    size: int


def _compress_array(values: np.ndarray) -> list[bytes]:
    return [pa.compress(values.tobytes(), "lz4", asbytes=True)]


def _decompress_array(
    compressed: pa.BinaryScalar, dtype: type, *shape: int
) -> np.ndarray:
    n_bytes = int(np.prod(shape)) * np.dtype(dtype).itemsize
    return np.frombuffer(
        pa.decompress(compressed.as_buffer(), n_bytes, "lz4"), dtype
    ).reshape(shape)


def as_blocks(
    batches: Iterator[pa.RecordBatch], layout: CoefficientLayout
) -> Iterator[pa.RecordBatch]:
    """Compress each batch of assembled rows into a block, padding missing one-hot indices with ``layout.size``."""
    for batch in batches:
        n_rows = len(batch)
        labels = batch["positive"].to_numpy(zero_copy_only=False)
        one_hot = batch["hot_positions"]
        numeric_values = (
            batch["numeric_values"]
            .flatten()
            .to_numpy()
            .reshape(n_rows, layout.n_numeric)
        )
        indices = np.full((n_rows, layout.n_text), layout.size, np.int32)
        indices[
            np.arange(layout.n_text) < one_hot.value_lengths().to_numpy()[:, None]
        ] = (one_hot.flatten().to_numpy() + 1)
        columns = {
            "positive": _compress_array(labels),
            "numbers": _compress_array(numeric_values.T),
            "slots": _compress_array(indices.T),
        }
        yield pa.record_batch(
            {"n_rows": [n_rows], "n_positive": [int(labels.sum())], **columns}
        )


def loss_sums(
    batches: Iterator[pa.RecordBatch],
    layout: CoefficientLayout,
    coefficients: np.ndarray,
    class_weights: tuple[float, float],
    common: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum the loss and its derivatives over the blocks, yielding a sparse vector that ``split_sums`` unpacks.

    ``common`` lists the coefficient indices for which off-diagonal Hessian entries are computed. It must start with
    the intercept and the numeric features.
    """
    n_dense = layout.n_numeric + 1
    hessian_dim = len(common) + 1
    coefficients = np.append(coefficients, 0)
    hessian_lookup = np.full(layout.size + 1, len(common))
    hessian_lookup[common] = range(len(common))
    loss, (gradient, diagonal), off_diagonal = (
        0.0,
        np.zeros((2, layout.size + 1)),
        np.zeros((hessian_dim, hessian_dim)),
    )
    for block in (block for batch in batches for block in batch.to_struct_array()):
        n_rows = block["n_rows"].as_py()
        labels = _decompress_array(block["positive"], np.uint8, n_rows)
        dense = np.vstack(
            [
                np.ones(n_rows),
                _decompress_array(
                    block["numbers"], np.float64, layout.n_numeric, n_rows
                ),
            ]
        )
        indices = _decompress_array(
            block["slots"], np.int32, layout.n_text, n_rows
        ).astype(np.intp)

        sign = 1 - 2.0 * labels
        weight = np.take(class_weights, labels)
        neg_margin = sign * (
            coefficients[:n_dense] @ dense + coefficients.take(indices).sum(axis=0)
        )
        odds = np.exp(-np.abs(neg_margin))
        loss += weight @ (np.maximum(neg_margin, 0) + np.log1p(odds))
        logit_grad = sign * weight * np.where(neg_margin > 0, 1, odds) / (1 + odds)
        curvature = weight * odds / (1 + odds) ** 2

        weighted_dense = dense * curvature
        hessian_indices = hessian_lookup.take(indices)
        dense_hessian = weighted_dense @ dense.T
        gradient[:n_dense] += dense @ logit_grad
        diagonal[:n_dense] += dense_hessian.diagonal()
        off_diagonal[:n_dense, :n_dense] += np.triu(dense_hessian, 1)
        for i in range(layout.n_text):
            np.add.at(gradient, indices[i], logit_grad)
            np.add.at(diagonal, indices[i], curvature)
            for j in range(n_dense):
                np.add.at(off_diagonal[j], hessian_indices[i], weighted_dense[j])
            for flat_indices in hessian_indices[i] * hessian_dim + hessian_indices[:i]:
                np.add.at(off_diagonal.ravel(), flat_indices, curvature)
    sums = np.concatenate(
        [[loss], gradient[:-1], diagonal[:-1], off_diagonal[:-1, :-1].ravel()]
    )
    yield pa.record_batch({"position": np.flatnonzero(sums), "value": sums[sums != 0]})


def split_sums(
    sums: pa.Table, layout: CoefficientLayout, n_common: int
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the loss, the gradient, the Hessian diagonal, and the off-diagonal Hessian of the common coefficients."""
    vector = np.zeros(1 + 2 * layout.size + n_common**2)
    vector[sums["position"].to_numpy()] = sums["value"].to_numpy()
    gradient, diagonal, off_diagonal = np.split(
        vector[1:], [layout.size, 2 * layout.size]
    )
    off_diagonal = off_diagonal.reshape(n_common, n_common)
    return vector[0], gradient, diagonal, off_diagonal + off_diagonal.T
