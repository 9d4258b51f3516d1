"""Compute the top eigenvectors of the scatter matrix ``A.T @ A`` of a sparse ``A``, without materializing it.

Uses block power iteration that retains earlier blocks (a restarted block Krylov method). Each iteration is one
Spark pass over the rows, and only a fixed number of values per column is broadcast or collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.errors import LoadbayError

OVERSAMPLING_VECTORS = 13
MAX_BASIS_BLOCKS = 6
TOLERANCE = 1e-11
MAX_ITERATIONS = 500


def _multiply_by_scatter_matrix(matrix: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``matrix.T @ matrix @ block``."""
    broadcast_block = matrix.sparkSession.sparkContext.broadcast(block)
    names = [f"direction_{i}" for i in range(block.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        directions = broadcast_block.value.T
        sums = np.zeros(directions.shape)
        for batch in batches:
            entries = batch.column(0)
            row_indices = np.repeat(
                np.arange(len(entries)), entries.value_lengths().to_numpy()
            )
            col_indices, values = (
                field.to_numpy() for field in entries.flatten().flatten()
            )
            for acc, direction in zip(sums, directions, strict=True):
                projections = np.bincount(row_indices, values * direction[col_indices])
                acc += np.bincount(
                    col_indices, values * projections[row_indices], minlength=len(acc)
                )
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *sums[:, nonzero_indices]], names=["place", *names]
        )

    partials = matrix.mapInArrow(
        multiply_partition,
        ", ".join(["place long", *(f"{name} double" for name in names)]),
    )
    indices, *columns = (
        column.to_numpy()
        for column in partials.groupBy("place").sum(*names).toArrow().columns
    )
    broadcast_block.destroy()
    product = np.zeros(block.shape)
    product[indices] = np.column_stack(columns)
    return product


def compute_top_eigenpairs(
    matrix: DataFrame, width: int, k: int
) -> list[tuple[float, np.ndarray]]:
    """Return the ``k`` largest eigenvalues of the scatter matrix, each with its unit eigenvector.

    Each row of ``matrix`` is an array of structs: a column index ``place`` (less than ``width``) and its ``value``.
    """
    if not width:
        return []
    block_size = min(k + OVERSAMPLING_VECTORS, width)
    basis = products = np.empty((width, 0))
    residuals = np.random.default_rng(0).standard_normal((width, block_size))
    for _ in range(MAX_ITERATIONS):
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, _multiply_by_scatter_matrix(matrix, block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigenvalues)[: MAX_BASIS_BLOCKS * block_size]
        is_full_basis = len(eigenvalues) == width
        eigenvalues = eigenvalues[top_idx]
        basis = basis @ rotation[:, top_idx]
        products = products @ rotation[:, top_idx]
        residuals = (products - basis * eigenvalues)[:, :block_size]
        if (
            is_full_basis
            or np.linalg.norm(residuals[:, :k]) <= TOLERANCE * eigenvalues[0]
        ):
            return list(zip(eigenvalues[:k].tolist(), basis.T[:k], strict=True))
    raise LoadbayError(
        f"the leading components did not settle in {MAX_ITERATIONS} passes"
    )
