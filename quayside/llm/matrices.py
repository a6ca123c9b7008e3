"""Fixed-shape matrix aggregation: accumulate sparse products within a task and sum results across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import sizes_to_offsets, is_run_start

_SLAB_ROWS = 32
# Number of dense matrix rows that stay in the CPU cache between being gathered and multiplied.
_CACHED_ROWS = 512


def add_sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    out: np.ndarray,
) -> None:
    """Add ``A @ dense`` to ``out`` in place, where ``rows``, ``columns`` and ``values`` define ``A`` in COO format.

    Rows with the same number of entries are multiplied in batches, and each row of ``out`` is updated once.
    """
    sizes = np.bincount(rows)
    rows_by_size = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
    # Use the smallest dtype, since NumPy sorts integers of up to 16 bits in linear time.
    rank = np.zeros(len(sizes), np.min_scalar_type(len(rows_by_size)))
    rank[rows_by_size] = np.arange(len(rows_by_size))
    order = np.argsort(rank.take(rows), kind="stable")
    columns = columns.take(order)
    values = values.take(order)
    sizes = sizes[rows_by_size]
    offsets = sizes_to_offsets(sizes).tolist()
    for group_start, group_end in pairwise(
        [*np.flatnonzero(is_run_start(sizes)).tolist(), len(sizes)]
    ):
        size = int(sizes[group_start])
        # For a single entry, matmul does not use BLAS.
        multiply = np.matmul if size > 1 else np.multiply
        for start, end in pairwise(
            [*range(group_start, group_end, max(_CACHED_ROWS // size, 1)), group_end]
        ):
            entries = slice(offsets[start], offsets[end])
            batch_values = values[entries].reshape(-1, 1, size)
            batch_columns = columns[entries].reshape(-1, size)
            sums = out.take(rows_by_size[start:end, None], axis=0)
            for chunk_start in range(0, size, _CACHED_ROWS):
                chunk = slice(chunk_start, chunk_start + _CACHED_ROWS)
                sums += multiply(
                    batch_values[:, :, chunk],
                    dense.take(batch_columns[:, chunk], axis=0),
                )
            out[rows_by_size[start:end]] = sums[:, 0]


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and return the sum of the resulting matrices as float32.

    The matrices are shuffled in row blocks and summed on the executors, so the driver collects only one
    matrix regardless of the number of tasks. The row count in ``shape`` must be a multiple of 32.
    """
    block_size = _SLAB_ROWS * shape[1]

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = partition_fn(batches).reshape(-1, block_size)
        yield _to_record_batch(
            {block_idx: block for block_idx, block in enumerate(blocks) if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_idx, data in zip(
                batch["slab"].to_pylist(), batch["cells"], strict=True
            ):
                sums[block_idx] = sums.get(block_idx, 0) + np.frombuffer(
                    data.as_buffer(), np.float32
                ).astype(np.float64)
        yield _to_record_batch(sums)

    schema = "slab int, cells binary"
    block_sums = (
        df.mapInArrow(compute_blocks, schema)
        .repartition("slab")
        .mapInArrow(sum_blocks, schema)
    )
    total = np.zeros(shape, np.float32)
    for block_idx, data in block_sums.collect():
        total.reshape(-1, block_size)[block_idx] = np.frombuffer(data, np.float32)
    return total


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    buffers = [block.astype(np.float32).tobytes() for block in blocks.values()]
    return pa.record_batch(
        {
            "slab": pa.array(list(blocks), pa.int32()),
            "cells": pa.array(buffers, pa.binary()),
        }
    )
