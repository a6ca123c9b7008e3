"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A *window* is a suffix truncated to the minimum repeat length. Each window is bucketed by one of its
q-grams, chosen by content, so identical windows share a bucket. Adjacent windows usually select the
same q-gram and are shuffled together as one *piece*, giving about one row per 70 bytes.

Identical pieces are deduplicated and counted before the shuffle. A bucket with one piece needs no sorting.
Other buckets are joined to their bytes and sorted by bucket pointer refinement until identical windows
are adjacent. Oversized buckets are first split using longer q-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import let
from quayside.llm.arrays import (
    enumerate_lists,
    hash_spans,
    sizes_to_offsets,
    is_run_start,
)
from quayside.llm.blocks import TextBlock, iter_text_blocks, encode_utf8
from quayside.llm.columns import row_key
from quayside.llm.suffixes import RANKED_BYTES, select_anchors, rank_windows
from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.workspace import Stage, materialize, scoped_stages, stage

MAX_BUCKET_BYTES = 2**17
_POSITIONS_PER_CHUNK = 2**16

_TEXT_KEY = ["row_id", "version"]
# A run is a sequence of consecutive windows in one text: ``start`` is its byte offset and ``windows`` the count.
_RUN_COLUMNS = [*_TEXT_KEY, "start", "windows"]
_RUN_SCHEMA = "row_id long, version int, start int, windows int"


@scoped_stages
def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes.

    A byte is removed if it is part of a UTF-8 substring of ``min_bytes`` bytes that also occurs at another
    position in any text, including its own. All occurrences are removed. ``removed`` lists the maximal
    (``start``, ``end``) ranges in order. Ranges may split a character, so ``kept`` is binary; use
    ``make_valid_utf8`` to convert it to text.

    Null text is treated as empty. Every row is processed, so duplicate rows count as repeated text, and
    ``doc_id`` may be null or non-unique. Other columns are ignored.
    """
    if not RANKED_BYTES <= min_bytes <= MAX_BUCKET_BYTES // 4:
        raise ValueError(
            f"min_bytes is from {RANKED_BYTES} to {MAX_BUCKET_BYTES // 4}, not {min_bytes}"
        )
    texts = docs.select("doc_id", "text").withColumns(row_key())
    unique_runs = materialize(
        _find_unique_windows(texts.drop("doc_id"), min_bytes)
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("unique"))
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                yield _remove_repeated_windows(
                    batch.slice(block.first_row, len(block.texts)), block, min_bytes
                )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    joined = texts.join(unique_runs, _TEXT_KEY, "left").select(
        F.col("doc_id").cast("long"), "text", "unique"
    )
    return joined.mapInArrow(remove_spans, schema)


def _find_unique_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the runs of windows that occur exactly once in the corpus."""
    gram_size = max(RANKED_BYTES, window_size // 3)
    max_pieces = MAX_BUCKET_BYTES // (2 * window_size)
    levels = [
        _count_distinct_pieces(_pieces(texts, window_size, gram_size), max_pieces)
    ]
    candidates = materialize(
        _with_piece_bytes(
            levels[0].rows.where("rivals IS NOT NULL"), texts, window_size
        )
    )
    candidate_dfs = [candidates]
    # At stride 1 the q-gram is the whole window, so no oversized buckets remain.
    for stride in (math.isqrt(window_size), 1):
        if levels[-1].matches["crowded"]:
            levels.append(
                _count_distinct_pieces(
                    _split_pieces(
                        candidates.where(f"rivals > {max_pieces}"), window_size, stride
                    ),
                    max_pieces,
                )
            )
            candidates = levels[-1].rows.where("rivals IS NOT NULL")
            candidate_dfs.append(candidates)

    singleton_dfs = [
        level.rows.where("rivals IS NULL AND copies = 1").select(*_RUN_COLUMNS)
        for level in levels
    ]
    return union_by_name(
        [
            *singleton_dfs,
            _sort_buckets(
                union_by_name(candidate_dfs).where(f"rivals <= {max_pieces}"),
                window_size,
            ),
        ]
    )


def _pieces(texts: DataFrame, window_size: int, gram_size: int) -> DataFrame:
    """Group windows into runs that share a q-gram, with the q-gram's hash (``bucket``), its offset and the run's hash."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                for row, start, window_counts, anchor in _iter_runs(
                    block, window_size, gram_size
                ):
                    columns = {
                        name: batch[name].take(row + block.first_row)
                        for name in _TEXT_KEY
                    } | {
                        "start": (start - block.starts[row]).astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "gram_offset": (anchor - start).astype(np.int32),
                        "bucket": hash_spans(
                            block.data, anchor, np.full(len(anchor), gram_size)
                        ).view(np.int64),
                        "content": hash_spans(
                            block.data, start, window_counts + window_size - 1
                        ).view(np.int64),
                    }
                    yield pa.record_batch(columns)

    schema = f"{_RUN_SCHEMA}, gram_offset int, bucket long, content long"
    return texts.mapInArrow(extract_pieces, schema).withColumn("copies", F.lit(1))


def _iter_runs(
    block: TextBlock, window_size: int, gram_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield each run's text index, start position, window count and anchor, one bounded chunk of the block at a time."""
    window_ends = block.starts + np.maximum(block.lengths - window_size + 1, 0)
    boundaries = np.concatenate([block.starts, window_ends])
    limit = int(block.starts[-1] + block.lengths[-1]) - window_size + 1
    for chunk_start in range(1, limit, _POSITIONS_PER_CHUNK):
        # Look one position back and one window ahead so that runs do not depend on chunk boundaries.
        end = min(chunk_start + _POSITIONS_PER_CHUNK + window_size, limit)
        anchor = select_anchors(
            block.data, chunk_start - 1, end, choices=window_size - gram_size + 1
        )
        is_start = anchor[1:] != anchor[:-1]
        is_start[
            boundaries[(boundaries >= chunk_start) & (boundaries < end)] - chunk_start
        ] = True
        start = np.flatnonzero(is_start) + chunk_start
        row = np.searchsorted(block.starts, start, "right") - 1
        in_range = (start < window_ends[row]) & (
            start < chunk_start + _POSITIONS_PER_CHUNK
        )
        yield [
            values[in_range]
            for values in (
                row,
                start,
                np.diff(start, append=end),
                anchor[start - chunk_start + 1],
            )
        ]


def _count_distinct_pieces(pieces: DataFrame, max_pieces: int) -> Stage:
    """Deduplicate pieces, counting occurrences in ``copies`` and setting ``rivals`` where the bucket needs sorting.

    A bucket needs sorting if it has multiple distinct pieces and at least one occurs only once.
    ``rivals`` is the number of distinct pieces in the bucket.
    """
    # Duplicates differ only in location, which matters only for pieces that occur once.
    first_values = (
        F.first(name).alias(name)
        for name in pieces.columns
        if name not in ("bucket", "content", "copies")
    )
    deduplicated = stage(
        pieces.groupBy("bucket", "content")
        .agg(F.sum("copies").alias("copies"), *first_values)
        .drop("content")
    )
    bucket_stats = deduplicated.rows.groupBy("bucket").agg(
        F.count("*").alias("rivals"), F.min("copies").alias("fewest")
    )
    buckets_to_sort = stage(
        bucket_stats.where("rivals > 1 AND fewest = 1").drop("fewest")
    )
    piece_counts = stage(
        salted_join(deduplicated.rows, buckets_to_sort.rows, ["bucket"], "left"),
        crowded=f"rivals > {max_pieces}",
    )
    deduplicated.discard()
    buckets_to_sort.discard()
    return piece_counts


def _with_piece_bytes(
    pieces: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Add each piece's ``bytes``, joining each text only once regardless of how many pieces it has."""
    fields = [name for name in pieces.columns if name not in _TEXT_KEY]
    pieces_by_text = pieces.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct(*fields)).alias("pieces")
    )

    def slice_pieces(text_bytes: Column) -> Column:
        def add_bytes(piece: Column) -> Column:
            return piece.withField(
                "bytes",
                F.substring(
                    text_bytes, piece["start"] + 1, piece["windows"] + window_size - 1
                ),
            )

        return F.transform("pieces", add_bytes)

    return texts.join(pieces_by_text, _TEXT_KEY).select(
        *_TEXT_KEY, F.inline(let(F.col("text").cast("binary"), slice_pieces))
    )


def _split_pieces(pieces: DataFrame, window_size: int, stride: int) -> DataFrame:
    """Split pieces into runs of up to ``stride`` windows, bucketed by the bytes common to all windows of a full run.

    Split points are relative to the previous q-gram, so identical windows get identical new q-grams.
    """
    cells_expr = f"sequence(int((gram_offset - windows + 1) div {stride}), int(gram_offset div {stride}))"
    return (
        pieces.selectExpr("*", f"explode({cells_expr}) AS cell")
        .selectExpr(
            "*",
            f"gram_offset - cell * {stride} AS core",
            f"greatest(core - {stride - 1}, 0) AS skipped",
            "least(core + 1, windows) - skipped AS taken",
            f"substring(bytes, skipped + 1, taken + {window_size - 1}) AS part",
        )
        .selectExpr(
            *_TEXT_KEY,
            "start + skipped AS start",
            "taken AS windows",
            "core - skipped AS gram_offset",
            f"xxhash64(bucket, cell, substring(bytes, core + 1, {window_size - stride + 1})) AS bucket",
            "xxhash64(part) AS content",
            "copies",
            "part AS bytes",
        )
    )


def _sort_buckets(pieces: DataFrame, window_size: int) -> DataFrame:
    """Sort the suffixes of each bucket's pieces and return the runs of unique windows."""

    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(
            batches, rows=MAX_BUCKET_BYTES // (2 * window_size)
        ):
            piece_starts, window_counts, copies = (
                batch[name].to_numpy() for name in ("start", "windows", "copies")
            )
            piece_idx, offsets = enumerate_lists(window_counts)
            window_starts = (
                sizes_to_offsets(window_counts + window_size - 1)[piece_idx] + offsets
            )
            ranks = rank_windows(
                b"".join(encode_utf8(batch["bytes"])), window_starts, window_size
            )
            unique_idx = np.flatnonzero(
                np.bincount(ranks, copies[piece_idx])[ranks] == 1
            )
            run_starts = np.flatnonzero(
                is_run_start(unique_idx - np.arange(len(unique_idx)))
                | (offsets[unique_idx] == 0)
            )
            piece_idx, offsets = (
                piece_idx[unique_idx[run_starts]],
                offsets[unique_idx[run_starts]],
            )
            runs = {
                "start": piece_starts[piece_idx] + offsets,
                "windows": np.diff(run_starts, append=len(unique_idx)),
            }
            keys = {name: batch[name].take(piece_idx) for name in _TEXT_KEY}
            yield pa.record_batch(
                keys | {name: values.astype(np.int32) for name, values in runs.items()}
            )

    sorted_pieces = (
        pieces.select("bucket", "copies", "bytes", *_RUN_COLUMNS)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return sorted_pieces.mapInArrow(find_unique_runs, _RUN_SCHEMA)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``bucket`` into batches of about ``rows`` rows without splitting a bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        buckets, offset = buffer["bucket"].to_numpy(), 0
        while offset + rows < len(buckets) and buckets[offset + rows] != buckets[-1]:
            end = int(np.searchsorted(buckets, buckets[offset + rows], "right"))
            yield buffer[offset:end]
            offset = end
        buffer = buffer[offset:]
    if buffer is not None and len(buffer):
        yield buffer


def _remove_repeated_windows(
    rows: pa.RecordBatch, block: TextBlock, window_size: int
) -> pa.RecordBatch:
    """Remove from each text the bytes covered by any window not listed in ``unique``."""
    runs = rows["unique"].flatten()
    starts = runs.field("start").to_numpy()
    ends = starts + runs.field("windows").to_numpy()
    offsets = sizes_to_offsets(rows["unique"].value_lengths().fill_null(0).to_numpy())
    removed, kept = [], []
    for text, lo, hi in zip(block.texts, offsets, offsets[1:], strict=False):
        # The repeated windows lie between the end of one unique run and the start of the next.
        repeat_starts = np.concatenate([[0], np.sort(ends[lo:hi])])
        repeat_ends = np.concatenate(
            [np.sort(starts[lo:hi]), [len(text) - window_size + 1]]
        )
        is_gap = repeat_starts < repeat_ends
        bounds: list[int] = []
        for start, end in zip(
            repeat_starts[is_gap].tolist(),
            (repeat_ends[is_gap] + window_size - 1).tolist(),
            strict=True,
        ):
            if bounds and start <= bounds[-1]:
                bounds[-1] = end
            else:
                bounds += [start, end]
        removed.append(list(zip(bounds[0::2], bounds[1::2], strict=True)))
        kept.append(
            b"".join(
                text[a:b]
                for a, b in zip(
                    [0, *bounds[1::2]], [*bounds[0::2], len(text)], strict=True
                )
            )
        )
    spans = pa.array(
        removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    columns = {
        "n_bytes": block.lengths,
        "removed": spans,
        "kept": pa.array(kept, pa.binary()),
    }
    return pa.record_batch({"doc_id": rows["doc_id"]} | columns)
