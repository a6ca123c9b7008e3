"""Executor-side helpers that batch texts into CPU-cache-sized blocks and tokenize them into word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayside.llm.arrays import hash_spans, sizes_to_offsets

BLOCK_BYTES = 2**19
_BYTES_PER_ROW = 128
_PADDING = b" " * 16


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(b" " if is_separator(byte) else byte.lower() for byte in all_bytes)


WHITESPACE_TRANSLATION = _build_translation_table(bytes.isspace)
# Non-ASCII characters are treated as letters.
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


@dataclass(frozen=True)
class HashedWords:
    """Flattened word ``hashes`` for a batch of texts, with ``offsets`` marking where each text starts."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


class TextBlock:
    """Whole UTF-8 texts, space-padded and concatenated in ``data``. ``first_row`` is their offset in the batch."""

    def __init__(self, texts: Sequence[bytes], first_row: int = 0) -> None:
        self.texts, self.first_row = texts, first_row
        self.data = b" ".join([b"", *texts, _PADDING])
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = sizes_to_offsets(self.lengths + 1)[:-1] + 1

    def words(self, translation_table: bytes) -> HashedWords:
        data = self.data.translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        return self.spans_as_words(data, boundaries[0::2], boundaries[1::2])

    def spans_as_words(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> HashedWords:
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return HashedWords(hash_spans(data, starts, ends - starts), offsets)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode texts as UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[TextBlock]:
    """Yield ``texts`` in order as blocks. Texts are never split, so a block may exceed ``BLOCK_BYTES`` by one text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    block_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // BLOCK_BYTES, prepend=-1)
    ).tolist()
    for start, end in pairwise([*block_starts, len(texts)]):
        yield TextBlock(encode_utf8(texts[start:end]), start)


def map_blocks(
    text: Column,
    return_type: pa.DataType,
    func: Callable[[TextBlock], Sequence | np.ndarray],
) -> Column:
    """Apply ``func`` to each text block in an Arrow UDF. It must return one ``return_type`` value per text.

    Only the text column is serialized to Python; the other columns stay in the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts):
                yield pa.array(func(block), return_type)

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(
        text.cast("string")
    )
