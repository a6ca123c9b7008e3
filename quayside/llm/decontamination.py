"""Detect verbatim and paraphrased benchmark contamination in a corpus.

A latent semantic space is fitted on all document passages. Each passage is then embedded and compared with
the benchmark passages by cosine similarity. A similar passage is only a candidate: the surrounding words must
share a long subsequence with the item, and a weaker match must also contain the item's answer.

A short copied span can be diluted by the rest of its passage, so item n-grams are also matched exactly.
Detection of verbatim leaks never depends on cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import with_computed_once
from quayside.llm.arrays import GOLDEN_GAMMA, enumerate_lists, is_run_start
from quayside.llm.blocks import TextBlock, HashedWords, map_blocks, encode_utf8
from quayside.llm.columns import unique_column_name
from quayside.llm.latent import (
    STRIDE,
    LatentSpace,
    Passages,
    TfIdf,
    fit_latent_space,
    tokenize_alphanumeric,
    compute_idf,
    pack_passages,
)
from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.workspace import materialize, scoped_stages

# Items are sent to the executors in blocks of about this much text, and the corpus is scanned once per block.
ITEM_BLOCK_BYTES = 2**22
_COSINE_BATCH_SIZE = 2**20
_TRAILING_WORDS = 4
_PREFILTER_BITS = 20

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "kind": pa.string(),
        "share": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
        "near_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Settings for leak classification and candidate retrieval."""

    copy_share: float = 0.75
    """Minimum fraction of the item's words that must appear in order for a ``copy``."""
    paraphrase_share: float = 0.5
    """Minimum fraction for a ``paraphrase``, which must also contain the answer verbatim."""
    excerpt_words: int = 13
    """Minimum number of consecutive item words for an ``excerpt``."""
    min_words: int = 8
    """Minimum number of matching words. Fewer are inconclusive, so shorter items are never reported."""
    min_cosine: float = 0.4
    """Minimum latent cosine similarity for a candidate. Does not apply to verbatim matches."""
    min_overlap: float = 0.3
    """Minimum cosine similarity on the full TF-IDF vectors, relative to what a copy of the item would score."""
    dimensions: int = 160
    """The rank of the latent space."""

    def shortest_runs(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum n-gram length that can count as a leak, given each item's word count."""
        share_lengths = (
            word_counts * min(self.copy_share, self.paraphrase_share)
        ).astype(np.int64)
        return np.maximum(
            np.minimum(share_lengths, self.excerpt_words), max(self.min_words, 1)
        )


class Leak(NamedTuple):
    item_id: int | None
    kind: str
    share: float
    has_answer: bool
    cosine: float
    near_word: int


@dataclass(frozen=True)
class NgramPrefilter:
    """Bitmap of the hash prefixes of all item n-grams of ``length`` words.

    Every longer n-gram starts with one of these, so one pass over a text rules out most positions before any lookup.
    """

    length: int
    is_marked: np.ndarray

    @classmethod
    def build(cls, words: HashedWords, length: int) -> NgramPrefilter:
        is_marked = np.zeros(2**_PREFILTER_BITS, bool)
        is_marked[_leading_bits(_run_hashes(words, length))] = True
        return cls(length, is_marked)

    def places(self, words: HashedWords) -> np.ndarray:
        """Return the positions in the flattened ``words`` where an item n-gram may start."""
        return np.flatnonzero(
            self.is_marked.take(_leading_bits(_run_hashes(words, self.length)))
        )


@dataclass(frozen=True)
class NgramIndex:
    """Sorted ``hashes`` of item n-grams of ``length`` words, each with its ``item`` and first ``start`` offset."""

    length: int
    hashes: np.ndarray
    item: np.ndarray
    start: np.ndarray

    @classmethod
    def build(
        cls, words: HashedWords, item_mask: np.ndarray, length: int
    ) -> NgramIndex:
        item, start = enumerate_lists(
            np.maximum(words.counts - length + 1, 0) * item_mask
        )
        hashes = _run_hashes(words, length, words.offsets[item] + start)
        order = np.argsort(hashes, kind="stable")
        order = order[is_run_start(hashes[order]) | is_run_start(item[order])]
        return cls(length, hashes[order], item[order], start[order])

    def find(
        self, words: HashedWords, places: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text row, text word offset, item, item word offset) for each n-gram match starting at ``places``."""
        rows = words.offsets.searchsorted(places, "right") - 1
        is_within_text = places + self.length <= words.offsets[rows + 1]
        places = places[is_within_text]
        rows = rows[is_within_text]
        hashes = _run_hashes(words, self.length, places)
        lower, upper = (
            self.hashes.searchsorted(hashes, side) for side in ("left", "right")
        )
        for i in np.flatnonzero(lower < upper):
            row = int(rows[i])
            text_offset = int(places[i] - words.offsets[rows[i]])
            for entry in range(lower[i], upper[i]):
                yield row, text_offset, int(self.item[entry]), int(self.start[entry])


@dataclass(frozen=True)
class ItemIndex:
    """Search index over a block of benchmark items. ``probes`` holds one embedding column per item passage."""

    ids: list[int | None]
    words: HashedWords
    answers: HashedWords
    passages: Passages
    space: LatentSpace
    vectors: TfIdf
    probes: np.ndarray
    sieve: NgramPrefilter
    runs: list[NgramIndex]
    rules: LeakRules

    @classmethod
    def build(cls, items: pa.Table, space: LatentSpace, rules: LeakRules) -> ItemIndex:
        words, answers = (
            tokenize_alphanumeric(TextBlock(encode_utf8(items[name])))
            for name in ("text", "answer")
        )
        passages = Passages.of(words)
        vectors = TfIdf.of(passages.terms, space.idf)
        probes = space.embed(vectors).T.copy()
        lengths = rules.shortest_runs(words.counts)
        indexes = [
            NgramIndex.build(words, lengths == length, length)
            for length in np.unique(lengths).tolist()
        ]
        prefilter = NgramPrefilter.build(words, indexes[0].length if indexes else 1)
        return cls(
            items["item_id"].to_pylist(),
            words,
            answers,
            passages,
            space,
            vectors,
            probes,
            prefilter,
            indexes,
            rules,
        )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item passage, latent cosine) for each pair that meets both similarity thresholds."""
        if not self.probes.size:
            return
        batch_size = max(32, _COSINE_BATCH_SIZE // max(self.probes.shape))
        for offset in range(0, len(passages.terms), batch_size):
            vectors = TfIdf.of(
                passages.terms[offset : offset + batch_size], self.space.idf
            )
            cosines = self.space.embed(vectors) @ self.probes
            rows, cols = np.divmod(
                np.flatnonzero(cosines >= self.rules.min_cosine), cosines.shape[1]
            )
            copy_cosines = np.minimum(
                self.vectors.lengths[cols] / vectors.lengths[rows], 1
            )
            has_overlap = (
                vectors.cosines(rows, self.vectors, cols)
                >= self.rules.min_overlap * copy_cosines
            )
            rows, cols = rows[has_overlap], cols[has_overlap]
            yield from zip(
                (rows + offset).tolist(),
                cols.tolist(),
                cosines[rows, cols].tolist(),
                strict=True,
            )

    def leaks(self, block: TextBlock) -> list[list[Leak]]:
        """For each text, return the match with the highest ``share`` for every leaked item."""
        words = tokenize_alphanumeric(block)
        passages = Passages.of(words)
        best_leaks: list[dict[int, Leak]] = [{} for _ in block.texts]

        def find_better_leak(row: int, item: int, start: int) -> Leak | None:
            best = best_leaks[row].get(item)
            if best and best.share == 1:
                return None
            leak = self._verify(words.of(row), item, start)
            return leak if leak and (not best or leak.share > best.share) else None

        for passage, probe, cosine in self.candidates(passages):
            row, item = passages.row[passage], self.passages.row[probe]
            if leak := find_better_leak(
                row, item, int(passages.start[passage] - self.passages.start[probe])
            ):
                best_leaks[row][item] = leak._replace(cosine=min(cosine, 1.0))

        last_checked: dict[int, tuple[int, int]] = {}
        positions = self.sieve.places(words)
        for row, offset, item, item_offset in chain.from_iterable(
            index.find(words, positions) for index in self.runs
        ):
            start = offset - item_offset
            if last_checked.get(item) != (row, start) and (
                leak := find_better_leak(row, item, start)
            ):
                vectors = TfIdf.of(
                    passages.terms[[_find_passage_at(passages, row, offset)]],
                    self.space.idf,
                )
                [cosine] = (
                    self.space.embed(vectors)
                    @ self.probes[:, _find_passage_at(self.passages, item, item_offset)]
                )
                best_leaks[row][item] = leak._replace(cosine=min(float(cosine), 1.0))
            last_checked[item] = row, start
        return [list(leaks.values()) for leaks in best_leaks]

    def _verify(self, text: np.ndarray, item: int, start: int) -> Leak | None:
        """Compare an item with a padded text window aligned at word ``start`` and return the leak, if any."""
        rules = self.rules
        item_words = self.words.of(item).tolist()
        padding = 2 * STRIDE + len(item_words) // 4
        window = text[
            max(start - padding, 0) : max(start + len(item_words) + padding, 0)
        ].tolist()
        match_count = lcs_length(item_words, window)
        if match_count < rules.min_words:
            return None
        share = match_count / len(item_words)
        answer = self.answers.of(item).tolist() or item_words[-_TRAILING_WORDS:]
        if share >= rules.copy_share:
            kind = "copy"
        elif share >= rules.paraphrase_share and _has_common_ngram(
            answer, window, len(answer)
        ):
            kind = "paraphrase"
        elif match_count >= rules.excerpt_words and _has_common_ngram(
            item_words, window, rules.excerpt_words
        ):
            kind = "excerpt"
        else:
            return None
        return Leak(
            self.ids[item],
            kind,
            share,
            _has_common_ngram(answer, window, len(answer)),
            math.nan,
            max(start, 0),
        )


@scoped_stages
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules | None = None,
    name: str = "leaks",
) -> DataFrame:
    """Add an array column ``name`` describing the benchmark items each document leaks, sorted by ``item_id``.

    Each leak records its ``kind`` (see ``LeakRules``), the ``share`` of the item's words found in order,
    ``has_answer``, the latent ``cosine``, and its approximate word offset. ``benchmark`` has ``item_id``,
    ``text`` and optionally ``answer``. If an item has no answer, its last four words are used instead.

    Null texts, empty texts and an empty benchmark produce no leaks. Items are deduplicated, and
    duplicate documents get identical results. An existing column called ``name`` is replaced.
    Documents are shuffled only if a multi-block benchmark produces too many leaks to broadcast.
    """
    rules = rules or LeakRules()
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    [total_bytes] = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 64)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / ITEM_BLOCK_BYTES)

    background = materialize(pack_passages(docs))
    idf, _ = compute_idf(background, items)

    def build_leaks_column(block_id: int) -> Column:
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        index = ItemIndex.build(
            block.toArrow(),
            fit_latent_space(block, background, idf, rules.dimensions),
            rules,
        )
        return map_blocks(F.col("text"), pa.list_(_LEAK_TYPE), index.leaks)

    if num_blocks == 1:
        return docs.withColumn(name, F.sort_array(build_leaks_column(0)))
    return _with_all_leaks(docs, map(build_leaks_column, range(num_blocks)), name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all input columns."""
    name = unique_column_name(docs, "leaks")
    return find_leaks(docs, benchmark, rules, name).where(F.size(name) == 0).drop(name)


def lcs_length(sequence: Sequence[int], other: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel DP with one integer per table row."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(sequence):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(sequence)) - 1
    for word_mask in filter(None, map(position_masks.get, other)):
        matches = row & word_mask
        row = (row + matches) | (row - matches)
    return len(sequence) - (row & full_mask).bit_count()


def _with_all_leaks(
    docs: DataFrame, leaks_columns: Iterable[Column], name: str
) -> DataFrame:
    """Materialize only the matches of each block in turn, keyed by text digest, then attach them in a single join."""
    digest = F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")

    def materialize_leaks(leaks_column: Column) -> DataFrame:
        contaminated = with_computed_once(
            docs.select("text"), leaks=leaks_column
        ).where("size(leaks) > 0")
        return materialize(
            contaminated.groupBy(digest).agg(F.max("leaks").alias("leaks"))
        )

    by_digest = union_by_name(map(materialize_leaks, leaks_columns)).groupBy("digest")
    all_leaks = materialize(
        by_digest.agg(F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks"))
    )
    joined = salted_join(
        docs.select(F.struct("*").alias("row"), digest), all_leaks, ["digest"], "left"
    )
    return joined.select(
        F.col("row").withField(name, F.coalesce("leaks", F.array())).alias("row")
    ).select("row.*")


def _run_hashes(
    words: HashedWords, length: int, places: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the n-grams of ``length`` words starting at ``places`` (default: all), ignoring text boundaries."""
    num_ngrams = max(len(words.hashes) - length + 1, 0)
    hashes = words.hashes[:num_ngrams][places].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_GAMMA
        hashes += words.hashes[offset : offset + num_ngrams][places]
    return hashes


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)


def _find_passage_at(passages: Passages, row: int, word_offset: int) -> int:
    """Return the index of the last passage of text ``row`` that contains the word at ``word_offset``."""
    lower, upper = passages.row.searchsorted([row, row + 1])
    return min(lower + word_offset // STRIDE, upper - 1)


def _has_common_ngram(
    sequence: Sequence[int], other: Sequence[int], length: int
) -> bool:
    def iter_ngrams(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:] for offset in range(length)), strict=False)

    return not set(iter_ngrams(sequence)).isdisjoint(iter_ngrams(other))
