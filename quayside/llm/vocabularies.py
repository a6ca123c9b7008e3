"""Tokenizers that return token offsets, loaded from ``tiktoken``, ``tokenizers`` or ``sentencepiece`` files."""

from __future__ import annotations

import base64
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level vocabularies. Whitespace is matched 65,536 characters at a time,
# because a much longer run overflows the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""

# Token start and end offsets, in code points. Both arrays are in ascending order, and no span is empty.
Spans = tuple[np.ndarray, np.ndarray]


class Vocabulary(ABC):
    """A tokenizer that is serialized with the job. Executors need only its library, not the vocabulary file."""

    @staticmethod
    def load(
        path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a ``.tiktoken``, ``.json`` or ``.model`` file, by default ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``.

        The split ``pattern`` applies only to ``.tiktoken`` files; the other formats define their own.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if path.suffix == ".tiktoken":
            lines = map(bytes.split, path.read_bytes().splitlines())
            return TiktokenVocabulary(
                {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
            )
        if path.suffix == ".json":
            return HuggingFaceVocabulary(path.read_text(encoding="utf-8"))
        if path.suffix == ".model":
            return SentencePieceVocabulary(path.read_bytes())
        raise ValueError(
            f"A vocabulary is a .tiktoken, .json or .model file, not {path.name}"
        )

    @abstractmethod
    def locator(self) -> Callable[[bytes], Spans]:
        """Return a function that maps a full UTF-8 text to token spans, widened to whole characters."""


@dataclass(frozen=True)
class TiktokenVocabulary(Vocabulary):
    """A byte-level BPE vocabulary for ``tiktoken``."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def locator(self) -> Callable[[bytes], Spans]:
        from tiktoken import Encoding

        encoding = Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        token_byte_lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        token_byte_lengths[list(self.ranks.values())] = list(map(len, self.ranks))

        def get_token_spans(data: bytes) -> Spans:
            lengths = token_byte_lengths[
                encoding.encode_to_numpy(data.decode(), disallowed_special=())
            ]
            ends = np.cumsum(lengths)
            starts = ends - lengths
            if data.isascii():
                return starts, ends
            cumulative_chars = np.cumsum(
                (np.frombuffer(data, np.uint8) & 0xC0) != 0x80, dtype=np.int32
            )
            return cumulative_chars[starts] - 1, cumulative_chars[ends - 1]

        return get_token_spans


@dataclass(frozen=True)
class HuggingFaceVocabulary(Vocabulary):
    """A Hugging Face ``tokenizers`` definition, with truncation, padding and special token insertion disabled."""

    definition: str

    def locator(self) -> Callable[[bytes], Spans]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _make_span_tokenizer(
            lambda text: tokenizer.encode(text, add_special_tokens=False).offsets
        )


@dataclass(frozen=True)
class SentencePieceVocabulary(Vocabulary):
    """A serialized ``sentencepiece`` model."""

    model: bytes

    def locator(self) -> Callable[[bytes], Spans]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=self.model)
        return _make_span_tokenizer(
            lambda text: processor.encode(text, return_type="offset_mapping")["offsets"]
        )


def _make_span_tokenizer(
    get_offsets: Callable[[str], Sequence[tuple[int, int]]],
) -> Callable[[bytes], Spans]:
    """Wrap ``get_offsets`` to accept UTF-8 bytes and return non-empty spans.

    A zero-width token, such as an added leading space, maps to the next character, or to the last
    character at the end of the text.
    """

    def get_token_spans(data: bytes) -> Spans:
        text = data.decode()
        starts, ends = (
            np.array(get_offsets(text) if text else [], np.int64).reshape(-1, 2).T
        )
        starts = np.minimum(starts, len(text) - 1)
        return starts, np.maximum.accumulate(np.maximum(ends, starts + 1))

    return get_token_spans
