"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.blocks import TextBlock
from quayside.llm.latent import LatentSpace, Passages, TfIdf, tokenize_alphanumeric
from tests.support import make_df, get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a b c d",
    "É é ß 😀 \x00 日本語 x",
    "\n\n",
]


def words(seed: object, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution, as in natural language."""
    rng = random.Random(str(seed))
    return [f"w{int(vocab_size ** rng.random()):x}" for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words of ``text`` at the given positions with unique tokens."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"edit{tag}at{position}"
    return " ".join(tokens)


def make_repeated_word_texts(count: int, length: int) -> list[str]:
    """Generate texts that each repeat a distinct word, so that they are linearly independent."""
    return [f"topic{n} " * length for n in range(count)]


def projection_ratios(space: LatentSpace, texts: Sequence[str]) -> np.ndarray:
    """Return the fraction of each passage's TF-IDF norm retained by projection onto ``space``."""
    terms = Passages.of(
        tokenize_alphanumeric(TextBlock([text.encode() for text in texts]))
    ).terms
    return np.linalg.norm(TfIdf.of(terms, space.idf).times(space.basis), axis=1)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return make_df(
        spark,
        "doc_id bigint, text string",
        zip(ids or range(len(texts)), texts, strict=True),
    )


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, F.lit("the caller's")))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert not [node for node in ("EvalPython", "InPandas", "InArrow") if node in plan]
