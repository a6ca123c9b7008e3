"""Classify columns that contain personal or banking data, using data stewards' tags as labels.

The features are the words in a column's name, its type, and the shapes of its sample values
(``+999 127`` has the shape ``+9 9``). Shapes generalize to columns with cryptic names, and names
to columns without samples. Raw sample values are never stored in the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import let
from quayside.functions.names import snake_case_column
from quayside.operators.frames import spread

FEATURE_COUNT = 2**13
# Most features never occur, so the default smoothing of 1 would outweigh the observed counts for rare tags.
_SMOOTHING = 0.1
# Runs of these characters collapse into one symbol.
_SHAPE_SYMBOLS = {r"\p{Lu}+": "A", r"[\p{L}&&[^\p{Lu}]]+": "a", "[0-9]+": "9"}


@dataclass(frozen=True)
class TagModel:
    """Naive Bayes tag classifier, trained in one aggregation. Fitting is skipped with fewer than two tags."""

    tags: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, columns: DataFrame) -> TagModel:
        """Train on the crawled columns that have a ``steward_tag``."""
        labeled_df = columns.dropna(subset="steward_tag")
        indexer = StringIndexer(inputCol="steward_tag", outputCol="label").fit(
            labeled_df
        )
        tags = list(indexer.labels)
        if len(tags) < 2:
            return cls(tags, None)
        return cls(
            tags,
            NaiveBayes(smoothing=_SMOOTHING).fit(
                indexer.transform(_with_features(labeled_df))
            ),
        )

    def predict(self, columns: DataFrame) -> DataFrame:
        """Add ``predicted_tag``, which is null only if the training data had no tags."""
        if self.classifier is None:
            return columns.withColumn(
                "predicted_tag", F.lit(next(iter(self.tags), None)).cast("string")
            )
        tag = F.get(F.lit(self.tags), F.col("prediction").cast("int"))
        return self.classifier.transform(_with_features(columns)).select(
            *columns.columns, tag.alias("predicted_tag")
        )


def _with_features(columns: DataFrame) -> DataFrame:
    tokenized_df = spread(columns, "source_name", "sample_values").withColumn(
        "clues", _feature_tokens()
    )
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hasher.transform(tokenized_df)


def _feature_tokens() -> Column:
    name = snake_case_column(F.coalesce("source_name", F.lit("")))
    words = F.regexp_extract_all(name, F.lit(r"\p{L}{2,}"), 0)
    samples = F.array_compact(F.coalesce("sample_values", F.array()))
    return F.concat(
        F.array_compact(F.array(F.concat(F.lit("type:"), F.lower("source_type")))),
        let(words, _name_tokens),
        F.flatten(F.transform(samples, _value_tokens)),
    )


def _name_tokens(words: Column) -> Column:
    """Build unigram and bigram tokens. The last word's bigram has no second word, marking it as the head word."""
    return F.concat(
        F.transform(words, lambda word: _make_token("word", word)),
        F.transform(
            words, lambda word, i: _make_token("pair", word, F.get(words, i + 1))
        ),
    )


def _value_tokens(value: Column) -> Column:
    shape = value
    for pattern, symbol in _SHAPE_SYMBOLS.items():
        shape = F.regexp_replace(shape, pattern, symbol)
    digit_count = F.regexp_count(value, F.lit("[0-9]")).cast("string")
    return let(
        shape,
        lambda s: F.array(
            _make_token("shape", s),
            _make_token("digits", digit_count),
            _make_token("both", s, digit_count),
        ),
    )


def _make_token(prefix: str, *parts: Column) -> Column:
    return F.concat_ws(":", F.lit(prefix), *parts)
