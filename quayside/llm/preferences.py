"""Format conversation pairs for preference training, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import text_or_empty
from quayside.operators.joins import salted_join
from quayside.workspace import Stage, materialize, scoped_stages, stage

SIDES = ("chosen", "rejected")
_ROW_KEY = ["pair_id", "part", "piece"]
_MIN_TURN_SENTINEL = 1 - 2**63


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role``, role, ``after_role``, text, ``end_of_turn`` and ``after_turn``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, messages: Column) -> Column:
        def render_turn(message: Column) -> Column:
            header = F.concat(
                F.lit(self.before_role), message["role"], F.lit(self.after_role)
            )
            return F.concat(
                header, message["text"], F.lit(self.end_of_turn + self.after_turn)
            )

        return F.array_join(F.transform(messages, render_turn), "")

    def loss_mask(self, messages: Column) -> Column:
        """Return the rendered spans included in the loss: the text and end-of-turn marker of ``trained_roles``."""

        def accumulate_spans(state: Column, message: Column) -> Column:
            start = (
                state["position"]
                + F.length(message["role"])
                + len(self.before_role + self.after_role)
            )
            end = start + F.length(message["text"]) + len(self.end_of_turn)
            appended = F.array_append(
                state["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                message["role"].isin(*self.trained_roles), appended
            ).otherwise(state["spans"])
            return F.struct(
                (end + len(self.after_turn)).alias("position"), spans.alias("spans")
            )

        state_type = "struct<position: int, spans: array<struct<start: int, end: int>>>"
        return F.aggregate(
            messages, F.struct(F.lit(0), F.array()).cast(state_type), accumulate_spans
        )["spans"]

    def is_forged(self, messages: Column) -> Column:
        """Return whether any message contains a template marker, which could inject additional turns."""
        markers = F.lit(
            [
                marker
                for marker in (self.before_role, self.end_of_turn)
                if marker.strip()
            ]
        )
        roles_and_texts = F.concat(messages["role"], messages["text"])
        return F.exists(
            roles_and_texts,
            lambda text: F.exists(markers, lambda marker: F.contains(text, marker)),
        )


@scoped_stages
def format_preferences(
    turns: DataFrame, template: ChatTemplate | None = None, turns_per_row: int = 1024
) -> DataFrame:
    """Return one row per pair, with the common prefix as ``prompt`` and the rest as ``chosen`` and ``rejected``.

    ``turns`` must have ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``, ``role`` and ``text``. The sides
    diverge at the first turn where their messages differ. ``chosen_mask`` and ``rejected_mask`` list the completion
    spans (``start``, ``end``), in code points, that contribute to the loss; the prompt is always excluded.
    ``prompt_turns``, ``chosen_turns`` and ``rejected_turns`` are message counts. ``is_usable`` is true when both
    masks are non-empty and no message contains a template marker.

    To bound row size, a conversation with more than ``turns_per_row`` turn numbers or messages is split across
    multiple rows. Concatenating them in ascending ``part`` and ``piece`` order reconstructs the three full texts.

    Input rows are deduplicated. Distinct messages with the same turn number are all kept, sorted by role and text
    within a row. Null text becomes an empty string, a null role becomes "unknown", and a null turn sorts first. Rows
    with a null ``pair_id`` or an invalid side are dropped, a missing side is empty, and other columns are ignored.
    """
    template = template or ChatTemplate()
    messages = turns.where(
        F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)
    ).select(
        "pair_id",
        "side",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MIN_TURN_SENTINEL)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    messages = _assign_row_keys(messages, turns_per_row)
    message = F.struct("turn", "role", "text")
    side_aggs = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, message))).alias(side)
        for side in SIDES
    )
    conversations = messages.groupBy(*_ROW_KEY).agg(*side_aggs)

    def is_prompt(message: Column) -> Column:
        return F.col("fork").isNull() | (message["turn"] < F.col("fork"))

    split_conversations = conversations.join(
        _find_divergence_turns(messages), _ROW_KEY
    ).select(
        *_ROW_KEY,
        F.filter("chosen", is_prompt).alias("prompt"),
        *(
            F.filter(side, lambda message: ~is_prompt(message)).alias(side)
            for side in SIDES
        ),
    )
    sections = ("prompt", *SIDES)
    rendered = split_conversations.select(
        *_ROW_KEY,
        *(template.render(F.col(section)).alias(section) for section in sections),
        *(template.loss_mask(F.col(side)).alias(f"{side}_mask") for side in SIDES),
        *(F.size(section).alias(f"{section}_turns") for section in sections),
        template.is_forged(F.concat(*sections)).alias("is_forged"),
    )
    is_usable = F.expr(
        "size(chosen_mask) > 0 AND size(rejected_mask) > 0 AND NOT is_forged"
    )
    return rendered.withColumn("is_usable", is_usable).drop("is_forged")


def _assign_row_keys(messages: DataFrame, turns_per_row: int) -> DataFrame:
    """Add ``part``, the start of the message's turn range, and ``piece``, its hash bucket within that part.

    If repeated turn numbers make a range oversized, each of its turns becomes a separate part and is
    hash-partitioned into pieces. Identical messages on both sides are assigned the same piece.
    """
    binned = messages.withColumn(
        "part", F.expr(f"greatest(turn, 0) div {turns_per_row} * {turns_per_row}")
    )

    def find_oversized_parts(df: DataFrame) -> Stage:
        num_pieces = F.ceil(F.count("*") / (len(SIDES) * turns_per_row)).alias("pieces")
        return stage(df.groupBy("pair_id", "part").agg(num_pieces).where("pieces > 1"))

    oversized = find_oversized_parts(binned)
    if oversized.count:
        # Exclude ranges that are oversized only because of duplicates. Deferred until now because it reads the text.
        oversized = find_oversized_parts(
            salted_join(binned, oversized.rows, ["pair_id", "part"], "semi").distinct()
        )
    if not oversized.count:
        return binned.withColumn("piece", F.lit(0).cast("long"))
    key_columns = {
        "part": F.expr("IF(pieces IS NULL, part, turn)"),
        "piece": F.expr("zeroifnull(pmod(xxhash64(role, text), pieces))"),
    }
    return salted_join(binned, oversized.rows, ["pair_id", "part"], "left").withColumns(
        key_columns
    )


def _find_divergence_turns(messages: DataFrame) -> DataFrame:
    """For each row key, find the pair's first turn with a message on only one side. Shuffles digests, not text."""
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    by_row = materialize(
        messages.groupBy(*_ROW_KEY, "turn", digest)
        .agg(
            F.expr(
                "bool_or(side = 'chosen') <> bool_or(side = 'rejected') AS is_one_sided"
            )
        )
        .groupBy(*_ROW_KEY)
        .agg(F.expr("min(turn) FILTER (WHERE is_one_sided) AS fork"))
    )
    return salted_join(
        by_row.drop("fork"),
        by_row.groupBy("pair_id").agg(F.min("fork").alias("fork")),
        ["pair_id"],
    )
