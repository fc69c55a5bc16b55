"""Render canonical turns as training text with a loss mask, in a format that round-trips losslessly."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once
from chatterlake.llm.chat_layouts import ASSISTANT
from chatterlake.llm.columns import prefix_sums


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `text_start`, text and `turn_end`.

    These delimiters and the `reserved` strings are the control tokens. Inside a role or text, they are escaped by
    inserting a backslash after their first character, even if backslashes are already there. Other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self):
        start_chars = {"\\", *(token[:1] for token in self.controls)}
        for token in self.controls:
            is_prefix = sum(other.startswith(token) for other in self.controls) > 1
            if (
                len(token) < 2
                or token[0] == "\\"
                or start_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{token!r} could overlap another control string or an escape."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        delimiters = (self.turn_start, self.text_start, self.turn_end)
        return (
            *delimiters,
            *(token for token in self.reserved if token not in delimiters),
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_opener(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_opener(r"\\"), "")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns with `role` and `text` fields."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){separator}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _after_opener(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(token[0])}){pattern}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = (ASSISTANT,),
    records_per_part: int = 1_000,
    *,
    key: str = "conv_id",
    position: str | None = None,
) -> DataFrame:
    """Render the `turns` of each conversation's records as one `text`, ordered by `position`.

    Returns the `key`, `part`, `n_turns`, `text` and `loss_spans` columns. Each loss span holds the `start` (a 0-based
    character offset) and `length` of a text from one of the `loss_roles`, excluding delimiters. To bound row size,
    a conversation is split into a new `part` every `records_per_part` positions.

    Records with a null position come last, in a null part. Ties on position are ordered by their turns, and
    duplicate records are kept. Null turns, roles and texts are treated as empty. Records with a null key form one
    conversation. Other columns are ignored, and empty input returns an empty result.
    """

    def prepare_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.struct(
            F.concat(
                F.lit(template.turn_start),
                template.escape(role),
                F.lit(template.text_start),
            ).alias("head"),
            template.escape(text).alias("body"),
            role.isin(*loss_roles).alias("in_loss"),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["head"], turn["body"], F.lit(template.turn_end))

    def build_loss_span(turn: Column, end: Column) -> Column:
        length = F.length(turn["body"])
        start = (end - len(template.turn_end) - length).cast("int")
        return F.when(
            turn["in_loss"], F.struct(start.alias("start"), length.alias("length"))
        )

    pos_col = F.col(position) if position else F.lit(0)
    entry = F.struct(
        pos_col.alias("position"),
        F.coalesce(F.transform("turns", prepare_turn), F.array()).alias("turns"),
    )
    parts = (
        records.select(
            F.col(key).alias("id"),
            F.floor(pos_col / records_per_part).alias("part"),
            entry.alias("entry"),
        )
        .groupBy("id", "part")
        .agg(F.collect_list("entry").alias("entries"))
        .withColumn("turns", evaluate_once(F.flatten(F.sort_array("entries")["turns"])))
    )
    end_offsets = prefix_sums(
        F.transform("turns", lambda turn: F.length(render_turn(turn)))
    )
    return parts.select(
        F.col("id").alias(key),
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )
