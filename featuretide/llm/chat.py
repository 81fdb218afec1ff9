"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn produces one training example containing all turns up to and including it, with
the loss mask covering only that reply. Each conversation is rendered once and its examples are
sliced from the result after the only text shuffle, so the repeated prefixes are never shuffled.

Output size is quadratic in conversation length, so very long conversations are salted to spread
their examples across tasks. A conversation must still fit in one row, as must its last example.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    max_by,
    octet_length,
    pmod,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from featuretide.llm.corpus import text_or_empty
from featuretide.operators.joins import broadcast_if_small

ASSISTANT = "assistant"
_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Control strings inside a role or text are escaped by replacing their first character with a
    numeric reference, as in ``&#91;INST]``. The ``&`` of ``&#`` is also escaped, for reversibility.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"

    def __post_init__(self) -> None:
        controls = self._controls
        first_chars = {control[:1] for control in controls}
        inner_chars = set("0123456789;").union(*(control[1:] for control in controls))
        prefix_matches = sum(
            control.startswith(prefix) for control in controls for prefix in controls
        )
        if first_chars & inner_chars or prefix_matches > len(controls):
            raise ValueError(
                "A control string is empty or can overlap another or an escape."
            )

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        for control in self._controls:
            text = replace(text, lit(control), lit(_escape_control_string(control)))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for control in reversed(self._controls):
            text = replace(text, lit(_escape_control_string(control)), lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            body = substr(rendered, lit(len(self.opening) + 1))
            role, text = (split_part(body, lit(self.separator), lit(i)) for i in (1, 2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.separator, self.closing


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    keep_unanswered: bool = False,
    train_on_closing: bool = False,
    lane_bytes: int = 256 << 20,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    Each example has ``conv_id``, ``n_turns``, the ``formatted`` text and a loss mask given as the
    zero-based code point range ``[loss_start, loss_stop)``. The mask covers the reply text, plus
    the closing marker if ``train_on_closing`` is set. With ``keep_unanswered``, a conversation that
    does not end in a reply gets a final example with an empty mask.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. ``lane_bytes`` is the approximate maximum output per task for a single
    conversation; it does not affect results.
    """
    role = coalesce(col("role"), lit("")).alias("role")
    salted_turns, group_keys = _salt_conversations(
        turns.select("conv_id", "turn", role, text_or_empty()), lane_bytes
    )
    salted_turns = salted_turns.withColumns(
        {"header": template.header(col("role")), "body": template.escape(col("text"))}
    )
    rendered = concat("header", "body", lit(template.closing))
    turn_window = Window.partitionBy(*group_keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matches_salt = pmod(F.hash(row_number().over(turn_window)), "lanes") == col("lane")
    turns_with_offsets = salted_turns.select(
        *group_keys,
        matches_salt.alias("is_own"),
        rendered.alias("rendered"),
        row_number().over(turn_window).cast("long").alias("n_turns"),
        F.sum(length(rendered)).over(cumulative_window).alias("stop"),
        when(col("role") == ASSISTANT, length("body")).alias("reply_chars"),
    )
    sorted_turns = sort_array(collect_list(struct("n_turns", "rendered")))
    conversations = turns_with_offsets.groupBy(*group_keys).agg(
        array_join(sorted_turns["rendered"], "").alias("whole"),
        count("*").alias("all_turns"),
        collect_list(struct("n_turns", "stop", "reply_chars", "is_own")).alias("ends"),
    )

    is_reply = col("reply_chars").isNotNull()
    stop = col("stop")
    keep_last_turn = lit(keep_unanswered) & (col("n_turns") == col("all_turns"))
    reply_stop = stop - len(template.closing)
    loss_stop = when(is_reply & lit(not train_on_closing), reply_stop).otherwise(stop)
    return (
        conversations.select("conv_id", "whole", "all_turns", inline("ends"))
        .filter(col("is_own") & (is_reply | keep_last_turn))
        .select(
            "conv_id",
            "n_turns",
            left("whole", stop.cast("int")).alias("formatted"),
            coalesce(reply_stop - col("reply_chars"), stop).alias("loss_start"),
            loss_stop.alias("loss_stop"),
        )
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation and its training targets from the examples alone.

    Returns one row per ``conv_id``: the ``turns`` of its longest example, the unescaped
    ``loss_text`` of all its masks in order, the number of ``examples`` and their total
    ``formatted_chars``.
    """
    start = col("loss_start").cast("int")
    stop = col("loss_stop").cast("int")
    target_text = template.unescape(
        col("formatted").substr(start + 1, stop - start)
    ).alias("trained")
    return (
        examples.groupBy("conv_id")
        .agg(
            max_by("formatted", "n_turns").alias("longest"),
            sort_array(collect_list(struct("n_turns", target_text))).alias("masks"),
            F.sum(length("formatted")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            template.parse(col("longest")).alias("turns"),
            array_join(col("masks.trained"), "").alias("loss_text"),
            size("masks").cast("long").alias("examples"),
            "formatted_chars",
        )
    )


def _salt_conversations(
    turns: DataFrame, lane_bytes: int
) -> tuple[DataFrame, list[str]]:
    """Replicate each turn per salt value (``lane``) and return the rows and their grouping keys."""
    example_bytes = (
        count_if(col("role") == ASSISTANT) / 2 * F.sum(octet_length("text") + 32)
    )
    grouped = turns.groupBy(col("conv_id").alias("long_id"))
    skewed_keys = grouped.agg(ceil(example_bytes / lane_bytes).alias("lanes")).filter(
        col("lanes") > 1
    )
    num_skewed = skewed_keys.count()
    if not num_skewed:
        return turns.withColumns({"lanes": lit(1), "lane": lit(0)}), ["conv_id"]
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    joined = turns.join(
        broadcast_if_small(skewed_keys, num_skewed), join_condition, "left"
    ).fillna(1, "lanes")
    salt = explode(sequence(lit(0), col("lanes") - 1))
    return joined.withColumn("lane", salt), ["conv_id", "lane"]


def _escape_control_string(control: str) -> str:
    return f"{_ESCAPE}{ord(control[0])};{control[1:]}"
