"""Format conversations as training windows within a token budget, using only Spark SQL.

A prefix sum of token counts gives each turn an offset, which alone determines the window where the
turn is *fresh* (new content rather than repeated context). Each window prepends the system turn and
as much recent history as fits. The loss mask covers only fresh assistant turns, so each is a
training target exactly once.

Turns are shuffled once, by conversation and block of turn numbers, so even a very large
conversation is split in parallel. Each block starts with copies of the system turn and the turns
immediately preceding the block.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    regexp_count,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tripstrata.functions.values import MAX_BIGINT
from tripstrata.operators.joins import broadcast_if_small, null_safe_join, union_all
from tripstrata.runtime.workspace import checkpoint

MAX_WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
MARKER_TOKENS = 4
BLOCK_BITS = 10
# Row kinds within a block, in sort order.
HEADER, CONTEXT, FRESH = range(3)
# Approximates a tokenizer: up to four letters or digits, or any other non-whitespace character.
TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `start`, role, `separator`, text, `end`.

    Within roles and text, these markers and the `reserved` strings are escaped by inserting a
    backslash after their first character. If backslashes are already present there, one more is
    added, so escaping is always reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        openers = set(self.openers)
        suffixes = [control[1:] for control in self.controls]
        if (
            not all(suffixes)
            or "\\" in "".join(self.controls)
            or openers & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash, "
                "and a character that opens one may not occur later in any"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must be escaped to prevent injection."""
        return (self.start, self.separator, self.end, *self.reserved)

    @property
    def openers(self) -> list[str]:
        """The distinct first characters of the control strings."""
        return sorted({control[:1] for control in self.controls})

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        has_opener = reduce(or_, [text.contains(opener) for opener in self.openers])
        escaped = regexp_replace(text, self._pattern(""), r"$1\\")
        return when(has_opener, escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        unescaped = regexp_replace(text, self._pattern(r"\\"), "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted window into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = substring_index(header, self.start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def _pattern(self, suffix: str) -> str:
        alternatives = [
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        ]
        return f"({'|'.join(alternatives)}){suffix}"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = MAX_WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    text_tokens: Column | None = None,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as windows of at most `max_tokens` tokens.

    Turns are never split. A window exceeds `max_tokens` only if a single turn and the system turn
    do not fit together, or if the system turn uses more than half the budget; it is then flagged
    `over_budget`. The system turn is the conversation's first turn, if its role is `system`.

    Null roles and text are treated as empty. Null turn numbers sort last, in a separate block. Ties
    are broken by role, then text, and duplicate rows are separate turns. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces empty output.

    Args:
        history_tokens: maximum tokens of earlier turns repeated in a window. Must be less than
            half of `max_tokens`.
        text_tokens: token count of each row's text. Defaults to an estimate using `TOKEN_PATTERN`.

    Returns:
        One row per window: `conv_id`, `block` and `position` (window order within a conversation),
        `is_split` (whether the conversation has multiple blocks), `text`, `n_tokens`,
        `over_budget`, `n_repeated` (number of leading context-only turns) and `loss_spans`
        (zero-based `start` and `length`, in code points).
    """
    if not 0 <= history_tokens < max_tokens // 2:
        raise ValueError("history must be less than half the budget")
    if text_tokens is None:
        text_tokens = regexp_count("text", lit(TOKEN_PATTERN))
    prepared = turns.select(
        "conv_id",
        coalesce(shiftright("turn", BLOCK_BITS), lit(MAX_BIGINT)).alias("block"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (greatest(text_tokens, lit(0)).cast("long") + MARKER_TOKENS).alias("tokens"),
    )
    block_rows = union_all(
        [
            _add_context_turns(prepared, history_tokens // MARKER_TOKENS),
            _build_block_headers(prepared),
        ]
    )
    return _build_windows(
        _add_turn_positions(block_rows, template, history_tokens),
        template,
        max_tokens,
        history_tokens,
    )


def parse_formatted_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add each window's fresh `turns` and loss `targets`, parsed from its text and unescaped."""
    fresh_turns = F.filter(
        template.parse(col("text")), lambda _, i: i >= col("n_repeated")
    )
    targets = transform(
        "loss_spans",
        lambda span: template.unescape(
            substring("text", span["start"] + 1, span["length"])
        ),
    )
    return windows.withColumns({"turns": fresh_turns, "targets": targets})


def _add_context_turns(turns: DataFrame, n_turns: int) -> DataFrame:
    """Mark all turns fresh and copy each block's last `n_turns` into the next block as context."""
    is_block_tail = pmod("turn", lit(1 << BLOCK_BITS)) >= (1 << BLOCK_BITS) - n_turns
    kinds = when(is_block_tail, lit([FRESH, CONTEXT])).otherwise(lit([FRESH]))
    block = col("block") + (col("kind") == CONTEXT).cast("long")
    return turns.withColumn("kind", explode(kinds)).withColumn("block", block)


def _build_block_headers(turns: DataFrame) -> DataFrame:
    """Build one header row per block of each split conversation.

    Headers after the first block hold a copy of the system turn, if there is one.
    """
    by_conversation = Window.partitionBy("conv_id")
    blocks = checkpoint(
        turns.select("conv_id", "block")
        .distinct()
        .withColumn("is_later", col("block") > F.min("block").over(by_conversation))
        .withColumn("is_split", count("*").over(by_conversation) > 1)
        .filter("is_split")
    )
    first_blocks = broadcast_if_small(blocks.filter("NOT is_later"))
    system_turns = (
        null_safe_join(turns, first_blocks, ["conv_id", "block"], "left_semi")
        .groupBy("conv_id")
        .agg(F.min(struct("turn", "role", "text", "tokens")).alias("opening"))
        .select("conv_id", "opening.*", lit(True).alias("is_later"))
        .filter("role = 'system'")
    )
    headers = null_safe_join(blocks, system_turns, ["conv_id", "is_later"], "left")
    return headers.fillna({"tokens": 0}).withColumn("kind", lit(HEADER))


def _add_turn_positions(
    block_rows: DataFrame, template: ChatTemplate, history_tokens: int
) -> DataFrame:
    """Return fresh turns with token and character offsets, `system` turn and `recent` history."""
    by_block = Window.partitionBy("conv_id", "block")
    cumulative = by_block.orderBy("kind", "turn", "role", "text", "tokens").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_start = by_block.orderBy("start")
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    role_header = concat(lit(template.start), role, lit(template.separator))
    turn = struct("start", "tokens", "marked")
    is_system = expr(
        f"role = 'system' AND start = 0 AND (kind = {HEADER} OR NOT is_later)"
    )
    return (
        block_rows.withColumns(
            {
                "start": F.sum("tokens").over(cumulative) - col("tokens"),
                "is_split": count("is_split").over(cumulative) > 0,
                "is_later": count_if("is_later").over(cumulative) > 0,
            }
        )
        .filter("tokens > 0")
        .withColumn("marked", concat(role_header, text, lit(template.end)))
        .select(
            *("conv_id", "block", "is_split", "kind", "start", "tokens", "marked"),
            when(col("role") == "assistant", length(text)).alias("target_chars"),
            when(is_system, turn).alias("system"),
        )
        .withColumns(
            {
                "end_char": F.sum(length("marked")).over(by_start),
                "system": first("system").over(by_start),
                "recent": collect_list(turn).over(
                    by_start.rangeBetween(-history_tokens, 0)
                ),
            }
        )
        .filter(col("kind") == FRESH)
    )


def _build_windows(
    turns: DataFrame, template: ChatTemplate, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Group turns into windows and prepend each window's context.

    Sliding frames of `frame_size` tokens cover each block and overlap by `history_tokens`. A turn
    is fresh in the first frame that contains its end. If it starts before that frame, it gets a
    separate window.
    """
    start = col("start")
    end = col("start") + col("tokens")
    system_tokens = coalesce("system.tokens", lit(0))
    frame_size = greatest(max_tokens - system_tokens, lit(max_tokens // 2))
    stride = frame_size - history_tokens
    frame_index = greatest(ceil((end - system_tokens - frame_size) / stride), lit(0))
    starts_before_frame = (frame_index > 0) & (
        start < system_tokens + frame_index * stride
    )
    target = when(isnotnull("target_chars"), struct("end_char", "target_chars"))
    windows = turns.groupBy(
        "conv_id", "block", "is_split", frame_index, starts_before_frame
    ).agg(
        F.min(start).alias("position"),
        F.max(end).alias("end"),
        F.max("end_char").alias("end_char"),
        first("system").alias("system"),
        min_by("recent", start).alias("recent"),
        sort_array(collect_list(struct("start", "tokens", "marked"))).alias("fresh"),
        sort_array(collect_list(target)).alias("targets"),
    )

    min_start = greatest(col("end") - frame_size, system_tokens)
    position = col("position")
    window_turns = concat(
        F.filter(array("system"), lambda turn: turn["start"] < position),
        F.filter("recent", lambda turn: turn["start"].between(min_start, position - 1)),
        "fresh",
    )
    # Convert code point offsets from block-relative to window-relative by aligning the end of the
    # window with the end of its last fresh turn.
    char_offset = length("text") - col("end_char") - len(template.end)

    def to_loss_span(target: Column) -> Column:
        start = col("shift") + target["end_char"] - target["target_chars"]
        return struct(
            start.cast("int").alias("start"), target["target_chars"].alias("length")
        )

    n_tokens = aggregate("shown.tokens", lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        windows.withColumn("shown", window_turns)
        .withColumns({"text": array_join("shown.marked", ""), "n_tokens": n_tokens})
        .withColumn("shift", char_offset)
        .select(
            *("conv_id", "block", "position", "is_split", "text", "n_tokens"),
            (col("n_tokens") > max_tokens).alias("over_budget"),
            (size("shown") - size("fresh")).alias("n_repeated"),
            transform("targets", to_loss_span).alias("loss_spans"),
        )
    )
