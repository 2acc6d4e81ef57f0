"""Preference pairs for DPO-style training, in built-in expressions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.columns import to_sql_literal, require_columns
from shelfgap.operators.ordered import OrderedGroups, count_preceding
from shelfgap.operators.skew import small_lookup_join
from shelfgap.sources.workspace import materialise

SIDES = ("chosen", "rejected")
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before_role + role + after_role + text + end_of_turn + separator``; ChatML here.

    The loss covers the text and ``end_of_turn`` of the turns of ``trained_role``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render ``turns(conv_id, side, turn, role, text)`` as a prompt and two masked completions.

    ``side`` is ``chosen`` or ``rejected``. Their longest common prefix of (role, text), in ``turn``
    order, is rendered once as ``prompt``, which is never trained on. The rest of each side is its
    completion, and ``<side>_mask`` lists the ranges of characters there that carry loss. ``usable``
    says that both completions have some, which they do not if the sides are equal or one is absent.

    A pair is one row, with ``part`` 0. Only one with more than ``turns_per_part`` different turns
    continues in further rows, whose texts join up in ``part`` order, so no conversation has to fit
    in one task. Texts of any length stay whole.

    A null text is empty, a null role is ``unknown`` and a null turn comes first. Repeated rows
    count once; different rows with one turn number are ordered by role, then by a hash. A row
    without a ``conv_id`` or a valid ``side`` belongs to no pair. Other columns are ignored, and an
    empty table gives no rows.
    """
    require_columns(turns, ["conv_id", "side", "turn", "role", "text"], "turns")
    messages = turns.filter(
        F.col("conv_id").isNotNull() & F.col("side").isin(*SIDES)
    ).selectExpr(
        "conv_id",
        "side",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    messages = _assign_parts(
        messages.withColumn("draw", F.xxhash64("text")), turns_per_part
    )
    trained = f"message -> message.role = {to_sql_literal(template.trained_role)}"
    return (
        _collect_messages_by_side(messages, "text")
        .join(
            _count_prompt_turns(
                _collect_messages_by_side(messages, "md5(text)"), trained
            ),
            _PART_KEY,
        )
        .withColumn("prompt", F.expr("slice(chosen, 1, n_prompt_turns)"))
        .withColumns({side: _slice_completion(side) for side in SIDES})
        .select(
            *_PART_KEY,
            "n_prompt_turns",
            *[
                _render_messages(name, template).alias(name)
                for name in ("prompt", *SIDES)
            ],
            *[_build_loss_mask(side, template).alias(f"{side}_mask") for side in SIDES],
            "usable",
        )
    )


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``. Ranks are worked out on hashes; only those past the first part join back."""
    order = ["turn", "role", "draw"]
    keyed = messages.withColumn("message_key", F.xxhash64(*order))
    once = keyed.select("conv_id", "message_key", *order).distinct()
    ranked = OrderedGroups(["conv_id"], order, keyed).with_columns(
        once, rank=count_preceding()
    )
    later = ranked.selectExpr(
        "conv_id", "message_key", f"rank DIV {turns_per_part} AS part"
    )
    later = materialise(later.filter("part > 0"), "later-turns")
    placed = small_lookup_join(
        keyed, later, ["conv_id", "message_key"], "left", salt_by=["side"]
    )
    return placed.fillna(0, ["part"])


def _collect_messages_by_side(messages: DataFrame, content: str) -> DataFrame:
    """Per part, the sorted messages of each side, with ``content`` standing for their text."""
    message = f"struct(turn, role, draw, {content} AS text)"
    return messages.groupBy(*_PART_KEY).agg(
        *[
            F.expr(
                f"sort_array(collect_set(if(side = '{side}', {message}, NULL)))"
            ).alias(side)
            for side in SIDES
        ]
    )


def _count_prompt_turns(digests: DataFrame, trained: str) -> DataFrame:
    """Per part, how many of its turns are prompt. Only these few numbers meet per conversation."""
    differs = "zip_with(chosen, rejected, (a, b) -> NOT (a.role <=> b.role AND a.text <=> b.text))"
    local = digests.withColumn(
        "fork", F.expr(f"int(array_position({differs}, true))")
    ).selectExpr(
        *_PART_KEY,
        "fork > 0 AS forks",
        "if(fork > 0, fork - 1, size(chosen)) AS n_common",
        *[
            f"size({side}) + 1 - nullif(array_position(reverse(transform({side}, {trained})), true)"
            f", 0) AS last_{side}"
            for side in SIDES
        ],
    )
    pair = Window.partitionBy("conv_id")
    earlier = pair.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    n_prompt_turns = F.when(F.bool_or("forks").over(earlier), 0).otherwise(
        F.col("n_common")
    )
    chosen, rejected = (
        F.expr(f"bool_or((last_{side} > n_prompt_turns) IS TRUE)").over(pair)
        for side in SIDES
    )
    return local.withColumn("n_prompt_turns", n_prompt_turns).select(
        *_PART_KEY, "n_prompt_turns", (chosen & rejected).alias("usable")
    )


def _slice_completion(side: str) -> Column:
    return F.expr(f"slice({side}, n_prompt_turns + 1, size({side}))")


def _render_messages(messages: str, template: ChatTemplate) -> Column:
    def turn(message: Column) -> Column:
        head = [F.lit(template.before_role), message.role, F.lit(template.after_role)]
        return F.concat(
            *head, message.text, F.lit(template.end_of_turn + template.separator)
        )

    return F.array_join(F.transform(messages, turn), "")


def _build_loss_mask(messages: str, template: ChatTemplate) -> Column:
    def advance(state: Column, message: Column) -> Column:
        start = (
            state.at
            + len(template.before_role + template.after_role)
            + F.length(message.role)
        )
        end = start + F.length(message.text) + len(template.end_of_turn)
        with_span = F.array_append(
            state.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.role == template.trained_role, with_span).otherwise(
            state.spans
        )
        return F.struct(
            (end + len(template.separator)).alias("at"), spans.alias("spans")
        )

    empty = F.expr(
        "CAST((0, array()) AS struct<at int, spans array<struct<start int, end int>>>)"
    )
    return F.aggregate(messages, empty, advance, lambda state: state.spans)
