"""Formatting pairs of a chosen and a rejected conversation for preference training, in built-in functions only."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.numbering import with_position_in_group
from ordermill.operators.skew import salted_lookup
from ordermill.storage import Scratch

SIDES = ("chosen", "rejected")
LOSS_MASK_TYPE = "array<struct<start: int, end: int>>"


class ChatTemplate(NamedTuple):
    """A turn reads ``before_role + role + after_role + text + end_of_turn + separator``; the default is ChatML."""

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
    """Render the longest common turn prefix of each pair once, as the prompt, and the rest as two masked completions.

    ``turns`` has ``conv_id``, ``side``, ``turn`` (giving the order), ``role`` and ``text``. The side is 'chosen' or
    'rejected'; a turn with a null side belongs to both, and one with any other side to neither. Turns are equal if
    role and text are. The result has ``conv_id``, ``shared_turns``, ``prompt``, and per side the completion
    (``chosen``, ``rejected``) and its mask (``chosen_mask``, ``rejected_mask``). A mask lists the spans to train
    on, in code points, end exclusive: the text and end marker of the trained role's turns. Prompt plus completion
    is the whole conversation. A pair is ``usable`` if both sides have something to train on.

    No conversation is gathered whole: every ``turns_per_part`` turns of each side make a row of their own, numbered
    by ``part`` out of ``parts``, whatever gaps or ties the turn numbers have. The texts of a longer pair are those
    of its parts, concatenated in order.

    A null text is empty, a null role is ``unknown``, a null turn comes first, and a row without an id belongs to no
    conversation. Repeated rows count once, and different rows with one turn number all stay, ordered by role and
    text. If one side is missing, equal to the other or a prefix of it, its completion is empty. Texts are never
    cut, other columns are ignored, and an empty table gives an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    pairs = _compare_sides(
        _collect_turns_by_side(_assign_sections(turns, turns_per_part)), template
    )
    conversation = Window.partitionBy("key.conv_id")
    in_order = conversation.orderBy("key.section")
    diverged_before = F.max("diverges").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    outline = pairs.drop(*SIDES).withColumn(
        "shared_turns", F.when(diverged_before, 0).otherwise(F.col("agreeing"))
    )
    trains = (
        F.max(F.col(f"last_trained_{side}") > F.col("shared_turns")).over(conversation)
        for side in SIDES
    )
    outline = outline.select(
        "key",
        (F.row_number().over(in_order) - 1).alias("part"),
        F.count("*").over(conversation).alias("parts"),
        "shared_turns",
        F.least(*trains).alias("usable"),
    )

    completions = {
        side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in SIDES
    }
    return pairs.join(outline, "key").select(
        "key.conv_id",
        "part",
        "parts",
        "shared_turns",
        _render_turns(F.slice("chosen", 1, F.col("shared_turns")), template).alias(
            "prompt"
        ),
        *(
            _render_turns(turns, template).alias(side)
            for side, turns in completions.items()
        ),
        *(
            _mask(turns, template).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
        "usable",
    )


def _assign_sections(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """The turns with the ``section`` that their position falls into. Only long conversations need to be counted off."""
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    text = F.coalesce("text", F.lit("")).alias("text")
    number = F.col("turn").cast("long").alias("number")
    message = F.struct(role, text).alias("message")
    rows = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id", "side", number, message, F.lit(0).alias("section")
    )
    scratch = Scratch(turns.sparkSession)
    long_ids = scratch.store(
        rows.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    if long_ids.isEmpty():
        return rows

    short, long = (
        salted_lookup(rows, long_ids, "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    sided = long.withColumn(
        "side", F.explode(F.filter(F.lit(list(SIDES)), _is_on_side))
    ).distinct()
    placed = with_position_in_group(
        sided, ["conv_id", "side"], ["number", "message"], scratch
    )
    section = F.floor((F.col("position") - 1) / turns_per_part)
    return short.unionByName(placed.withColumn("section", section).drop("position"))


def _is_on_side(side: Column) -> Column:
    return F.coalesce("side", side) == side


def _collect_turns_by_side(turns: DataFrame) -> DataFrame:
    """Per conversation and section, the ordered turns of each side."""
    of_side = {
        side: F.collect_set(
            F.when(_is_on_side(F.lit(side)), F.struct("number", "message"))
        )
        for side in SIDES
    }
    messages = (
        F.sort_array(of_side[side]).getField("message").alias(side) for side in SIDES
    )
    return turns.groupBy(F.struct("conv_id", "section").alias("key")).agg(*messages)


def _compare_sides(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add how many leading turns agree, whether any differ, and the position of each side's last trained turn."""
    first_difference = F.array_position(
        F.zip_with(*SIDES, lambda one, other: one.eqNullSafe(other)), False
    )
    agreeing = (
        F.when(first_difference > 0, first_difference - 1)
        .otherwise(F.size("chosen"))
        .cast("int")
    )

    def last_trained(side: str) -> Column:
        positions = F.transform(
            side, lambda turn, at: F.when(turn["role"] == template.trained_role, at + 1)
        )
        return F.coalesce(F.array_max(positions), F.lit(0)).alias(
            f"last_trained_{side}"
        )

    diverges = (first_difference > 0).alias("diverges")
    return pairs.select(
        "*", agreeing.alias("agreeing"), diverges, *map(last_trained, SIDES)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    opening = F.lit(template.before_role)
    middle = F.lit(template.after_role)
    closing = F.lit(template.end_of_turn + template.separator)
    rendered = F.transform(
        turns,
        lambda turn: F.concat(opening, turn["role"], middle, turn["text"], closing),
    )
    return F.array_join(rendered, "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = (
            state["at"]
            + F.length(turn["role"])
            + len(template.before_role + template.after_role)
        )
        end = start + F.length(turn["text"]) + len(template.end_of_turn)
        longer = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, longer).otherwise(
            state["spans"]
        )
        return F.struct(
            (end + len(template.separator)).alias("at"), spans.alias("spans")
        )

    nothing = F.struct(
        F.lit(0).alias("at"), F.array().cast(LOSS_MASK_TYPE).alias("spans")
    )
    return F.aggregate(turns, nothing, advance, lambda state: state["spans"])
