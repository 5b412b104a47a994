"""Render logged conversations for training, once each, with built-in functions only.

A service that logs the whole history with every request leaves a trail of snapshots, each a prefix
of the next. Only the longest is worth keeping.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.sources.scratch import materialize

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

_PART_KEY = ["conv_id", "part"]
# The two halves of a 128-bit rolling hash.
_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """The text around each turn's role and content, and whose turns are learned. ChatML here."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that are no prefix of a longer one; of equal ones, the least id.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turn
    numbers only give the order, so conversations compare by their roles and whole texts.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``, the ``start`` and
    ``end`` in code points of what the trained roles say, with its end marker. A conversation is one
    row, part 0, unless its turn numbers reach ``turns_per_part``. It then goes on in further parts,
    whose texts add up to the whole, so that no task or row has to hold an endless conversation.

    A null text is empty, a null role is ``UNKNOWN_ROLE``, and a null turn opens part 0. Rows
    without a ``conv_id`` belong to no conversation. A repeated row counts once. Different rows
    with one turn number all stay, ordered by role and digest. An empty table gives no rows.
    """
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.expr(f"coalesce(turn, 0) div {turns_per_part}").alias("part"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    digests = rows.select(
        *_PART_KEY, "turn", "role", _hash_text().alias("digest")
    ).distinct()
    kept = _get_non_prefix_parts(
        materialize(_compute_prefix_hashes(materialize(digests, "turns")), "prefixes")
    )
    said = F.collect_set(F.struct("turn", "role", _hash_text().alias("digest"), "text"))
    parts = rows.groupBy(*_PART_KEY).agg(F.sort_array(said).alias("turns"))
    return _render_parts(parts.join(kept, _PART_KEY), template)


def _hash_text() -> Column:
    return F.unhex(F.sha2("text", 256))


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn, the hash of everything ``before`` it, and the ``step`` that rolls the turn in."""
    placed = _accumulate(turns, {"position": F.lit(1)}, F.sum, lambda a, b: a + b)
    steps = {
        half: F.xxhash64(F.lit(half), "position", "role", "digest")
        for half in _HASH_COLUMNS
    }
    hashed = _accumulate(placed, steps, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    step = F.struct(*(value.alias(half) for half, value in steps.items()))
    return hashed.select(
        *_PART_KEY, F.struct(*_HASH_COLUMNS).alias("before"), step.alias("step")
    )


def _accumulate(
    turns: DataFrame,
    values: Mapping[str, Column],
    total: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Total each value over all earlier turns: those of its own part, and the earlier parts."""
    earlier = (Window.unboundedPreceding, -1)
    in_part = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "role", "digest")
        .rowsBetween(*earlier)
    )
    over_parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(*earlier)
    parts = turns.groupBy(*_PART_KEY).agg(
        *(total(value).alias(name) for name, value in values.items())
    )
    carried = parts.withColumns(
        {name: total(F.col(name)).over(over_parts) for name in values}
    )
    totals = {
        name: combine(F.zeroifnull(name), F.zeroifnull(total(value).over(in_part)))
        for name, value in values.items()
    }
    return turns.join(carried, _PART_KEY).withColumns(totals)


def _get_non_prefix_parts(hashed: DataFrame) -> DataFrame:
    whole = F.struct(*(F.bit_xor(f"step.{half}").alias(half) for half in _HASH_COLUMNS))
    conversations = hashed.groupBy("conv_id").agg(whole.alias("hash"))
    distinct = conversations.groupBy("hash").agg(F.min("conv_id").alias("conv_id"))
    proper_prefixes = hashed.select(F.col("before").alias("hash")).distinct()
    maximal = distinct.join(proper_prefixes, "hash", "left_anti")
    return hashed.select(*_PART_KEY).distinct().join(maximal, "conv_id", "left_semi")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = parts.select(*_PART_KEY, F.posexplode("turns").alias("index", "said"))
    content = F.concat("said.text", F.lit(template.after_text))
    text = F.concat(
        F.lit(template.before_role), "said.role", F.lit(template.after_role), content
    )
    end = F.sum(F.length(text)).over(Window.partitionBy(*_PART_KEY).orderBy("index"))
    span = F.struct((end - F.length(content)).alias("start"), end.alias("end"))
    rendered = turns.select(
        *_PART_KEY,
        F.struct("index", text.alias("text")).alias("turn"),
        F.when(F.col("said.role").isin(*template.trained_roles), span).alias("span"),
    )
    return rendered.groupBy(*_PART_KEY).agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list("turn"))["text"], "").alias("text"),
        F.sort_array(F.collect_list("span")).alias("trained_spans"),
    )
