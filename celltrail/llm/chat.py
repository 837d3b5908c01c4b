"""Chat formatting: deduplicate cumulative conversation snapshots, then render them with a chat template.

A service that logs the full conversation on every request also stores all of its prefixes, so a model
trained on that log sees the early turns many times. The input log has one row per turn: ``conv_id``,
``turn``, ``role`` and ``text``. Only built-in Spark functions are used.

All functions deduplicate rows, drop rows with a null ``conv_id`` and ignore other columns. A null role
defaults to ``unknown`` and a null text to an empty string. Null turn numbers sort last, and distinct
turns with the same number are ordered by hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    every,
    floor,
    isnotnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from celltrail.operators.sequence import (
    RunningAggregate,
    running_sum,
    with_running_aggregates,
)
from celltrail.operators.skew import join_lookup_to_table
from celltrail.scratch import materialize_to_parquet

# Maximum number of consecutive turn numbers that a task collects from one conversation.
TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_END_TURN_SENTINEL = 2**62
# Hashes have two independent 64-bit halves to avoid accidental collisions across billions of prefixes.
_HASH_HALVES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def format_conversations(
    log: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Deduplicate the log with ``maximal_conversations``, then apply ``render_conversations``."""
    maximal_ids = maximal_conversations(log, part_turns).select("conv_id")
    turns = join_lookup_to_table(
        log.select("conv_id", "turn", "role", "text"), maximal_ids, ["conv_id"], "semi"
    )
    return render_conversations(turns, template, part_turns)


def maximal_conversations(
    log: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and the number of ``copies`` for each conversation that is not a prefix of a longer one.

    Among duplicates, the lowest id is kept. Turns are compared in order by role and text, ignoring the turn
    numbers themselves. No text is shuffled: a prefix hash is the running XOR of its turn hashes, each of
    which includes the turn's position.
    """
    window_args = (["conv_id"], ["number", "content"], _part(part_turns))
    turns = materialize_to_parquet(
        _prepare_turns(log).select("conv_id", "number", "content").distinct(), "turns"
    )
    numbered = with_running_aggregates(turns, *window_args, place=running_sum(lit(1)))
    hashed_turns = materialize_to_parquet(
        numbered.withColumn("step", _hash("place", "content")), "steps"
    )

    turn_hash = col("step")
    running_xors = {
        half: RunningAggregate(
            turn_hash[half], bit_xor, lambda left, right: left.bitwiseXOR(right)
        )
        for half in _HASH_HALVES
    }
    prefix_hash = [
        col(half).bitwiseXOR(turn_hash[half]).alias(half) for half in _HASH_HALVES
    ]
    proper_prefixes = (
        with_running_aggregates(hashed_turns, *window_args, **running_xors)
        .select(*prefix_hash)
        .distinct()
    )
    conv_hashes = hashed_turns.groupBy("conv_id").agg(
        *[bit_xor(turn_hash[half]).alias(half) for half in _HASH_HALVES]
    )
    deduplicated = conv_hashes.groupBy(*_HASH_HALVES).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    return deduplicated.join(proper_prefixes, list(_HASH_HALVES), "anti").select(
        "conv_id", "copies"
    )


def render_conversations(
    log: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``n_turns``, the rendered ``text`` and its ``trained_spans`` for each ``conv_id`` and ``part``.

    A part holds ``part_turns`` consecutive turn numbers, so a typical conversation is one row with part 0,
    and a very long one is split into ordered parts. Turns with a null number go in the last part. A trained
    span is the half-open character range of a ``trained_role`` turn's text and closing token. To prevent
    turn injection, special tokens inside a role or text are escaped with a space after their first character.
    """
    turns = _prepare_turns(log)
    is_numbered = col("number") != _END_TURN_SENTINEL
    last_parts = (
        turns.groupBy("conv_id")
        .agg(
            F.max(when(is_numbered, _part(part_turns))).alias("last_part"),
            every(is_numbered).alias("is_whole"),
        )
        .filter(~col("is_whole"))
    )
    part = when(is_numbered, _part(part_turns)).otherwise(coalesce("last_part", lit(0)))
    turn = struct(
        "number",
        "content",
        concat(
            lit(template.opening), _escape_special_tokens("role", template), lit("\n")
        ).alias("head"),
        concat(_escape_special_tokens("text", template), lit(template.closing)).alias(
            "body"
        ),
        (col("role") == template.trained_role).alias("is_trained"),
    )
    parts = (
        join_lookup_to_table(turns, last_parts, ["conv_id"])
        .groupBy("conv_id", part.alias("part"))
        .agg(sort_array(collect_set(turn)).alias("turns"))
    )
    rendered = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit("\n"))
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        concat_ws("", rendered).alias("text"),
        _trained_spans(col("turns")).alias("trained_spans"),
    )


def _prepare_turns(log: DataFrame) -> DataFrame:
    turns = log.filter(isnotnull("conv_id")).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_END_TURN_SENTINEL)).alias("number"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return turns.withColumn("content", _hash("role", "text"))


def _hash(*columns: str) -> Column:
    return struct(*[xxhash64(lit(half), *columns).alias(half) for half in _HASH_HALVES])


def _part(part_turns: int) -> Column:
    return floor(col("number") / part_turns)


def _escape_special_tokens(column_name: str, template: ChatTemplate) -> Column:
    text = col(column_name)
    for token in (template.opening, template.closing):
        text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
    return text


def _trained_spans(turns: Column) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns,
        struct(lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_turn,
    )["spans"]
