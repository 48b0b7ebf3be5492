"""Turning a log of conversations into training text, without the snapshots that later ones repeat.

A logger that stores the whole history with every reply leaves each conversation once per length.
Every prefix of a conversation's turns gets a rolling hash here. A conversation whose full hash is a
proper prefix of another is dropped by an anti-join, and only the maximal ones are rendered.

The input has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null
first, then by role and by a digest of the text; only their order counts, not their numbers.
Repeated rows are one turn, a null text is empty and a null role is ``UNKNOWN_ROLE``. Rows without a
``conv_id`` belong to no conversation. Everything is done with built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lead,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tripmart.llm.tables import join_on_key, prepare_lookup
from tripmart.operators.numbering import with_running_total
from tripmart.workspace import materialize

UNKNOWN_ROLE = "unknown"

# Conversations are handled in parts of so many turns, so that none has to fit into one task.
TURNS_PER_PART = 4096

# A prefix hash has 128 bits, in two lanes.
HASH_HALVES = ("high", "low")

PART_KEYS = ["conv_id", "part"]
TURN_ORDER = ("turn", "role", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """What stands before a turn's role, between role and text, and after the text."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """The maximal conversations as ``text``, in one row per ``part`` of ``turns_per_part``.

    Of equal conversations the lowest ``conv_id`` stays, and ``copies`` counts them. ``n_turns`` is
    that of the part. ``trained_spans`` are the code points, from ``start`` up to ``end``, of the
    trained role's texts with their closings. A marker of the template inside a role or a text is
    broken by a space, so that no turn can pose as several.
    """
    rows = _assign_parts(_normalize_turns(turns), turns_per_part)
    maximal = _find_maximal_parts(_compute_prefix_hashes(rows, turns_per_part))
    parts = _with_turns(maximal, rows)

    def head(turn: Column) -> Column:
        role = _sanitize_template_markers(turn["role"], template)
        return concat(lit(template.opening), role, lit(template.separator))

    def rendered(turn: Column) -> Column:
        return struct(
            head(turn).alias("head"),
            concat(
                _sanitize_template_markers(turn["text"], template),
                lit(template.closing),
            ).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    whole_turns = transform("turns", lambda turn: concat(turn["head"], turn["body"]))
    return parts.withColumn("turns", transform("turns", rendered)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "copies",
        array_join(whole_turns, "").alias("text"),
        _loss_spans(col("turns")).alias("trained_spans"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    rows = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return _with_digest(rows)


def _with_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumn("digest", unhex(sha2("text", 256)))


def _assign_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``. Only the turns of long conversations are ranked, across tasks."""
    sizes = rows.groupBy("conv_id").count()
    long_ones = prepare_lookup(sizes.where(col("count") > turns_per_part))
    if long_ones.isEmpty():
        return rows.withColumn("part", lit(0).cast("long"))
    of_long = rows.join(long_ones, "conv_id", "left_semi").distinct()
    ranked = with_running_total(of_long, TURN_ORDER, lit(1), ["conv_id"])
    of_short = rows.join(long_ones, "conv_id", "left_anti").withColumn("part", lit(0))
    return of_short.union(
        ranked.selectExpr(*rows.columns, f"weight_before DIV {turns_per_part}")
    )


def _collect_turns(*further: str) -> Column:
    """Aggregate: a part's distinct ``turns`` in order."""
    return sort_array(collect_set(struct(*TURN_ORDER, *further))).alias("turns")


def _compute_prefix_hashes(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """For each turn the hash of its conversation up to it, and whether that ``is_whole``.

    The hash is the running exclusive-or of the turns' hashes, each keyed by its position. So it
    rolls over a part's turns, and over the parts' totals, and never over all turns in one task.
    """
    position = col("part") * turns_per_part + col("place")
    own = {
        lane: xxhash64(lit(lane), position, "turn.role", "turn.digest")
        for lane in HASH_HALVES
    }
    so_far = Window.partitionBy(PART_KEYS).orderBy("place")
    within_parts = materialize(
        rows.groupBy(PART_KEYS)
        .agg(_collect_turns())
        .select(
            *PART_KEYS,
            size("turns").alias("size"),
            posexplode("turns").alias("place", "turn"),
        )
        .withColumns({lane: bit_xor(own[lane]).over(so_far) for lane in HASH_HALVES})
        .select(
            *PART_KEYS,
            *HASH_HALVES,
            (col("place") == col("size") - 1).alias("ends_part"),
        )
    )

    parts = Window.partitionBy("conv_id").orderBy("part")
    before = [
        bit_xor(lane).over(parts).bitwiseXOR(col(lane)).alias(lane)
        for lane in HASH_HALVES
    ]
    carried = within_parts.where("ends_part").select(
        *PART_KEYS,
        struct(*before).alias("before"),
        lead("part").over(parts).alias("next_part"),
    )
    return within_parts.join(carried, PART_KEYS).select(
        *PART_KEYS,
        *(
            col(lane).bitwiseXOR(col("before")[lane]).alias(lane)
            for lane in HASH_HALVES
        ),
        "ends_part",
        (col("ends_part") & col("next_part").isNull()).alias("is_whole"),
    )


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """The parts of the conversations that no other continues or repeats, with their ``copies``."""
    continued = prefixes.where(~col("is_whole")).select(*HASH_HALVES).distinct()
    maximal = (
        prefixes.where("is_whole")
        .groupBy(*HASH_HALVES)
        .agg(F.min(struct(*PART_KEYS)).alias("last"), count("*").alias("copies"))
        .join(continued, list(HASH_HALVES), "left_anti")
    )
    parts = explode(sequence(lit(0), "last.part")).alias("part")
    return maximal.select("last.conv_id", parts, "copies")


def _with_turns(maximal: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each part's ``turns``. Snapshots hold most of a log's text, and go before the shuffle."""
    key = struct(*PART_KEYS).alias("key")
    texts = rows.select(key, "turn", "role", "text")
    wanted = maximal.select(key, "copies")
    kept = _with_digest(join_on_key(texts, wanted, "inner"))
    return (
        kept.groupBy("key", "copies")
        .agg(_collect_turns("text"))
        .select("key.*", "copies", "turns")
    )


def _sanitize_template_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.opening.strip(), template.closing.strip()):
        if len(marker) > 1:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _loss_spans(turns: Column) -> Column:
    def step(state: Column, turn: Column) -> Column:
        start = state["end"] + length(turn["head"])
        end = start + length(turn["body"])
        longer = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], longer).otherwise(state["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    none = struct(lit(0), array()).cast(
        "struct<end: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(turns, none, step)["spans"]
