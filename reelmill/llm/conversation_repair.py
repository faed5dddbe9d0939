"""Repair conversations to an optional system turn followed by pairs of user and assistant turns.

Spark sorts the turns, detects faults and applies the edits. Python receives a one-character code per turn
and computes the minimum-cost edits from those codes (see ``repair_agenda``).
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    left,
    lit,
    md5,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.functions.numbers import floor_div
from reelmill.llm.repair_agenda import (
    VALID_ROLE_PAIRS,
    OTHER_ROLE,
    ROLES,
    UNWANTED,
    chain_repairs,
    segment_repairs,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import with_running_total
from reelmill.sources.storage import materialize

SEGMENT_TURNS = 256
FAULT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
# Each multiple of this text size counts as an extra turn when sizing segments.
_TURN_BYTES = 4096
_MAX_CHAINED_SEGMENTS = 256
_CHOICE_KEYS = ["conv_id", "segment", "before", "after"]
_REPAIR_SCHEMA = "before string, after string, cost bigint, audit string"


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows and return one row of ``messages`` per ``segment``.

    A conversation of up to ``segment_turns`` turns is a single segment, flagged ``whole``. A longer one is
    split into segments so that no task holds all of it; its repair is still globally optimal.

    Only the first matching fault is counted per turn: ``blank`` if it is all whitespace, ``duplicate`` if its
    role and text occurred earlier, and ``truncated`` if it does not end a sentence. ``gaps`` counts missing
    turn numbers, and ``illegal`` counts invalid transitions between adjacent role initials. ``audit`` encodes
    the edits: Keep (cost 0), Rerole (3), Delete (4; required for blanks and duplicates) and Insert an empty
    turn (3). Retaining a truncated turn costs 3 more. Ties on ``cost`` are broken by the smallest audit.

    Turns are sorted by number (nulls first), then by role and text. A null role or text becomes a single
    space. Repeated rows count as duplicates, texts are never truncated, and rows with a null ``conv_id``
    are dropped. ``gaps`` is null if it overflows 64 bits.
    """
    if segment_turns < 2:
        raise ValueError("A segment must have room for two turns")
    rows = turns.dropna(subset="conv_id").select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(
            coalesce(col(name).cast("string"), lit(" ")).alias(name)
            for name in ("role", "text")
        ),
    )
    sizes = rows.groupBy("conv_id").agg(F.sum(_weight()).alias("size"))
    long_conversations = materialize(sizes.where(col("size") > segment_turns))
    short_rows, long_rows = (
        lookup_join(
            rows,
            long_conversations.select("conv_id"),
            "conv_id",
            how,
            spread_by=["turn", "text"],
        )
        for how in ("left_anti", "left_semi")
    )
    repaired = _apply_repairs(_repair_short_conversations(short_rows))
    if max_size := long_conversations.agg(F.max("size")).first()[0]:
        repaired = repaired.union(
            _apply_repairs(
                _repair_long_conversations(long_rows, max_size, segment_turns)
            )
        )
    return repaired


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired messages into ``(conv_id, turn, role, text)`` rows, numbered consecutively from 0.

    Inserted turns have empty text, and a conversation with no remaining turns produces no rows. Each segment
    of a long conversation is offset by a running message count, so no single task numbers all its turns.
    """
    partial_segments = segments.where("NOT whole").select(
        "conv_id", "segment", "messages"
    )
    with_offsets = with_running_total(
        partial_segments, ["segment"], size("messages"), ["conv_id"]
    )
    whole_segments = segments.where("whole").select(
        "conv_id", "messages", lit(0).alias("total_before")
    )
    messages = whole_segments.union(
        with_offsets.select(*whole_segments.columns)
    ).select("*", posexplode("messages"))
    return messages.select(
        "conv_id", (col("total_before") + col("pos")).alias("turn"), "col.*"
    )


def build_repair_report(
    segments: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's fault counts, ``cost``, ``audit`` and transcript checksum ``repaired_sha256``.

    The transcript has one ``role:text`` line per message. A ``conv_id`` in ``conversations`` that has no
    segment is reported as an empty conversation. Partial checksums cannot be merged, so the segments of a
    long conversation are streamed through a single task, one at a time.
    """
    lines = transform(
        "messages", lambda message: concat_ws(":", message["role"], message["text"])
    )
    checksum = sha2(array_join(lines, "\n"), 256).alias("repaired_sha256")
    report = segments.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", checksum
    )
    partials = segments.where("NOT whole").select(
        "conv_id", "segment", *COUNT_COLUMNS, "audit", lines.alias("lines")
    )
    sorted_partials = partials.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    report = report.union(
        sorted_partials.mapInArrow(
            _aggregate_segment_reports, report.schema.toNullable()
        )
    )
    if conversations is None:
        return report
    ids = conversations.select(col("conv_id").cast("long")).dropna().distinct()
    empty = ids.join(segments.select("conv_id"), "conv_id", "left_anti")
    return report.union(
        empty.select(
            "conv_id", *[lit(0)] * len(COUNT_COLUMNS), lit(""), sha2(lit(""), 256)
        )
    )


def _aggregate_segment_reports(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        totals, audits, digest, separator = Counter(), [], hashlib.sha256(), ""
        for segment in conv_segments:
            totals.update(
                {
                    name: 2**63 if segment[name] is None else segment[name]
                    for name in COUNT_COLUMNS
                }
            )
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update((separator + "\n".join(segment["lines"])).encode())
                separator = "\n"
        counts = {
            name: pa.array([n if n < 2**63 else None], pa.int64())
            for name, n in totals.items()
        }
        string_columns = {
            "audit": ["".join(audits)],
            "repaired_sha256": [digest.hexdigest()],
        }
        yield pa.record_batch({"conv_id": [conv_id], **counts, **string_columns})


def _weight() -> Column:
    return 1 + floor_div(octet_length("text"), _TURN_BYTES)


def _repair_short_conversations(turns: DataFrame) -> DataFrame:
    """Compute the ``repair`` for each short conversation using a single shuffle."""
    message_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    new_columns = {
        "segment": lit(0).cast("long"),
        "seen": row_number().over(message_window) > 1,
    }
    segments = _build_segments(turns.repartition("conv_id").withColumns(new_columns))
    repair = _segment_repairs_column("pattern", lit(True), lit(True))[0]
    return segments.withColumns({"whole": lit(True), "repair": repair})


def _repair_long_conversations(
    turns: DataFrame, max_size: int, segment_turns: int
) -> DataFrame:
    """Split long conversations into segments and compute each segment's part of the optimal ``repair``."""
    # Use the partition id as a tiebreaker so that even identical rows can span range partitions.
    with_origin = turns.withColumn("origin", spark_partition_id())
    with_offsets = with_running_total(
        with_origin, ["turn", "role", "text", "origin"], _weight(), ["conv_id"]
    )
    message_key = concat_ws(":", "conv_id", md5("role"), sha2("text", 256))
    with_offsets = materialize(with_offsets.withColumn("message", message_key))
    first_offsets = with_offsets.groupBy("message").agg(
        F.min("total_before").alias("first_place")
    )
    offset = col("total_before")
    flagged_turns = lookup_join(
        with_offsets, first_offsets, "message", spread_by=["total_before"]
    ).withColumns(
        {
            "segment": floor_div(offset, segment_turns),
            "seen": offset > col("first_place"),
        }
    )
    boundary_aggs = F.max(offset + _weight()).alias("stop"), F.max("total").alias(
        "total"
    )
    segments = materialize(_build_segments(flagged_turns, *boundary_aggs))

    # Prepend the previous segment's last turn to the outline to count gaps and illegal pairs across boundaries.
    is_last = col("stop") == col("total")
    next_segment = floor_div(col("stop"), segment_turns).alias("segment")
    last_turns = segments.where(~is_last).select(
        "conv_id", next_segment, F.slice("outline", -1, 1).alias("ending")
    )
    segments = segments.join(last_turns, ["conv_id", "segment"], "left").withColumns(
        {
            "outline": coalesce(concat("ending", "outline"), "outline"),
            "repairs": _segment_repairs_column("pattern", col("segment") == 0, is_last),
        }
    )
    segments = materialize(segments)
    candidates = segments.select("conv_id", "segment", inline("repairs"))
    optimal = _select_min_cost_repairs(
        candidates, max_size // segment_turns, min(segment_turns, _MAX_CHAINED_SEGMENTS)
    )
    before, after = col("before"), col("after")
    repair = F.filter(
        "repairs", lambda x: (x["before"] == before) & (x["after"] == after)
    )[0]
    new_columns = {"whole": lit(False), "repair": repair}
    return segments.join(optimal, ["conv_id", "segment"]).withColumns(new_columns)


def _select_min_cost_repairs(
    candidates: DataFrame, last_segment: int, fan_in: int
) -> DataFrame:
    """Select the candidate for each segment that belongs to its conversation's minimum-cost repair.

    Recursively merges ``fan_in`` segments at a time until one segment with a single repair remains.
    """
    if last_segment == 0:
        return candidates.select(*_CHOICE_KEYS)
    parts_ddl = "parts array<struct<segment: bigint, before: string, after: string>>"
    schema = StructType.fromDDL(
        f"conv_id bigint, segment bigint, {_REPAIR_SCHEMA}, {parts_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def merge_repairs(key: tuple[pa.Scalar, ...], repairs: pa.Table) -> pa.Table:
        key_fields = {"conv_id": key[0].as_py(), "segment": key[1].as_py()}
        return pa.Table.from_pylist(
            [key_fields | repair for repair in chain_repairs(repairs.to_pylist())],
            arrow_schema,
        )

    parent_segment = floor_div(col("segment"), fan_in).alias("longer")
    grouped = candidates.select(*_CHOICE_KEYS, "cost", "audit", parent_segment).groupBy(
        "conv_id", "longer"
    )
    merged = materialize(grouped.applyInArrow(merge_repairs, schema))
    optimal = _select_min_cost_repairs(merged, last_segment // fan_in, fan_in)
    return merged.join(optimal, _CHOICE_KEYS, "left_semi").select(
        "conv_id", inline("parts")
    )


def _build_segments(turns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each segment's turns into sorted ``rows``, an ``outline``, a ``pattern`` and fault counts."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    is_truncated = ~last_char.isin(*_SENTENCE_ENDS)
    with_faults = turns.withColumn(
        "fault",
        when(last_char == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(is_truncated, TRUNCATED),
    )
    fault = col("fault")
    initial = left("role", lit(1))
    role = when(initial.isin(*ROLES), initial).otherwise(OTHER_ROLE)
    turn_code = (
        when(fault.isNull(), role)
        .when(fault == TRUNCATED, upper(role))
        .otherwise(UNWANTED)
    )
    encoded = with_faults.withColumns(
        {"place": struct("turn", initial.alias("initial")), "letter": turn_code}
    )
    row = struct("turn", "role", "text", "seen", "place", "letter")
    segments = encoded.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(row)).alias("rows"),
        *(count_if(fault == name).alias(name) for name in FAULT_TYPES),
        *extra_aggs,
    )
    return segments.withColumns(
        {"outline": col("rows.place"), "pattern": array_join("rows.letter", "")}
    )


def _segment_repairs_column(*cols: Column | str) -> Column:
    """Apply ``segment_repairs`` as an Arrow UDF, cached per batch because many conversations share a pattern."""
    schema = StructType.fromDDL(
        f"{_REPAIR_SCHEMA}, sources array<struct<row: int, role: string>>"
    )
    arrow_type = pa.list_(pa.struct(to_arrow_schema(schema)))

    def compute_repairs(
        patterns: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (patterns, is_first, is_last))
        return pa.array(list(map(cache(segment_repairs), *columns)), arrow_type)

    return arrow_udf(compute_repairs, f"array<{schema.simpleString()}>")(*cols)


def _apply_repairs(segments: DataFrame) -> DataFrame:
    """Count the gaps and illegal role transitions in each segment's outline, and apply its ``repair``."""

    def build_message(source: Column) -> Column:
        row = get("rows", source["row"])
        role = coalesce(source["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def is_illegal_transition(initial: Column, index: Column) -> Column:
        return ~concat(get("outline.initial", index - 1), initial).isin(
            *VALID_ROLE_PAIRS
        )

    turn_numbers = array_distinct(array_compact("outline.turn"))
    turn_span = coalesce(
        array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1,
        lit(0),
    )
    return segments.select(
        "conv_id",
        "segment",
        "whole",
        (turn_span - size(turn_numbers)).try_cast("long").alias("gaps"),
        *FAULT_TYPES,
        size(F.filter("outline.initial", is_illegal_transition))
        .cast("long")
        .alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.sources", build_message).alias("messages"),
    )
