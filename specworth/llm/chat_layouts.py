"""Normalize chat records to canonical turns, detecting their layout by schema fingerprint.

The fingerprint of a JSON record is a hash of its nested field paths, such as ``messages[].role``.
It maps to a ``Layout``, which only declares where the turns are; the conversion runs in Spark.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lit,
    nvl,
    struct,
    transform,
    try_variant_get,
    when,
)

from specworth.distributed.joins import null_safe_join, materialize_lookup
from specworth.distributed.ranking import with_preceding_sum
from specworth.llm.documents import alias_passthrough_columns, restore_columns
from specworth.llm.expressions import with_columns_evaluated_once

_LAYOUT_MATCH_TYPE = pa.struct({"fingerprint": pa.string(), "layout": pa.string()})


def _get_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(nvl(role, lit("")).alias("role"), nvl(text, lit("")).alias("text"))


@dataclass(frozen=True)
class SingleTurn:
    """A single turn with a fixed ``role`` and its text at ``path``.

    Any text at ``addition`` is appended after a blank line. An ``optional`` turn is skipped if its
    text is missing or null.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths that a record must contain."""
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        text = _get_string(record, self.path)
        if self.addition:
            extra_text = _get_string(record, self.addition)
            text = when(
                extra_text != "", concat_ws("\n\n", text, extra_text)
            ).otherwise(text)
        include_turn = text.isNotNull() | lit(not self.optional)
        return array_repeat(_make_turn(lit(self.role), text), include_turn.cast("int"))


@dataclass(frozen=True)
class MessageList:
    """A list of messages at ``path``, each with a ``role`` that is normalized using ``aliases``.

    A message's ``text`` is either a string or a list of parts whose ``text`` fields are joined.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths that a record must contain."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        return transform(_get_array(record, self.path), self._turn_of)

    def _turn_of(self, message: Column) -> Column:
        role = _get_string(message, self.role)
        alias_cases = (
            when(role == alias, name) for alias, name in self.aliases.items()
        )
        parts = transform(
            _get_array(message, self.text), lambda part: _get_string(part, "text")
        )
        text = coalesce(array_join(parts, ""), _get_string(message, self.text))
        return _make_turn(coalesce(*alias_cases, role), text)


@dataclass(frozen=True)
class ExchangeList:
    """A list at ``path`` whose entries each hold several turns, such as a question and answer."""

    path: str
    parts: Sequence[SingleTurn]

    def required_paths(self) -> set[str]:
        """Return the field paths that a record must contain."""
        return {
            f"{self.path}[].{path}"
            for part in self.parts
            for path in part.required_paths()
        }

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        entries = _get_array(record, self.path)
        return flatten(
            transform(entries, lambda entry: _extract_turns(self.parts, entry))
        )


Layout = Sequence[SingleTurn | MessageList | ExchangeList]

_SYSTEM_TURN = SingleTurn("system", "system", optional=True)

# Common layouts of published chat datasets, keyed by name.
LAYOUTS: dict[str, Layout] = {
    "messages": (_SYSTEM_TURN, MessageList("messages", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        MessageList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "exchanges": (
        _SYSTEM_TURN,
        ExchangeList(
            "dialog",
            (SingleTurn("user", "question"), SingleTurn("assistant", "answer")),
        ),
    ),
    "instruction": (
        _SYSTEM_TURN,
        SingleTurn("user", "instruction", "input"),
        SingleTurn("assistant", "output"),
    ),
    "instruction_context": (
        _SYSTEM_TURN,
        SingleTurn("user", "instruction", "context"),
        SingleTurn("assistant", "response"),
    ),
    "prompt": (
        _SYSTEM_TURN,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "completion"),
    ),
    "question": (
        _SYSTEM_TURN,
        SingleTurn("user", "question"),
        SingleTurn("assistant", "answer"),
    ),
}


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` name and canonical ``turns`` of each JSON ``record``.

    Uses the first of ``layouts`` whose required paths are all present; extra fields are ignored.
    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. No rows are
    dropped: a record that matches no layout gets a null layout and null turns, and a null or
    invalid JSON record also gets a null fingerprint.
    """
    paths_by_layout = {
        name: frozenset().union(*(part.required_paths() for part in layout))
        for name, layout in layouts.items()
    }

    @arrow_udf("fingerprint string, layout string")
    def detect_layout(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_layouts(texts.to_pylist(), paths_by_layout), _LAYOUT_MATCH_TYPE
        )

    df = (
        alias_passthrough_columns(records, "record")
        .withColumn("choice", detect_layout("record"))
        .select("*", "choice.*")
    )
    layout_cases = (
        when(col("layout") == name, _extract_turns(layout, col("parsed")))
        for name, layout in layouts.items()
    )
    df = with_columns_evaluated_once(
        df, parsed="try_parse_json(record)", turns=coalesce(*layout_cases)
    )
    return restore_columns(df, records, ["fingerprint", "layout", "turns"])


def collect_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate a table with one row per turn into ``turns`` arrays per ``conv_id`` and ``part``.

    Turns are ordered by ``turn`` (nulls last), then by ``role`` and ``text`` (nulls become empty
    strings). Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.

    Each part holds at most ``turns_per_part`` turns, so a very long conversation never has to fit
    in one row. Parts are assigned by turn number, falling back to row counts for conversations in
    which duplicate or null turn numbers would exceed that limit.
    """
    sort_key = f"nvl(bigint(turn), {2**63 - 1})"
    turns = df.selectExpr(
        "conv_id",
        f"{sort_key} div {turns_per_part} AS part",
        f"struct({sort_key} AS place, nvl(role, '') AS role, nvl(text, '') AS text) AS turn",
    )
    oversized_parts = (
        turns.groupBy("conv_id", "part").count().filter(col("count") > turns_per_part)
    )
    skewed_ids = materialize_lookup(oversized_parts.select("conv_id").distinct())
    if skewed_ids.isEmpty():
        return _aggregate_turns(turns)
    skewed, non_skewed = (
        null_safe_join(turns, skewed_ids, ["conv_id"], how) for how in ("semi", "anti")
    )
    return _aggregate_turns(non_skewed).union(
        _aggregate_turns(_split_by_turn_count(skewed, turns_per_part))
    )


def _aggregate_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = (
        "transform(sort_array(collect_list(turn)), one -> struct(one.role, one.text))"
    )
    return turns.groupBy("conv_id", "part").agg(expr(sorted_turns).alias("turns"))


def _split_by_turn_count(turns: DataFrame, part_size: int) -> DataFrame:
    """Assign a ``part`` to every ``part_size`` rows of a conversation.

    Duplicates are collapsed into one counted row for the shuffle and expanded again afterwards.
    """
    turn_counts = turns.groupBy("conv_id", "turn").agg(count("*").alias("copies"))
    part_expr = f"explode(sequence(previous_total div {part_size}, (total - 1) div {part_size}))"
    copies_in_part = f"least(total, (part + 1) * {part_size}) - greatest(previous_total, part * {part_size})"
    return (
        with_preceding_sum(turn_counts, "copies", ["turn"], ["conv_id"])
        .withColumn("total", expr("previous_total + copies"))
        .withColumn("part", expr(part_expr))
        .repartition("conv_id", "part")
        .selectExpr(
            "conv_id",
            "part",
            f"explode(array_repeat(turn, int({copies_in_part}))) AS turn",
        )
    )


def _extract_turns(layout: Layout, record: Column) -> Column:
    return concat(*(part.turns(record) for part in layout))


def iter_field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """Recursively yield the path of every field in a JSON value; ``[]`` denotes list elements."""
    if isinstance(value, dict):
        for name, child in value.items():
            path = f"{prefix}.{name}" if prefix else name
            yield path
            yield from iter_field_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{prefix}[]")


def _detect_layouts(
    records: Sequence[str | None], paths_by_layout: Mapping[str, frozenset[str]]
) -> Iterator[tuple[str | None, str | None]]:
    """Yield each record's fingerprint and layout name, caching the match per fingerprint."""
    layout_cache: dict[str, str | None] = {}
    for record in records:
        try:
            paths = set(iter_field_paths(json.loads(record or "")))
        except (ValueError, RecursionError):
            yield None, None
            continue
        fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            matches = (
                name for name, required in paths_by_layout.items() if required <= paths
            )
            layout_cache[fingerprint] = next(matches, None)
        yield fingerprint, layout_cache[fingerprint]
