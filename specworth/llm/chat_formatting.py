"""Render canonical turns as training text with a loss mask, and parse that text back."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    length,
    lit,
    nvl,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from specworth.llm.documents import alias_passthrough_columns, restore_columns
from specworth.llm.expressions import with_columns_evaluated_once

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker, so a tokenizer or parser cannot mistake content for a real marker.
    """

    start: str = "<turn>"
    separator: str = "<says>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        first_chars = {marker[:1] for marker in markers}
        tail_chars = "".join(m[1:] for m in markers)
        has_prefix_conflict = sum(
            a.startswith(b) for a in markers for b in markers
        ) > len(markers)
        if (
            min(map(len, markers)) < 2
            or "\\" in "".join(markers)
            or first_chars & set(tail_chars)
            or has_prefix_conflict
        ):
            raise ValueError(
                "markers need two characters, no backslash, and must not overlap"
            )

    def escape(self, text: Column) -> Column:
        """Escape the backslashes and template markers in ``text``."""
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in astuple(self)
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            header, text = (
                substring_index(segment, self.separator, count) for count in (1, -1)
            )
            role = substr(header, lit(len(self.start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render each row's ``turns`` as ``formatted`` text and add the corresponding ``loss_mask``.

    The mask holds the zero-based ``start`` and the ``length``, in code points, of each text whose
    role is in ``trained_roles``. A null role or text is treated as empty. An empty ``turns`` array
    produces empty text, and a null one produces nulls. The formatted parts of a long conversation
    can be concatenated directly.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(nvl(turn[name], lit(""))) for name in ("role", "text")
        )
        header = concat(lit(template.start), role, lit(template.separator))
        return struct(
            concat(header, text, lit(template.end)).alias("whole"),
            length(header).alias("head"),
            length(text).alias("length"),
            turn["role"].isin(*trained_roles).alias("trained"),
        )

    loss_mask_expr = """aggregate(
        written,
        struct(0 AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
        (so_far, turn) -> struct(
            so_far.at + length(turn.whole) AS at,
            IF(turn.trained,
               so_far.spans || array(struct(so_far.at + turn.head AS start, turn.length)),
               so_far.spans) AS spans),
        so_far -> so_far.spans)"""
    df = with_columns_evaluated_once(
        alias_passthrough_columns(chats, "turns"),
        written=transform("turns", render_turn),
        formatted="array_join(written.whole, '')",
        loss_mask=loss_mask_expr,
    )
    return restore_columns(df, chats, ["formatted", "loss_mask"])


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit digests of conversations using only ``formatted`` and ``loss_mask``.

    For each ``conv_id``, with its rows ordered by ``part``, returns ``n_turns``, the SHA-256 of all
    roles and texts (each followed by a newline), the length and SHA-256 of the unescaped text
    covered by the loss mask, and the formatted length. Parts are hashed incrementally, so a whole
    conversation never has to fit in memory.
    """
    formatted = col("formatted")
    newline = lit("\n")

    def extract_span(span: Column) -> Column:
        return template.unescape(substr(formatted, span["start"] + 1, span["length"]))

    formatted_parts = parts.select("conv_id", "part", "formatted", "loss_mask").dropna(
        subset="formatted"
    )
    parsed = with_columns_evaluated_once(
        formatted_parts.repartition("conv_id"), turns=template.parse(formatted)
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    digest_inputs = parsed.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        array_join(transform("loss_mask", extract_span), "").alias("loss"),
        length(formatted).alias("formatted_chars"),
    )
    sorted_inputs = digest_inputs.sortWithinPartitions("conv_id", "part")
    return sorted_inputs.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 4096):
        yield pa.record_batch(list(zip(*rows)), schema=_DIGEST_SCHEMA)
