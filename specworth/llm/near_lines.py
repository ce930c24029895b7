"""Similarity self-join of lines, with an uncapped edit threshold proportional to line length.

The shorter line of a pair is split into more segments than its edit threshold. Each edit changes at
most one segment, so the longer line contains at least the surplus number of segments unchanged,
each near its original position. The longer line probes with one substring per code point,
regardless of the threshold, and pairs that share enough segments are verified in ``line_pairs``.
There are no false negatives.

The probes are many times larger than the text and most of their matches are spurious, so neither is
shuffled. Instead, chunks of text are partitioned by line length and position within the line. Each
task then splits its chunks into substrings, joins them, and filters on the text after each match.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from specworth.distributed.workspace import Materializer
from specworth.llm.edit_distance import code_point_last_bytes
from specworth.llm.expressions import with_columns_evaluated_once
from specworth.llm.line_pairs import verify_pairs

# Growth factor between length bands. Probe lines in the same band share an index.
_BAND_RATIO = 1.1

# Minimum number of positions per cell. A line's probes for one cell are shuffled as a single chunk.
_LEAST_CELL = 32

# Chunks overlap, so bands are processed in several passes to limit disk usage.
_PASSES = 8
_LEAST_PASS_LETTERS = 6_000_000

# Approximate limit on segments in a task's hash table. Larger cells are joined in slices by key.
_TASK_SEGMENTS = 1_500_000

# Lengths of the segment runs that are also checked after a match. Their fragment hashes are packed
# into one long, because reading the text for every match would cost more than the join itself.
_RUNS = (1, 2)
_SCRAP_BITS = 12


class _LengthBand(NamedTuple):
    """Index layout for probe lines of ``shortest`` to ``longest`` code points.

    The index has ``cells`` cells of ``cell`` positions each. ``segments`` is the estimated number
    of segments per cell, and ``width`` is the segment width.
    """

    number: int
    shortest: int
    longest: int
    width: int
    cell: int
    cells: int
    segments: int


def find_near_duplicate_lines(
    lines: DataFrame, chars_per_edit: int, store: Materializer
) -> DataFrame:
    """Return each pair of near-duplicate lines once, as nodes ``a`` and ``b``.

    The threshold is one edit per ``chars_per_edit`` code points of ``a``, which is never longer
    than ``b``. ``lines`` is a materialized table of each distinct ``line`` with its ``length`` and
    a unique numeric ``node``, ideally sorted by length.
    """
    lines = lines.filter(f"length >= {chars_per_edit}").selectExpr(
        "node AS id", "line", "length", f"int(length div {chars_per_edit}) AS edits"
    )
    pairs_per_pass = (
        _find_candidate_pairs(lines, chars_per_edit, bands)
        for bands in _group_bands_into_passes(lines, chars_per_edit)
    )
    pairs = reduce(DataFrame.union, map(store, pairs_per_pass))
    return verify_pairs(pairs, lines, store)


def _band(length: str) -> str:
    return f"int(log({_BAND_RATIO}D, {length}))"


def _explode_reachable_bands() -> str:
    return f"explode(sequence({_band('length')}, {_band('length + edits')}))"


def _build_band(
    band_number: int, indexed_line_count: int, chars_per_edit: int
) -> _LengthBand:
    """Build a band whose segment width gives even its shortest indexed line a surplus segment."""
    min_length = int(_BAND_RATIO**band_number)
    max_length = int(_BAND_RATIO ** (band_number + 1)) + 1
    min_edits = max(min_length // (chars_per_edit + 1), 1)
    width = min_edits * chars_per_edit // (min_edits + 1)
    cell_size = max(min_edits, _LEAST_CELL)
    segments_per_cell = (
        indexed_line_count * min(cell_size + min_edits, max_length) // width
    )
    return _LengthBand(
        band_number,
        min_length,
        max_length,
        width,
        cell_size,
        max_length // cell_size + 1,
        segments_per_cell,
    )


def _group_bands_into_passes(
    lines: DataFrame, chars_per_edit: int
) -> list[list[_LengthBand]]:
    """Group the non-empty bands into passes with roughly equal amounts of text."""
    grouped_by_band = lines.selectExpr(
        "length", f"{_explode_reachable_bands()} AS band"
    ).groupBy("band")
    probe_chars = expr(f"sum(IF(band = {_band('length')}, length, 0)) AS letters")
    band_stats = sorted(
        grouped_by_band.agg(probe_chars, count("*")).filter("letters > 0").collect()
    )
    chars_per_pass = max(
        sum(row.letters for row in band_stats) // _PASSES, _LEAST_PASS_LETTERS
    )
    bands_by_pass = defaultdict(list)
    cumulative_chars = 0
    for band_number, char_count, indexed_line_count in band_stats:
        bands_by_pass[cumulative_chars // chars_per_pass].append(
            _build_band(band_number, indexed_line_count, chars_per_edit)
        )
        cumulative_chars += char_count
    return list(bands_by_pass.values()) or [[_build_band(0, 0, chars_per_edit)]]


def _explode_cells(
    lines: DataFrame, band_expr: str, bands: list[_LengthBand]
) -> DataFrame:
    """Return one row per line and cell, with positions ``low`` to ``high`` and partition ``part``."""
    columns = dict(zip(_LengthBand._fields, zip(*bands)))
    columns["first_part"] = accumulate(columns["cells"], initial=0)

    def build_lookup_expr(name: str) -> str:
        entries = (
            f"{band.number}, {value}" for band, value in zip(bands, columns[name])
        )
        return f"map({', '.join(entries)})[band] AS {name}"

    return (
        with_columns_evaluated_once(
            lines, letters=code_point_last_bytes("line", "length")
        )
        .selectExpr("*", f"{band_expr} AS band")
        .selectExpr("*", *map(build_lookup_expr, columns))
        .filter("number IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, cells - 1)) AS n")
        .selectExpr(
            "*",
            "first_part + n AS part",
            "n * cell AS low",
            "(n + 1) * cell - 1 AS high",
        )
    )


def _hash_substrings(
    cells: DataFrame, first: str, last: str, step: str, bands: list[_LengthBand]
) -> DataFrame:
    """Repartition by cell, then hash the substring at every ``step``-th ``start`` into ``key``.

    ``at`` is the substring's 1-based position within its chunk (``stretch``). ``start`` is a double
    to avoid overflow checks in the filters that run on every match.
    """
    lookahead = f"width + {max(_RUNS)} * (width + 1)"
    chunk_expr = f"substr(letters, first + 1, last - first + {lookahead}) AS stretch"
    return (
        with_columns_evaluated_once(cells, first=f"int({first})", last=f"int({last})")
        .filter("first <= last")
        .selectExpr("part", "id", "length", "width", "first", "last", chunk_expr)
        .repartitionById(sum(band.cells for band in bands), "part")
        .selectExpr("*", *_fragment_bounds())
        .selectExpr("*", f"explode(sequence(1, last - first + 1, {step})) AS at")
        .selectExpr(
            "*", "first - 1D + at AS start", "hash(substr(stretch, at, width)) AS key"
        )
    )


def _build_segment_index(lines: DataFrame, bands: list[_LengthBand]) -> DataFrame:
    """Index each line's segments under every cell they could shift to in a line of the band."""
    min_length_diff = "greatest(shortest - length, 0)"
    max_length_diff = "least(longest - length, edits)"
    max_left_shift = f"(edits - {min_length_diff}) div 2"
    max_right_shift = f"(edits + {max_length_diff}) div 2"
    # A segment's shift relative to either end of the line is at most the segment count on that side.
    last_index = "(length div width - 1)"
    first = f"""greatest((low - {max_right_shift} + width - 1) div width, (low + width) div (width + 1),
        (low - {max_length_diff} - {last_index} + width - 2) div nullif(width - 1, 0))"""
    last = f"""least((high + {max_left_shift}) div width, {last_index}, high div nullif(width - 1, 0),
        (high - {min_length_diff} + {last_index}) div (width + 1))"""
    cells = _explode_cells(lines, _explode_reachable_bands(), bands)
    return _hash_substrings(
        cells, f"{first} * width", f"{last} * width", "width", bands
    )


def _fragment_shifts(run: int) -> list[tuple[int, int]]:
    """Return the (fragment index, shift) combinations to check for a run of segments."""
    return [
        (n, shift)
        for n in range(run + 1)
        for shift in sorted(range(-n, n + 1), key=abs)
    ]


def _fragment_bounds() -> Iterator[str]:
    """Yield SQL for each run's fragment ``size`` and fragment offsets from the start of a match."""
    for run in _RUNS:
        size = f"width * {run} div {run + 1}"
        yield f"int({size}) AS size_{run}"
        for n, shift in _fragment_shifts(run):
            yield f"int(width + {size} * {n} + {shift}) AS skip_{run}_{n}_{n + shift}"


def _pack_into_slot(value: str, run: int, n: int) -> str:
    """Return SQL that shifts the low bits of ``value`` into the slot for a run's fragment ``n``."""
    slot = sum(range(run + 1)) - 1 + n
    return f"shiftleft({value} & {2**_SCRAP_BITS - 1}L, {slot * _SCRAP_BITS})"


def _fragment_hash(run: int, n: int, shift: int = 0) -> str:
    fragment = f"substr(stretch, at + skip_{run}_{n}_{n + shift}, size_{run})"
    return _pack_into_slot(f"hash({fragment})", run, n)


def _next_segments_may_match(run: int) -> str:
    """Return a SQL predicate for whether the next ``run`` segments may be within ``run`` edits.

    If they are, then by the pigeonhole principle some fragment ``n`` of their ``run + 1`` fragments
    is unchanged and shifted by at most ``n``.
    """
    fragment_matches = (
        f"(a_following & {_pack_into_slot('-1', run, n)}) = {_fragment_hash(run, n, shift)}"
        for n, shift in _fragment_shifts(run)
    )
    return " OR ".join([f"a_length - a_start < {run + 1}D * width", *fragment_matches])


def _find_candidate_pairs(
    lines: DataFrame, chars_per_edit: int, bands: list[_LengthBand]
) -> DataFrame:
    """Return (``a_id``, ``b_id``) pairs with enough ``shared`` segments and ``b`` in ``bands``.

    For each ``t`` below the number of surplus segments, consider the last segment ``n`` preceded by
    at least ``n - t`` edits. That segment is unchanged, and edits do not outnumber segments on
    either side of it or in any run of segments following it. Only such matches need to be counted.
    """
    min_length = bands[0].shortest
    max_length = bands[-1].longest
    in_index_range = col("length").between(
        min_length * chars_per_edit // (chars_per_edit + 1), max_length
    )
    segments = _build_segment_index(lines.filter(in_index_range), bands).selectExpr(
        "part",
        "key",
        *(f"{column} AS a_{column}" for column in ("id", "length", "start")),
        f"{' | '.join(_fragment_hash(run, n) for run in _RUNS for n in range(run + 1))} AS a_following",
    )
    probe_lines = lines.filter(col("length").between(min_length, max_length))
    cells = _explode_cells(probe_lines, _band("length"), bands)
    probes = _hash_substrings(cells, "low", "least(high, length - width)", "1", bands)
    # All slices reuse the same shuffle output.
    num_slices = max(band.segments for band in bands) // _TASK_SEGMENTS + 1
    slices = (
        segments.filter(f"{num_slices} = 1 OR pmod(key, {num_slices}) = {n}")
        for n in range(num_slices)
    )
    matches = (
        probes.join(index_slice.hint("shuffle_hash"), ["part", "key"])
        for index_slice in slices
    )
    # A segment's shift relative to either end of the line is at most the edit count on that side.
    start_shift = "abs(start - a_start)"
    end_shift = "abs(length - start - a_length + a_start)"
    surplus_segments = f"a_length div width - a_length div {chars_per_edit}"
    return (
        reduce(DataFrame.union, matches)
        .filter("a_length < length OR (a_length = length AND a_id < id)")
        .filter(f"({start_shift} + {end_shift}) * {chars_per_edit} <= a_length")
        .filter(
            f"{start_shift} * width <= a_start AND ({end_shift} + 1) * width <= a_length - a_start"
        )
        .filter(" AND ".join(f"({_next_segments_may_match(run)})" for run in _RUNS))
        .groupBy("a_id", col("id").alias("b_id"))
        .agg(count("*").alias("shared"), expr(f"min({surplus_segments}) AS spare"))
        .filter("shared >= spare")
        .drop("spare")
    )
