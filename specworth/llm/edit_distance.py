"""Bounded edit distance as a Spark SQL expression, using a banded bit-parallel algorithm.

A distance within the bound can only lie on the diagonals within that bound. Their row-to-row deltas
fit in two integer bit vectors, which a few bitwise operations advance by one character (Hyyrö, "A
Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003).

``within_edits`` supports bounds of any size, but only tests whether the distance is within them.
``may_be_within_edits`` is a prefilter that rejects distant texts at a fraction of that cost.
"""

from specworth.llm.expressions import let

# The band is 2 * bound + 1 bits wide, and adding two bands must not overflow.
MAX_BOUND = 30

# After a mismatch, the texts are expected to realign within this many words of the current offset.
_RESYNC_WINDOW_WORDS = 8

# Commons Lang is bundled with Spark.
_BANDED_METHOD = "'org.apache.commons.lang3.StringUtils', 'getLevenshteinDistance'"


def banded_edit_distance(shorter: str, longer: str, bound: int) -> str:
    """Return SQL for the Levenshtein distance between two texts, in code points.

    The result is exact up to ``bound``, and otherwise some greater number. ``longer`` must have at
    least as many code points as ``shorter``. The common prefix and suffix are trimmed first.
    """
    if not 0 <= bound <= MAX_BOUND:
        raise ValueError(f"the bound must be between 0 and {MAX_BOUND}")

    def trim_and_split(text: str) -> str:
        chars = f"split(substr({text}, head + 1, length({text}) - head - tail), '')"
        return f"array_remove({chars}, '')"

    distance = let(
        "columns",
        trim_and_split(shorter),
        let("rows", trim_and_split(longer), _bit_parallel_distance(bound)),
    )
    trimmed_distance = let(
        "tail",
        _common_affix_length("right", shorter, longer, "letters - head"),
        distance,
    )
    trimmed_distance = let(
        "head",
        _common_affix_length("left", shorter, longer, "letters"),
        trimmed_distance,
    )
    bounded_distance = (
        f"IF(length({longer}) - letters > {bound}, {bound + 1}, {trimmed_distance})"
    )
    return let("letters", f"length({shorter})", bounded_distance)


def _common_affix_length(side: str, a: str, b: str, limit: str) -> str:
    """Return SQL that binary searches for the common prefix or suffix length, up to ``limit``."""
    next_length = "known + shiftleft(1, power)"
    is_match = f"{next_length} <= {limit} AND {side}({a}, {next_length}) = {side}({b}, {next_length})"
    powers = f"sequence(int(log2({limit} + 1)), 0, -1)"
    return f"aggregate({powers}, 0, (known, power) -> IF({is_match}, {next_length}, known))"


def _bit_parallel_distance(bound: int) -> str:
    """Return SQL for the edit distance between the arrays ``columns`` and ``rows``.

    The distance is tracked along the diagonal that ends in the final cell. ``rises`` and ``falls``
    (VP and VN in the paper) mark the rows of the band with a vertical delta of +1 and -1, and
    ``same`` (D0) marks those with a diagonal delta of 0.
    """
    band_mask = 2 ** (2 * bound + 1) - 1
    above_first_row_mask = 2**bound - 1
    match_mask = " | ".join(
        f"IF(letter = get(rows, at + {bit - bound}), {2**bit}L, 0L)"
        for bit in range(2 * bound + 1)
    )
    diagonal_zero = (
        f"((((equal & s.rises) + s.rises) ^ s.rises) | equal | s.falls) & {band_mask}L"
    )
    horizontal_pos = "(s.falls | ~(same | s.rises))"
    horizontal_neg = "(same & s.rises)"
    shifted_diagonal = "shiftright(same, 1)"
    next_state = f"""struct(
        ({horizontal_neg} | ~({shifted_diagonal} | {horizontal_pos})) & {band_mask}L AS rises,
        {shifted_diagonal} & {horizontal_pos} AS falls,
        s.edits + 1 - getbit(same, {bound} + size(rows) - size(columns)) AS edits)"""
    return f"""aggregate(
        transform(columns, (letter, at) -> {match_mask}),
        struct({band_mask - above_first_row_mask}L AS rises, {above_first_row_mask}L AS falls,
               size(rows) - size(columns) AS edits),
        (s, equal) -> IF(s.edits > {bound}, s, {let("same", diagonal_zero, next_state)}),
        s -> s.edits)"""


def code_point_last_bytes(text: str, length: str) -> str:
    """Return SQL for the last UTF-8 byte of each code point, which can be sliced without a scan.

    The edit distance between these bytes is a lower bound on the distance between the texts.
    """
    leading_bytes_pattern = r"r'[\xC0-\xFF](?:[\x80-\xBF](?=[\x80-\xBF]))*'"
    last_bytes = f"encode(regexp_replace(decode(bytes, 'ISO-8859-1'), {leading_bytes_pattern}, ''), 'ISO-8859-1')"
    return let(
        "bytes", f"binary({text})", f"IF(length(bytes) = {length}, bytes, {last_bytes})"
    )


def may_be_within_edits(a: str, b: str, max_edits: str) -> str:
    """Return a SQL prefilter: true for all texts within ``max_edits``, false for most distant ones.

    ``a`` is split into chunks. Each chunk that is missing from ``b`` at every possible shift costs
    at least one edit. Chunks get wider as the shift range grows, to keep chance matches rare.
    """
    search_window = f"substr(b_bytes, greatest(at - back, 0) + 1, {max_edits} + width)"
    is_missing = f"NOT contains({search_window}, substr(a_bytes, at + 1, width))"
    missing_count = (
        f"size(filter(sequence(0, length(a_bytes), width), at -> {is_missing}))"
    )
    missing_count = let(
        "back",
        f"int(({max_edits} + length(a_bytes) - length(b_bytes)) div 2)",
        missing_count,
    )
    missing_count = let("width", f"int(log10({max_edits} + 1)) + 2", missing_count)
    for name, text in (("a_bytes", a), ("b_bytes", b)):
        missing_count = let(
            name, code_point_last_bytes(text, f"length({text})"), missing_count
        )
    return f"({missing_count} <= {max_edits})"


def within_edits(a: str, b: str, max_edits: str, alike: str = "true") -> str:
    """Return SQL that tests exactly whether two texts are at most ``max_edits`` apart.

    Near duplicates mostly match word for word, so the fast path compares only the gaps between
    matching runs. If that fails, everything between the common prefix and suffix is compared.
    Where the ``alike`` condition is false, both shortcuts are skipped and the full texts are used.
    """
    trimmed_texts = (
        f"substr({text}, head + 1, length({text}) - head - tail)" for text in (a, b)
    )
    trimmed_check = let(
        "tail",
        _common_affix_length("right", a, b, "letters - head"),
        _within_band(*trimmed_texts, max_edits),
    )
    trimmed_check = let(
        "head", _common_affix_length("left", a, b, "letters"), trimmed_check
    )
    trimmed_check = let("letters", f"least(length({a}), length({b}))", trimmed_check)
    return f"IF({alike}, {edit_slack(a, b, max_edits)} >= 0 OR {trimmed_check}, {_within_band(a, b, max_edits)})"


def _within_band(a: str, b: str, max_edits: str) -> str:
    """Return SQL that tests whether two texts are within ``max_edits``, using banded Levenshtein.

    Spark's ``levenshtein`` gives the same answer but is several times slower on long texts. It is
    the fallback where Java chars differ from code points: above U+FFFF and in malformed UTF-8.
    """
    return rf"""IF(concat({a}, {b}) RLIKE r'[^\x00-\uFFFC]',
        levenshtein({a}, {b}, {max_edits}),
        int(java_method({_BANDED_METHOD}, {a}, {b}, int({max_edits})))) >= 0"""


def edit_slack(a: str, b: str, max_edits: str) -> str:
    """Return SQL for a lower bound on the unused part of ``max_edits``, or -1 if inconclusive."""
    slack = let("b_words", f"split({b}, ' ')", _word_alignment_slack(max_edits))
    return let("a_words", f"split({a}, ' ')", slack)


def _word_alignment_slack(max_edits: str) -> str:
    """Return SQL for the edit budget left after aligning ``a_words`` with ``b_words``, or -1.

    The alignment is greedy and may not be optimal. ``shift`` is the offset between the last
    matching words, and ``since`` is the start of the current gap, which stays open until two
    consecutive words match again.
    """

    def budget_after_gap(a_start: str, a_end: str, b_end: str) -> str:
        gaps = (
            f"concat_ws(' ', slice({words}, {start} + 1, {end} - ({start})), '')"
            for words, start, end in (
                ("a_words", a_start, a_end),
                ("b_words", f"{a_start} + s.shift", b_end),
            )
        )
        cost = f"levenshtein({', '.join(gaps)}, s.spare)"
        return let("cost", cost, "IF(cost < 0, -1, s.spare - cost)")

    gap_start = "nvl(s.since, at)"
    window_start = f"greatest({gap_start}, at - {_RESYNC_WINDOW_WORDS}) + s.shift"
    window_position = f"int(array_position(slice(b_words, {window_start} + 1, {2 * _RESYNC_WINDOW_WORDS}), a_words[at]))"
    match_index = f"{window_start} + found - 1"
    gap_state = f"""IF(found > 0 AND get(a_words, at + 1) <=> get(b_words, {match_index} + 1),
        struct(int(NULL) AS since, {match_index} - at AS shift, {budget_after_gap(gap_start, "at", match_index)} spare),
        struct({gap_start} AS since, s.shift AS shift, s.spare AS spare))"""
    is_aligned = "s.since IS NULL AND a_words[at] <=> get(b_words, at + s.shift)"
    final_budget = budget_after_gap(
        "nvl(s.since, size(a_words))", "size(a_words)", "size(b_words)"
    )
    return f"""aggregate(
        sequence(0, size(a_words) - 1),
        struct(int(NULL) AS since, 0 AS shift, {max_edits} AS spare),
        (s, at) -> IF({is_aligned} OR s.spare < 0, s, {let("found", window_position, gap_state)}),
        s -> IF(s.spare < 0, -1, {final_budget}))"""
