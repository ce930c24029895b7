"""Exact and near-duplicate line removal using only built-in Spark functions.

Near duplicates are found with a partition-based similarity join (Li et al., "Pass-Join", 2011). A
line with an edit threshold of ``k`` is indexed by at least ``k + 1`` segments. Any line within that
threshold contains one of them unchanged, near its original position. Candidate pairs are verified
by edit distance. Exact duplicates are aggregated first, so each distinct line is joined only once.

By default ``k`` grows with line length, and ``find_near_duplicate_lines`` performs the join.
Capping ``k`` enables the cheaper join in this module, where each line probes with only a few
substrings and text is fetched only for lines with a key collision. Hot keys are then split by the
rarest substrings of their lines, and the remaining candidates are compared in tiles distributed
across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    first,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from specworth.distributed.graph import connected_components
from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import (
    Materializer,
    scratch_table,
    short_lived_shuffles,
    temporary_tables,
)
from specworth.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from specworth.llm.crowded_segments import refine_hot_keys
from specworth.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    doc_id_from_key,
    select_keyed_texts,
    restore_columns,
)
from specworth.llm.edit_distance import MAX_BOUND, banded_edit_distance
from specworth.llm.expressions import let, with_columns_evaluated_once
from specworth.llm.near_lines import find_near_duplicate_lines

_LINE_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "line_no")
_LINES_SQL = r"split(nvl(text, ''), '\n')"

# Above this many candidates per line, it pays to compute a sketch that prunes most of them.
_SKETCH_THRESHOLD = 16

# Lines are written sorted by length in small Parquet pages, so length filters can skip pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class LineSimilarity:
    """Defines two lines as near duplicates if they are within the shorter line's edit threshold.

    The threshold is one edit per ``chars_per_edit`` code points, so very short lines, which all
    resemble each other, only match exactly. ``max_edits``, if set, caps the threshold.
    """

    max_edits: int | None = None
    chars_per_edit: int = 10

    def __post_init__(self) -> None:
        if self.chars_per_edit < 2:
            raise ValueError("chars_per_edit must be 2 or more")
        upper_bound = min(self.chars_per_edit - 1, MAX_BOUND)
        if self.max_edits is not None and not 1 <= self.max_edits <= upper_bound:
            raise ValueError(
                f"max_edits must be from 1 to {MAX_BOUND}, and below chars_per_edit"
            )

    def edits(self, length: str) -> str:
        """Return SQL for the edit threshold of a line of the given length."""
        uncapped = self._band(length)
        return (
            uncapped
            if self.max_edits is None
            else f"least({uncapped}, {self.max_edits})"
        )

    def keys(self) -> str:
        """Return SQL for a line's distinct probe keys, from the ``line`` and ``length`` columns.

        With an edit threshold of ``k``, the first ``k + 1`` keys are the line's own segments.
        Requires ``max_edits``.
        """
        own_band = self._band("length")
        lower_band = self._band(f"length - {self.max_edits}")
        lower_band_keys = (
            f"IF({lower_band} < {own_band}, {self._keys_in(lower_band)}, array())"
        )
        return f"array_distinct({self._keys_in(own_band)} || {lower_band_keys})"

    def _band(self, length: str) -> str:
        """Return SQL for the length band. Lines in a band share an index and a segment width."""
        return f"int(({length}) div {self.chars_per_edit})"

    def _keys_in(self, band: str) -> str:
        cases = (
            f"WHEN {band} >= {edits} THEN array({', '.join(self._substrings(band, edits))})"
            for edits in range(self.max_edits, 0, -1)
        )
        return f"CASE {' '.join(cases)} ELSE array() END"

    def _substrings(self, band: str, edits: int) -> list[str]:
        """Return SQL for the hash of each segment at each of its possible shifts.

        Some segment ``n`` is unchanged, with at most ``n`` edits before it and the rest after it.
        Its shift relative to the nearer end of the line is at most the number of edits in between.
        """
        width = f"int({band} * {self.chars_per_edit} div {edits + 1})"
        substrings = []
        for shift in sorted(range(-edits, edits + 1), key=abs):
            for n in range(abs(shift), edits - abs(shift) + 1):
                start = f"{n} *" if 2 * n <= edits else f"length - {edits + 1 - n} *"
                segment = f"substr(line, {start} {width} + {shift + 1}, {width})"
                substrings.append(f"xxhash64({band}, {n}, {segment})")
        return substrings


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_lines: int = 512,
    crowd_lines: int = 16_384,
) -> DataFrame:
    """Deduplicate lines, keeping the first of each cluster by ``doc_id`` and line number.

    Lines are split on line feeds and numbered from 0. A cluster is a connected component of exact
    and near duplicates. Blank lines are always kept and belong to no cluster. ``text`` is replaced
    by the remaining lines and is never null. Adds these columns:

    - ``n_lines``, the line count before removal including blank lines, and ``n_removed``.
    - ``n_links``: the number of near-duplicate links from the document's lines to non-identical
      lines anywhere in the corpus.
    - ``removed_lines``: each removed line's ``line_no``, with its cluster representative as
      ``kept_doc_id`` and ``kept_line_no``. A retained line is its own representative.

    When ``max_edits`` is set, segments shared by more than ``crowd_lines`` distinct lines are
    split, and ``tile_lines`` limits how many lines are compared at once. Neither affects the result.
    """
    df = join_findings(
        docs,
        _find_duplicate_lines(
            select_keyed_texts(docs), similarity, tile_lines, crowd_lines
        ),
    )
    # Sorting lines together with removal markers puts each removed line right after its marker.
    merged = """sort_array(
        transform(lines, (line, at) -> struct(at, line))
        || transform(removed_lines, gone -> struct(gone.line_no AS at, string(NULL) AS line)))"""
    is_retained = "one.line IS NOT NULL AND NOT one.at <=> get(merged, n - 1).at"
    retained_lines = let(
        "merged", merged, f"filter(merged, (one, n) -> {is_retained}).line"
    )
    df = df.withColumn("removed_lines", F.expr("nvl(removed_lines, array())"))
    output_exprs = {
        "text": rf"concat_ws('\n', {retained_lines})",
        "n_lines": "bigint(size(lines))",
        "n_removed": "bigint(size(removed_lines))",
        "n_links": "nvl(n_links, 0)",
    }
    df = with_columns_evaluated_once(df, lines=_LINES_SQL)
    df = df.withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
    return restore_columns(df, docs, [*output_exprs, "removed_lines"])


def _find_duplicate_lines(
    texts: DataFrame, similarity: LineSimilarity, tile_lines: int, crowd_lines: int
) -> DataFrame:
    spark = texts.sparkSession
    lines = (
        texts.selectExpr(
            *DOC_KEY_COLUMNS, f"posexplode({_LINES_SQL}) AS (line_no, line)"
        )
        .filter(r"ascii(line) > 32 OR line RLIKE r'\S'")
        .selectExpr(
            "line",
            f"struct({', '.join(_LINE_KEY_COLUMNS)}) AS place",
            *fingerprint(["line"]),
        )
    )
    with short_lived_shuffles(spark), temporary_tables(spark) as store:
        distinct_lines = store(
            _aggregate_distinct_lines(lines, similarity), **_SMALL_PAGE_OPTIONS
        )
        if similarity.max_edits is None:
            nodes = distinct_lines.withColumn("node", col("id"))
            edges = store(
                find_near_duplicate_lines(nodes, similarity.chars_per_edit, store)
            )
        else:
            collisions = store(_find_key_collisions(distinct_lines, similarity))
            entries = _build_index_entries(
                store(_with_line_texts(collisions, texts)),
                similarity,
                crowd_lines,
                store,
            )
            edges = store(_find_similar_pairs(entries, similarity, tile_lines))
            distinct_lines = distinct_lines.withColumn("id", col("node"))
        duplicates = null_safe_join(
            lines.drop("line"),
            _cluster_lines(distinct_lines, edges, store),
            FINGERPRINT_COLUMNS,
        )
        members = duplicates.selectExpr(
            "place.*", "place <> root AS goes", "root", "n_links"
        )
        removal_struct = f"""struct(one.line_no, {doc_id_from_key("one.root.doc_key")} AS kept_doc_id,
                             one.root.line_no AS kept_line_no)"""
        member_struct = struct("line_no", "goes", "root", "n_links")
        grouped_by_doc = members.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS)
        return scratch_table(
            grouped_by_doc.agg(
                sort_array(collect_set(member_struct)).alias("members")
            ).selectExpr(
                *DOC_KEY_COLUMNS,
                f"transform(filter(members, one -> one.goes), one -> {removal_struct}) AS removed_lines",
                "aggregate(members.n_links, 0L, (total, links) -> total + links) AS n_links",
            )
        )


def _aggregate_distinct_lines(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each distinct line's ``copies``, ``length`` and join column (``line`` or ``keys``).

    ``node`` is the position of its first occurrence, and ``id`` is a compact surrogate key for it.
    """
    keyed_lines = with_columns_evaluated_once(lines, length="length(line)")
    join_column = "line"
    if similarity.max_edits is not None:
        keyed_lines = with_columns_evaluated_once(keyed_lines, keys=similarity.keys())
        join_column = "keys"
    distinct_lines = keyed_lines.groupBy("length", *FINGERPRINT_COLUMNS).agg(
        F.expr("min(place) AS node"),
        F.expr("count(*) AS copies"),
        first(join_column).alias(join_column),
    )
    return distinct_lines.sortWithinPartitions("length").withColumn(
        "id", monotonically_increasing_id()
    )


def _find_key_collisions(
    distinct_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each document's candidate lines (``wanted``) with their colliding ``entries``."""
    entries = distinct_lines.selectExpr(
        "node.*", "length", "posexplode(keys) AS (n, key)"
    ).selectExpr(
        *_LINE_KEY_COLUMNS, "key", f"n <= {similarity.edits('length')} AS is_segment"
    )
    key_counts = entries.groupBy("key").agg(
        F.expr("count_if(is_segment) AS segments"), F.expr("count(*) AS probes")
    )
    return (
        null_safe_join(
            entries, key_counts.filter("segments > 0 AND probes > 1"), ["key"]
        )
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(
            F.expr("collect_list(struct(key, is_segment, segments, probes)) AS entries")
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.expr("collect_list(struct(line_no, entries)) AS wanted"))
    )


def _with_line_texts(collisions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the text of each candidate line.

    The ``sketch`` flips one bit per character bigram, so a single edit changes at most four bits.
    """
    bigram_bits = "transform(letters, (one, at) -> shiftleft(1L, hash(one, get(letters, at + 1)) & 63))"
    sketch = let(
        "letters",
        "split(line, '')",
        f"aggregate({bigram_bits}, 0L, (bits, bit) -> bits ^ bit)",
    )
    documents = (
        texts.hint("merge")
        .join(collisions, list(DOC_KEY_COLUMNS))
        .dropDuplicates(list(DOC_KEY_COLUMNS))
    )
    lines = with_columns_evaluated_once(documents, lines=_LINES_SQL).select(
        *DOC_KEY_COLUMNS, "lines", inline("wanted")
    )
    return with_columns_evaluated_once(lines, line="lines[line_no]").selectExpr(
        f"struct({', '.join(_LINE_KEY_COLUMNS)}) AS node",
        "line",
        "length(line) AS length",
        f"IF(array_max(entries.probes) > {_SKETCH_THRESHOLD}, {sketch}, NULL) AS sketch",
        "entries",
    )


def _build_index_entries(
    lines: DataFrame, similarity: LineSimilarity, crowd_lines: int, store: Materializer
) -> DataFrame:
    """Return one row per line and colliding key, splitting hot keys to reduce skew."""
    entries = lines.select("*", inline("entries")).drop("entries")
    is_hot_key = col("segments") > crowd_lines
    hot_entries = entries.filter(is_hot_key).withColumn(
        "edits", F.expr(similarity.edits("length"))
    )
    if hot_entries.isEmpty():
        return entries
    refined_entries = refine_hot_keys(hot_entries, similarity.max_edits, store)
    refined_with_text = store(
        null_safe_join(refined_entries, lines.drop("entries"), ["node"])
    )
    return entries.filter(~is_hot_key).unionByName(refined_with_text)


def _find_similar_pairs(
    entries: DataFrame, similarity: LineSimilarity, tile_lines: int
) -> DataFrame:
    """Return each pair of distinct near-duplicate lines once, as nodes ``a`` and ``b``."""

    def assign_tiles(
        df: DataFrame, side: str, own_count_col: str, other_count_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "key",
            f"pmod(xxhash64(node), ceil({own_count_col} / {tile_lines})) AS tile_of_{own_count_col}",
            f"explode(sequence(0, ({other_count_col} - 1) div {tile_lines})) AS tile_of_{other_count_col}",
            f"node AS {side}",
            *(
                f"{column} AS {side}_{column}"
                for column in ("line", "length", "sketch")
            ),
        )

    index_side = assign_tiles(entries.filter("is_segment"), "a", "segments", "probes")
    probe_side = assign_tiles(entries, "b", "probes", "segments")
    edits = similarity.edits("a_length")
    # These filters are pushed into the join condition, so rejected pairs are never materialized.
    candidates = (
        null_safe_join(
            index_side, probe_side, ["key", "tile_of_segments", "tile_of_probes"]
        )
        .filter(f"b_length - a_length >= 0 AND b_length - a_length <= {edits}")
        .filter(f"coalesce(bit_count(a_sketch ^ b_sketch), 0) <= 4 * {edits}")
        .filter("a_length < b_length OR a < b")
    )
    distance = banded_edit_distance("a_line", "b_line", similarity.max_edits)
    return candidates.filter(f"{distance} <= {edits}").select("a", "b").distinct()


def _cluster_lines(
    distinct_lines: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Return the cluster ``root`` and ``n_links`` of every line with an exact or near duplicate.

    ``edges`` references lines by ``id``.
    """
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "1 AS n_links")
    components = (
        endpoints.unionByName(connected_components(edges), allowMissingColumns=True)
        .groupBy(col("node").alias("id"))
        .agg(F.expr("sum(n_links) AS n_links"), F.expr("min(root) AS class"))
    )
    members = store(
        null_safe_join(
            distinct_lines.select(*FINGERPRINT_COLUMNS, "id", "node", "copies"),
            components,
            ["id"],
            "left",
        )
        .filter("copies > 1 OR n_links > 0")
        .selectExpr(
            *FINGERPRINT_COLUMNS,
            "node",
            "nvl(class, id) AS class",
            "nvl(n_links, 0) AS n_links",
        )
    )
    roots = members.groupBy("class").agg(F.min("node").alias("root"))
    return null_safe_join(members, roots, ["class"]).select(
        *FINGERPRINT_COLUMNS, "root", "n_links"
    )
