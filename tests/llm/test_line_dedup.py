"""Tests for edit distance and line deduplication against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from specworth.distributed.workspace import scratch_table
from specworth.llm import line_pairs, near_lines
from specworth.llm.crowded_segments import refine_hot_keys
from specworth.llm.edit_distance import (
    banded_edit_distance,
    may_be_within_edits,
    within_edits,
)
from specworth.llm.line_dedup import LineSimilarity, remove_repeated_lines
from tests.by_hand import edit_distance
from tests.comparison import get_executed_plan
from tests.llm import corpus

LETTERS = "abé\U0001f600"


def add_typos(rng, text, edits):
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("bound", [0, 2, 5])
def test_banded_edit_distance_is_exact_up_to_bound(spark, bound):
    rng = random.Random(bound)
    texts = ["".join(rng.choices(LETTERS, k=rng.randrange(25))) for _ in range(1500)]
    texts += ["".join(rng.choices(LETTERS, k=150)) for _ in range(10)]
    pairs = [
        sorted([text, add_typos(rng, text, rng.randrange(8))], key=len)
        for text in texts
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    for a, b, actual in pairs_df.selectExpr(
        "*", banded_edit_distance("a", "b", bound)
    ).collect():
        assert min(actual, bound + 1) == min(edit_distance(a, b), bound + 1)


@pytest.mark.parametrize(
    "max_edits, chars_per_edit, sizes",
    [
        (2, 10, {"tile_lines": 5}),
        (3, 6, {}),
        (2, 10, {"tile_lines": 5, "crowd_lines": 3}),
    ],
)
def test_components_and_edges_match_brute_force(
    spark, max_edits, chars_per_edit, sizes
):
    rng = random.Random(max_edits)
    bases = [
        "".join(rng.choices("abcdefgh", k=n)) for n in (3, 9, 11, 19, 20, 29, 30, 31)
    ]

    def random_line():
        variant = add_typos(rng, rng.choice(bases), rng.randrange(4))
        return rng.choices([variant, "", " "], [20, 1, 1])[0]

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 7))) for _ in range(70)
    ]
    templated = [
        f"Posted by {''.join(rng.choices('abcdefgh', k=9))} today" for _ in range(20)
    ]
    texts += [
        add_typos(rng, line, edits) for line in templated for edits in (0, 1, 2, 3)
    ]
    rows = corpus.make_documents(texts) + corpus.make_edge_case_documents()
    first_seen = {}
    for row in sorted(rows, key=corpus.document_key):
        for line_no, text in enumerate((row[1] or "").split("\n")):
            if corpus.split_words(text):
                first_seen.setdefault(text, (corpus.document_key(row), line_no, row[0]))
    edges = [
        (a, b)
        for a, b in combinations(sorted(first_seen, key=len), 2)
        if len(b) - len(a) <= max_edits
        and edit_distance(a, b) <= min(max_edits, len(a) // chars_per_edit)
    ]
    components = corpus.connected_components(first_seen, edges)
    degrees = Counter(sum(edges, ()))
    assert len(edges) > 40

    similarity = LineSimilarity(max_edits, chars_per_edit)
    result = remove_repeated_lines(
        corpus.make_documents_df(spark, rows), similarity, **sizes
    )

    for row, actual in zip(rows, corpus.collect_in_input_order(result, rows)):
        lines = (row[1] or "").split("\n")
        line_components = (
            (n, components[line]) for n, line in enumerate(lines) if line in first_seen
        )
        roots = {n: min(map(first_seen.get, members)) for n, members in line_components}
        removed = {
            n: root
            for n, root in roots.items()
            if root[:2] != (corpus.document_key(row), n)
        }
        assert actual.removed_lines == [
            (n, doc_id, root_line_no)
            for n, (_, root_line_no, doc_id) in removed.items()
        ]
        assert actual.text == "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        assert (actual.n_lines, actual.n_removed) == (len(lines), len(removed))
        assert actual.n_links == sum(degrees[line] for line in lines)


@pytest.mark.parametrize(
    "template",
    [
        "This page was made from the record that has the code {}",
        "The record that has the code {} was last changed a day ago",
        "{} is the code of the record from which this page was made",
    ],
)
def test_hot_key_refinement_prunes_candidates_but_keeps_near_duplicates(
    spark, template
):
    rng = random.Random(5)
    lines = [template.format(f"{rng.getrandbits(64):016x}") for _ in range(1000)]
    lines += [add_typos(rng, line, 2) for line in lines[:200]]
    rows = [(node, 7, True, line, len(line), 2) for node, line in enumerate(lines)]
    schema = (
        "node int, key long, is_segment boolean, line string, length int, edits int"
    )

    entries = refine_hot_keys(
        spark.createDataFrame(rows, schema), 2, scratch_table
    ).collect()

    assert sum(row.probes for row in entries if row.is_segment) < len(lines) ** 2 / 100
    probed = {(row.node, row.key) for row in entries}
    matched = {
        row.node
        for row in entries
        if row.is_segment and (row.node + 1000, row.key) in probed
    }
    assert matched >= set(range(200))


def test_edit_threshold_scales_with_line_length_without_cap(spark):
    # The lines and their corrupted copies are synthetic.
    rng = random.Random(6)
    texts = []
    for length in (10, 35, 99, 198, 310, 1000, 5000):
        line, edits = " ".join(corpus.random_words(rng, length))[:length], length // 10
        near_duplicate = "".join(
            "#" if pos % 10 == 9 else char for pos, char in enumerate(line)
        )
        texts += [
            line,
            near_duplicate,
            "+" * edits + line,
            "?" * (edits + 1) + line[edits + 1 :],
        ]
    rows = corpus.make_documents(texts)
    results = corpus.collect_in_input_order(
        remove_repeated_lines(corpus.make_documents_df(spark, rows)), rows
    )
    assert [row.n_removed for row in results] == [0, 1, 1, 0] * 7


@pytest.mark.parametrize("chars_per_edit", [10, 4])
def test_edges_without_edit_cap_match_brute_force(spark, monkeypatch, chars_per_edit):
    monkeypatch.setattr(near_lines, "_LEAST_PASS_LETTERS", 3000)
    # The lines and their typos are synthetic.
    rng = random.Random(chars_per_edit)
    bases = [
        "".join(rng.choices(LETTERS, k=n)) for n in (4, 9, 11, 19, 30, 39, 55, 79, 114)
    ]
    typo_limits = (
        (base, len(base) // chars_per_edit + 3) for base in bases for _ in range(16)
    )
    variants = {
        add_typos(rng, base, rng.randrange(limit)) for base, limit in typo_limits
    }
    lines = sorted(sorted(variants), key=len)
    expected = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(lines), 2)
        if len(b) - len(a) <= len(a) // chars_per_edit
        and edit_distance(a, b) <= len(a) // chars_per_edit
    ]
    assert len(expected) > 200

    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "node int, line string, length int")
    edges = near_lines.find_near_duplicate_lines(
        lines_df, chars_per_edit, scratch_table
    ).collect()

    assert sorted(tuple(sorted(edge)) for edge in edges) == expected


def make_line_table(spark, lines):
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    return scratch_table(
        spark.createDataFrame(rows, "node int, line string, length int")
    )


def perturb_words(rng, text, num_changes):
    words = text.split(" ")
    for _ in range(num_changes):
        pos = rng.randint(0, len(words))
        replacements = rng.choices(["", "é", *words], k=rng.randrange(3))
        words[pos : pos + rng.randrange(3)] = replacements
    return " ".join(words)


def test_within_edits_is_exact_for_word_level_changes(spark):
    # The lines and their edits are synthetic.
    rng = random.Random(8)
    words = ["", "a", "ab", "the", "é\U0001f600", "other", "another"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(600)]
    pairs = [(text, perturb_words(rng, text, rng.randrange(6))) for text in texts]
    rows = [(a, b, edit_distance(a, b)) for a, b in pairs if a != b]
    pairs_df = spark.createDataFrame(rows, "a string, b string, edits int")
    result = pairs_df.selectExpr(
        *(within_edits("a", "b", bound) for bound in ("edits", "edits - 1"))
    )
    assert set(result.collect()) == {(True, False)}


def test_sliced_join_finds_all_edges_without_shuffling_probes(spark, monkeypatch):
    monkeypatch.setattr(near_lines, "_TASK_SEGMENTS", 150, raising=False)
    # The lines and their edits are synthetic.
    rng = random.Random(9)
    variants = set()
    for length in (31, 64, 100, 170, 333, 420, 1100):
        line, edits = " ".join(corpus.random_words(rng, length))[:length], length // 10
        variants |= {line, "+" * edits + line, line + "+" * edits}
        variants |= {
            line[shift:] + line[:shift]
            for shift in (edits // 2, -(edits // 2), edits // 2 + 1)
        }
        variants |= {add_typos(rng, line, edits + extra) for extra in range(6)}
        variants |= {perturb_words(rng, line, 1 + length // 100) for _ in range(10)}
    lines_df = make_line_table(spark, sorted(sorted(variants), key=len))
    plans = []

    def materialize(df):
        plans.append(get_executed_plan(df))
        return scratch_table(df)

    edges = near_lines.find_near_duplicate_lines(lines_df, 10, materialize).collect()

    pairs_df = (
        lines_df.toDF("a", "a_line", "a_length").join(lines_df).filter("a < node")
    )
    matches_df = pairs_df.filter("levenshtein(a_line, line, int(a_length div 10)) >= 0")
    expected = sorted(matches_df.select("a", "node").collect())
    assert len(expected) > 100
    assert sorted(tuple(sorted(edge)) for edge in edges) == expected
    assert not any(re.search(r"Exchange \w+\([^)]*\bkey#", plan) for plan in plans)
    assert "ReusedExchange" in plans[0]


def test_lines_that_share_only_short_phrases_are_not_compared(spark):
    # The lines are synthetic.
    rng = random.Random(10)
    codes = [(rng.getrandbits(152), rng.getrandbits(168)) for _ in range(200)]
    lines = [
        f"Posted by {author:038x} in topic {topic:042x}" for author, topic in codes
    ]
    row_counts = []

    def materialize(df):
        materialized_df = scratch_table(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    assert near_lines.find_near_duplicate_lines(
        make_line_table(spark, lines), 10, materialize
    ).isEmpty()
    assert max(row_counts) <= len(lines)


def brute_force_edges(lines_df, chars_per_edit):
    pairs_df = (
        lines_df.toDF("a", "a_line", "a_length").join(lines_df).filter("a < node")
    )
    matches_df = pairs_df.filter(
        f"levenshtein(a_line, line) <= a_length div {chars_per_edit}"
    )
    return sorted(matches_df.select("a", "node").collect())


def test_near_duplicate_cluster_is_linked_without_pairwise_comparison(spark):
    # The line and its corrupted copies are synthetic.
    line = " ".join(corpus.random_words(random.Random(11), 300))[:300]
    copies = [line[:pos] + "#" + line[pos + 1 :] for pos in range(0, 300, 5)]
    tables = []

    def materialize(df):
        tables.append(scratch_table(df))
        return tables[-1]

    edges_df = near_lines.find_near_duplicate_lines(
        make_line_table(spark, [line, *copies]), 10, materialize
    )

    assert edges_df.count() == edges_df.distinct().count() == 61 * 60 // 2
    proven_counts = [
        table.filter("proven").count() for table in tables if "proven" in table.columns
    ]
    assert proven_counts == [edges_df.count()]


def test_lines_near_same_centre_are_linked_only_within_edit_threshold(spark):
    # The line and its corrupted copies are synthetic.
    line = " ".join(corpus.random_words(random.Random(12), 300))[:300]
    corrupted_spans = (
        (pos, n) for pos in range(0, 270, 45) for n in (1, 14, 15, 16, 30, 31)
    )
    copies = [line[:pos] + "#" * n + line[pos + n :] for pos, n in corrupted_spans]
    lines_df = make_line_table(spark, [line, *copies])

    edges = near_lines.find_near_duplicate_lines(lines_df, 10, scratch_table).collect()

    expected = brute_force_edges(lines_df, 10)
    assert 200 < len(expected) < 500
    assert sorted(edges) == expected


@pytest.mark.parametrize("chars_per_edit", [2, 3, 10])
def test_distinguishes_code_points_with_same_last_byte(spark, chars_per_edit):
    # The lines and their typos are synthetic.
    rng = random.Random(chars_per_edit)
    colliding_chars = "\u00e9\u0429\u4e29\U0001f629"
    bases = ["".join(rng.choices(colliding_chars, k=30)) for _ in range(10)]
    bases += [
        "".join(rng.choices(colliding_chars + "xy\u4e2d\u0416", k=n))
        for n in (3, 12, 40, 150)
    ]
    typo_limits = (
        (base, len(base) // chars_per_edit + 3) for base in bases for _ in range(12)
    )
    variants = {
        add_typos(rng, base, rng.randrange(limit)) for base, limit in typo_limits
    }
    lines_df = make_line_table(spark, sorted(sorted(variants), key=len))

    edges = near_lines.find_near_duplicate_lines(
        lines_df, chars_per_edit, scratch_table
    ).collect()

    expected = brute_force_edges(lines_df, chars_per_edit)
    assert len(expected) > 100
    assert sorted(edges) == expected


def test_dissimilar_repetitive_lines_skip_full_comparison(spark, monkeypatch):
    error_expr = "boolean(raise_error('compared whole'))"
    monkeypatch.setattr(line_pairs, "within_edits", lambda *args, **kwargs: error_expr)
    # The repetitive lines are synthetic.
    lines = [
        "again " * 100 + f"{word} " * 400
        for word in ("first", "other", "ünder", "which")
    ]
    lines_df = make_line_table(spark, lines).selectExpr(
        "node AS id", "line", "int(length div 10) AS edits"
    )
    candidates = [(a, b, 3000) for a, b in combinations(range(len(lines)), 2)]
    pairs_df = spark.createDataFrame(candidates, "a_id int, b_id int, shared long")

    assert line_pairs.verify_pairs(pairs_df, lines_df, scratch_table).collect() == []


def test_edit_distance_prefilter_has_no_false_negatives(spark):
    # The texts and their typos are synthetic.
    rng = random.Random(13)
    letters = LETTERS + "cdefghijklmnopqrstuvwxyz"
    texts = ["".join(rng.choices(letters, k=rng.randrange(70))) for _ in range(300)]
    pairs = [(text, add_typos(rng, text, rng.randrange(15))) for text in texts]
    for text in texts:
        shift = rng.randrange(12)
        pairs += [
            (text, text[shift:] + text[:shift]),
            (text, "+" * shift + text),
            (text, text + "+" * shift),
        ]
    rows = [(a, b, edit_distance(a, b)) for a, b in pairs]
    pairs_df = spark.createDataFrame(rows, "a string, b string, edits int")
    result = pairs_df.selectExpr(
        may_be_within_edits("a", "b", "edits"), may_be_within_edits("b", "a", "edits")
    )
    assert set(result.collect()) == {(True, True)}


@pytest.mark.parametrize("rare", ["\u4e2d", "\ufffd", "\U0001f600"])
def test_within_edits_is_exact_for_full_comparison(spark, rare):
    # The texts and their typos are synthetic.
    rng = random.Random(14)
    texts = ["".join(rng.choices(LETTERS, k=rng.randrange(60))) for _ in range(400)]
    typo_pairs = ((text, add_typos(rng, text, rng.randrange(12))) for text in texts)
    pairs = ([text.replace(LETTERS[-1], rare) for text in pair] for pair in typo_pairs)
    rows = [(a, b, edit_distance(a, b)) for a, b in pairs if a != b]
    pairs_df = spark.createDataFrame(rows, "a string, b string, edits int")
    predicates = (
        within_edits("a", "b", bound, alike="false") for bound in ("edits", "edits - 1")
    )
    assert set(pairs_df.selectExpr(*predicates).collect()) == {(True, False)}
