"""Tests for the license scan against a brute-force comparison of all blocks and templates."""

import random
import re
from fractions import Fraction

import pytest

from specworth.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from specworth.llm.licenses import scan_licenses
from tests.llm import corpus


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def notices(text, threshold):
    blocks = re.split(r"(?<=[.!?])\n|(?<=[.!?]\r)\n|\n[ \t\r]*\n", text or "")
    for block_index, block in enumerate(map(set, map(words, blocks))):
        for label, variants in LICENSE_TEMPLATES.items():
            for template in map(set, map(words, variants)):
                if (
                    containment := Fraction(len(template & block), len(template))
                ) >= threshold:
                    yield block_index, label, float(containment)


@pytest.mark.parametrize("threshold", ["0.9", "0.6"])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(4)
    templates = [text.split() for texts in LICENSE_TEMPLATES.values() for text in texts]

    def generate_line():
        sampled = [word for word in rng.choice(templates) if rng.random() < 0.9]
        return " ".join(
            corpus.random_words(rng, rng.randrange(8)) + sampled
        ) + rng.choice(".. \n")

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 4))) for _ in range(150)
    ]
    rows = corpus.make_documents(texts) + corpus.make_edge_case_documents()

    result = scan_licenses(
        corpus.make_documents_df(spark, rows), threshold=float(threshold)
    )

    for row, actual in zip(rows, corpus.collect_in_input_order(result, rows)):
        tokens = words(row[1])
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(tokens))
            if tokens[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        assert (actual.n_words, actual.n_base) == (len(tokens), len(matches))
        assert actual.first_word == min(starts, default=None)
        assert actual.last_word == max(starts, default=None)
        assert actual.base_labels == sorted({label for _, label in matches})
        assert set(actual.base_labels) <= set(actual.labels) and 0 <= actual.score <= 1
        assert list(map(tuple, actual.notices)) == sorted(
            notices(row[1], Fraction(threshold))
        )


def test_best_matching_notice_determines_label(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 1.0),
        "Licensed under CC BY 4.0.\nAll rights\nreserved.": (
            ["all-rights-reserved", "cc-by"],
            1.0,
        ),
        "The MIT.\n\nLICENSE": (["mit"], 1.0),
        "MİT License, Apache\u00a0License": ([], 0.0),
        "Free and unencumbered software is released into the public domain": (
            ["unlicense"],
            10 / 11,
        ),
        "All were there.\nThe rights were reserved.": ([], 0.0),
    }
    rows = corpus.make_documents(expected)
    actual = corpus.collect_in_input_order(
        scan_licenses(corpus.make_documents_df(spark, rows)), rows
    )
    assert {row.text: (row.labels, row.score) for row in actual} == expected
