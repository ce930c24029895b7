"""Tests for SimHash deduplication against brute-force pairwise fingerprint comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from specworth.llm.simhash_dedup import (
    covering_masks,
    drop_near_copies,
    group_near_copies,
)
from tests.llm import corpus


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    return corpus.majority_bits(
        [xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    )


@pytest.fixture(scope="module")
def drifting():
    """Return chains of near-duplicate documents, their fingerprints and connected components."""
    rng, texts = random.Random(7), []
    for _ in range(3):
        words = corpus.random_words(rng, 350)
        for _ in range(30):
            words[rng.randrange(len(words))] = corpus.random_words(rng, 1)[0]
            texts.append(" ".join(words))
    texts += [texts[0].replace("k", "K"), "two words", "Two\tWORDS"]
    rows = (
        corpus.make_documents(rng.sample(texts, len(texts)))
        + corpus.make_edge_case_documents()
    )
    fingerprints = [fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    groups = corpus.connected_components(range(len(rows)), edges)
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 3
        for a in groups
        for b in groups[a]
    )
    return rows, fingerprints, groups


def min_doc_id(rows, group):
    return min((rows[member][0] for member in group), key=corpus.id_order)


def test_masks_cover_any_three_bit_difference_and_refined_masks_are_selective():
    masks = covering_masks(3)
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)
    for mask in masks:
        refined_masks = covering_masks(3, mask)
        assert min(refined.bit_count() for refined in refined_masks) >= 48
        for bits in combinations(
            [1 << bit for bit in range(64) if not mask >> bit & 1], 3
        ):
            assert any(not refined & sum(bits) for refined in refined_masks)


def test_components_match_brute_force_when_buckets_are_split(spark, drifting):
    rows, fingerprints, groups = drifting
    results = corpus.collect_in_input_order(
        group_near_copies(corpus.make_documents_df(spark, rows), bucket_size=2), rows
    )
    assert [doc.fingerprint for doc in results] == list(
        map(corpus.signed, fingerprints)
    )
    assert [doc.component_id for doc in results] == [
        min_doc_id(rows, group) for group in groups.values()
    ]


def test_keeps_exactly_one_row_per_group(spark, drifting):
    rows, _, groups = drifting
    docs = corpus.make_documents_df(spark, rows)
    result = drop_near_copies(docs)
    deduplicated = result.collect()
    assert result.columns == docs.columns
    assert sorted(min(groups[doc.row]) for doc in deduplicated) == sorted(
        set(map(min, groups.values()))
    )
    assert all(doc.doc_id == min_doc_id(rows, groups[doc.row]) for doc in deduplicated)
    assert all(doc[:4] == rows[doc.row] for doc in deduplicated)
