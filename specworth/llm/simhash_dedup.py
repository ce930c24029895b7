"""Near-duplicate clustering with SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): for any set of
up to ``radius`` bits, at least one mask clears them all. Two fingerprints within the radius are
therefore guaranteed to share a bucket under some mask. Oversized buckets are split by a second
covering over the bits their mask cleared. At the default radius of 3 this leaves at most 16 free
bits, so no bucket exceeds 65,536 fingerprints.

Fingerprints are deduplicated first, and each bucket emits a spanning forest instead of all pairs.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, struct

from specworth.distributed.graph import connected_components
from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import (
    Materializer,
    scratch_table,
    short_lived_shuffles,
    temporary_tables,
)
from specworth.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    doc_id_from_key,
    alias_passthrough_columns,
    key_columns,
    select_keyed_texts,
    restore_columns,
)
from specworth.llm.expressions import (
    ascii_lower,
    word_shingles,
    with_columns_evaluated_once,
    split_words,
)

# The number of masks grows exponentially: 2 ** (radius + 1) - 1.
MAX_RADIUS = 5


def group_near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` and a ``component_id``, the cluster's lowest ``doc_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0. A component
    contains all documents connected by fingerprints within Hamming distance ``radius``. Its ID is
    null if none of its documents has a ``doc_id``.

    Buckets with more than ``bucket_size`` fingerprints are split, which does not affect the result.
    """
    df = join_findings(
        docs, _cluster_documents(docs, shingle_words, radius, bucket_size)
    )
    df = df.withColumn("component_id", expr(doc_id_from_key("root.doc_key")))
    return restore_columns(df, docs, ["fingerprint", "component_id"])


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Keep exactly one unmodified row per component, choosing one with the lowest ``doc_id``."""
    components = _cluster_documents(docs, shingle_words, radius, bucket_size)
    root_keys = components.filter(
        "root.doc_key = doc_key AND root.text_key = text_key"
    ).select(*DOC_KEY_COLUMNS)
    keyed = alias_passthrough_columns(docs, "doc_id", "text").select(
        "*", *key_columns()
    )
    deduped = (
        keyed.hint("merge")
        .join(root_keys, list(DOC_KEY_COLUMNS))
        .dropDuplicates(list(DOC_KEY_COLUMNS))
    )
    return restore_columns(deduped, docs, [])


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that keep ``fixed_bits``, where any ``radius`` other bits are cleared by one.

    Each free bit is assigned a binary vector of length ``radius + 1``. A mask keeps the bits whose
    vector has an odd dot product with the mask's vector. For any ``radius`` vectors, some nonzero
    vector is orthogonal to all of them.
    """
    n_vectors = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    return [
        fixed_bits
        | sum(
            ((n % n_vectors + 1) & mask_vector).bit_count() % 2 << bit
            for n, bit in enumerate(free_bits)
        )
        for mask_vector in range(1, n_vectors + 1)
    ]


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``root``, the smallest key in its component."""
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"expected shingle_words >= 1 and a radius from 0 to {MAX_RADIUS}"
        )
    spark = docs.sparkSession
    with short_lived_shuffles(spark), temporary_tables(spark) as store:
        fingerprints = store(
            _compute_fingerprints(select_keyed_texts(docs), shingle_words)
        )
        min_key = F.min(struct(*DOC_KEY_COLUMNS)).alias("node")
        nodes = store(fingerprints.groupBy("fingerprint").agg(min_key))
        roots = connected_components(
            store(_build_spanning_forests(nodes, radius, bucket_size, store))
        )
        with_roots = null_safe_join(nodes, roots, ["node"], "left")
        clusters = with_roots.selectExpr("fingerprint", "nvl(root, node) AS root")
        return scratch_table(
            null_safe_join(fingerprints.distinct(), clusters, ["fingerprint"])
        )


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    hashes = f"""IF(size(words) BETWEEN 1 AND {shingle_words - 1},
                    array(xxhash64(concat_ws(' ', words))),
                    {word_shingles("words", shingle_words, "xxhash64")})"""
    hashed = with_columns_evaluated_once(
        texts, words=split_words(ascii_lower("text")), hashes=hashes
    )
    simhash_udf = arrow_udf(_majority_bits, "long")
    return hashed.select(*DOC_KEY_COLUMNS, simhash_udf("hashes").alias("fingerprint"))


def _majority_bits(lists: pa.Array) -> pa.Array:
    hashes = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()
    majorities = np.zeros((len(lists), 64), bool)
    for majority, start, end in zip(majorities, offsets, offsets[1:]):
        bits = np.unpackbits(hashes[start:end].view(np.uint8)).reshape(-1, 64)
        majority[:] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majorities).view(np.int64))


def _signed_long_literal(mask: int) -> str:
    return f"{mask - (mask >> 63 << 64)}L"


def _mask_array(masks: list[int]) -> str:
    return f"array({', '.join(map(_signed_long_literal, masks))})"


def _apply_masks(nodes: DataFrame, masks_expr: str) -> DataFrame:
    exploded = nodes.selectExpr("fingerprint", f"explode({masks_expr}) AS mask")
    return exploded.withColumn("shown", expr("fingerprint & mask"))


def _build_buckets(
    nodes: DataFrame, radius: int, bucket_size: int, store: Materializer
) -> DataFrame:
    """Return the sorted ``members`` of each LSH bucket with more than one fingerprint."""
    bucket_cols = ["mask", "shown"]
    masks = covering_masks(radius)
    entries = _apply_masks(nodes, _mask_array(masks))
    collisions = store(
        null_safe_join(
            entries,
            entries.groupBy(*bucket_cols).count().filter("count > 1"),
            bucket_cols,
        )
    )
    split_cases = (
        f"WHEN {_signed_long_literal(m)} THEN {_mask_array(covering_masks(radius, m))}"
        for m in masks
    )
    masks_expr = (
        f"IF(count > {bucket_size}, CASE mask {' '.join(split_cases)} END, array(mask))"
    )
    members = expr("sort_array(collect_set(struct(node, fingerprint))) AS members")
    bucketed = null_safe_join(
        _apply_masks(collisions, masks_expr), nodes, ["fingerprint"]
    )
    return bucketed.groupBy(*bucket_cols).agg(members).filter("size(members) > 1")


def _build_spanning_forests(
    nodes: DataFrame, radius: int, bucket_size: int, store: Materializer
) -> DataFrame:
    """Return edges from each bucket member to the root of its component within that bucket."""

    @arrow_udf("array<int>")
    def find_bucket_roots(lists: pa.Array) -> pa.Array:
        fingerprints = lists.flatten().to_numpy().view(np.uint64)
        sizes = lists.value_lengths().to_numpy()
        offsets = np.cumulative_sum(sizes, include_initial=True)
        roots = _find_roots(
            fingerprints, np.repeat(offsets[1:], sizes), radius
        ) - np.repeat(offsets[:-1], sizes)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), roots.astype(np.int32)
        )

    buckets = _build_buckets(nodes, radius, bucket_size, store)
    with_roots = buckets.withColumn("roots", find_bucket_roots("members.fingerprint"))
    edges = "transform(roots, (root, n) -> struct(members[n].node AS a, members[root].node AS b))"
    return with_roots.selectExpr(f"inline({edges})").filter("a <> b")


def _find_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Run vectorized union-find on many buckets, comparing pairs at increasing index gaps."""
    parents = np.arange(len(fingerprints))
    indices = np.arange(len(fingerprints))

    def find(members: np.ndarray) -> np.ndarray:
        while ((grandparents := parents[parents[members]]) != parents[members]).any():
            parents[members] = grandparents
        return grandparents

    for gap in count(1):
        indices = indices[indices + gap < bucket_ends[indices]]
        if not len(indices):
            break
        a = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + gap])
            <= radius
        ]
        b = a + gap
        while (disjoint := (a := find(a)) != (b := find(b))).any():
            a, b = np.minimum(a, b)[disjoint], np.maximum(a, b)[disjoint]
            np.minimum.at(parents, b, a)
    return find(np.arange(len(fingerprints)))
