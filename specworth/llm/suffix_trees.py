"""The steps of substring deduplication that run on arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from specworth.llm.batches import split_batches, texts_to_buffers

ANCHOR_SCHEMA = (
    "doc_key long, text_key long, start int, windows int, lead int, prefix long"
)
LEAF_SCHEMA = (
    "doc_key long, text_key long, start int, windows int, lead int, "
    "first_repeat int, last_repeat int, words string"
)

_SLICE_BYTES = 2**20
_SUFFIXES_PER_BATCH = 4096


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word of some texts, and the byte after its last."""
    solid = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[offsets] = False
    return np.flatnonzero(solid & ~joined[:-1]), np.flatnonzero(solid & ~joined[1:]) + 1


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * 0x9E3779B97F4A7C15
    return values ^ (values >> 29)


def _hash_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, stem: int
) -> np.ndarray:
    """A hash of every ``stem`` consecutive words. A collision costs time but changes no result."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data), "<u8", padded, strides=1)
    beyond_word = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    heads = eight_bytes[starts] << beyond_word
    tails = eight_bytes[np.maximum(ends - 8, starts)] << beyond_word
    sums = np.cumulative_sum(_mix_bits(_mix_bits(heads) + tails), include_initial=True)
    return _mix_bits(sums[stem:] - sums[:-stem])


def _sliding_argmin(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each place, the first of the ``reach`` places from there on that has the least hash."""
    best = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        best = np.minimum(best[:-step], best[step:])
        covered = covered + step
    return (best & 0xFFFFFFFF).astype(np.int64)


def find_anchors(
    batches: Iterable[pa.RecordBatch], window: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """One row for each run of ``windows`` from word ``start`` on that choose the same anchor.

    The anchor lies ``lead`` words after ``start``, and ``prefix`` hashes the words that open its
    suffix and lie inside all those windows.
    """
    for batch in split_batches(batches, _SLICE_BYTES):
        data, offsets = texts_to_buffers(batch["text"])
        starts, ends = find_word_bounds(data, offsets)
        first_words = np.searchsorted(starts, offsets)
        rows = np.repeat(np.arange(len(batch)), np.diff(first_words))
        places = np.flatnonzero(
            np.arange(len(starts)) + window <= first_words[rows + 1]
        )
        if not len(places):
            continue
        stems = _hash_ngrams(data, starts, ends, window - reach + 1)
        chosen = _sliding_argmin(stems, reach)[places]
        runs = np.flatnonzero(np.diff(chosen, prepend=-1))
        first, anchor = places[runs], chosen[runs]
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(rows[first]),
                "text_key": batch["text_key"].take(rows[first]),
                "start": (first - first_words[rows[first]]).astype(np.int32),
                "windows": np.diff(runs, append=len(places)).astype(np.int32),
                "lead": (anchor - first).astype(np.int32),
                "prefix": stems[anchor].view(np.int64),
            }
        )


def _build_tree_nodes(paths: np.ndarray) -> np.ndarray:
    """Build the tree of some rows of word numbers; ``[d, row]`` is the row's node at depth d + 1.

    The tree is held as its leaves in sorted order and the depths at which neighbours part: a node
    is a longest run of leaves that do not part above it.
    """
    as_text = np.ascontiguousarray(paths, ">u4").view(f"S{4 * paths.shape[1]}").ravel()
    leaves = np.argsort(as_text)
    ordered = paths[leaves].T
    parted = np.logical_or.accumulate(ordered[:, 1:] != ordered[:, :-1], axis=0)
    nodes = np.zeros(ordered.shape, np.int32)
    nodes[:, leaves[1:]] = np.cumsum(parted, axis=1, dtype=np.int32)
    return nodes


def _find_repeated_offsets(suffixes: pa.RecordBatch, window: int) -> np.ndarray:
    """``[offset, row]``: the window that starts ``offset`` words before the suffix is a repeat.

    It is one if an earlier document has a leaf below the same node at depth ``window - offset``,
    and the repeat that this node stands for extends ``offset`` words to the left.
    """
    words = pc.split_pattern(suffixes["words"], " ")
    numbers = words.flatten().dictionary_encode().indices.to_numpy() + 1
    bounds = words.offsets.to_numpy()[:, None]
    lead, windows, doc = (
        suffixes[name].to_numpy() for name in ("lead", "windows", "doc_key")
    )

    def tree(steps: np.ndarray) -> np.ndarray:
        places = bounds[:-1] + lead[:, None] + steps
        inside = (places >= bounds[:-1]) & (places < bounds[1:])
        return _build_tree_nodes(numbers.take(places, mode="clip") * inside)

    rightward = tree(np.arange(window))
    leftward = tree(-np.arange(lead.max() + 1))
    repeated = np.zeros(leftward.shape, bool)
    for offset, extensions in enumerate(leftward):
        rows = np.flatnonzero((offset <= lead) & (offset > lead - windows))
        nodes = rightward[window - offset - 1, rows].astype(np.int64)
        repeats, members = np.unique(
            nodes * len(doc) + extensions[rows], return_inverse=True
        )
        earliest = np.full(len(repeats), doc.max())
        np.minimum.at(earliest, members, doc[rows])
        repeated[offset, rows] = doc[rows] > earliest[members]
    return repeated


def _batch_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by ``subtree`` into memory-sized runs of whole subtrees."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, len(batch), _SUFFIXES_PER_BATCH):
            rows = pa.concat_batches(
                [*waiting, batch.slice(first, _SUFFIXES_PER_BATCH)]
            )
            subtrees = rows["subtree"].to_numpy()
            last = int(np.searchsorted(subtrees, subtrees[-1]))
            waiting = [rows.slice(last)]
            if last:
                yield rows.slice(0, last)
    yield from waiting


def search_subtrees(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Give each suffix the starts of the first and the last of its windows that are repeats.

    A suffix keeps its ``words`` if it is undecided: its subtree held only part of a ``crowded``
    prefix, and one of its windows was not found to be a repeat there.
    """
    for suffixes in _batch_subtrees(batches):
        repeated = _find_repeated_offsets(suffixes, window)
        found = repeated.sum(axis=0)
        anchor = suffixes["start"].to_numpy() + suffixes["lead"].to_numpy()
        first = anchor - (len(repeated) - 1 - repeated[::-1].argmax(axis=0))
        last = anchor - repeated.argmax(axis=0)
        undecided = np.asarray(suffixes["crowded"]) & (
            found < suffixes["windows"].to_numpy()
        )
        words = suffixes["words"].take(
            pa.array(np.arange(len(suffixes)), mask=~undecided)
        )
        leaves = (
            suffixes.select(["doc_key", "text_key", "start", "windows", "lead"])
            .append_column("first_repeat", pa.array(first, pa.int32(), mask=found == 0))
            .append_column("last_repeat", pa.array(last, pa.int32(), mask=found == 0))
            .append_column("words", words)
        )
        yield leaves.filter(undecided | (found > 0))
