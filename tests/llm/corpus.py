"""Small synthetic corpora, plus edge-case rows and columns that every operator must handle."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession

Document = tuple[int | None, str | None, str | None, str | None]

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "text_key",
    "words",
    "lines",
    "spans",
    "root",
    "cut",
    "_other_0",
    "a.`b",
)

_SYLLABLES = "ka lo mi ne ru sa ti vo bé dü ga ho ji ze pa que".split()
_SHORT_WORDS = "the of and to in a".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def make_documents(texts: Iterable[str | None], first_id: int = 0) -> list[Document]:
    """Build documents from ``texts`` with sequential IDs and a fixed language and source."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, first_id)]


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls in each column, empty or long text, and duplicate rows and IDs."""
    rng = random.Random(0)
    text_a, text_b, text_c = (" ".join(random_words(rng, 70)) for _ in range(3))
    return [
        (9000, None, None, None),
        (9001, "", "en", None),
        (9002, " \t\n\x0b\x0c\r ", None, "web"),
        (9003, "One", "en", "web"),
        (9004, "ÉCOLE\u00a0İki \U0001f600 \x00 Two\x1cWords\u2003", "en", ""),
        (9005, " ".join(random_words(rng, 30_000)), "en", "web"),
        (9006, "x" * 50_000, "en", "web"),
        (9007, "again " * 400, "en", "web"),
        (9008, text_a, "en", "web"),
        (9008, text_a, "en", "web"),
        (9008, text_b, "en", "web"),
        (9009, text_a, "de", "books"),
        (None, text_a, "en", "web"),
        (None, text_c, "en", "web"),
        (None, None, None, None),
        (-5, text_b, "en", "web"),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with ``CONFLICTING_COLUMNS`` added."""
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    columns["row"] = pa.array(range(len(rows)), pa.int64())
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_in_input_order(df: DataFrame, input_rows: Sequence[Document]) -> list[Row]:
    """Collect rows in input order, asserting one per input row and unchanged extra columns."""
    output_rows = sorted(df.collect(), key=lambda row: row["row"])
    assert [row["row"] for row in output_rows] == list(range(len(input_rows)))
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)
    return output_rows


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders IDs ascending, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def document_key(row: Document) -> tuple[float, int]:
    """Return a sort key that orders documents by ID, then by the signed hash of the text."""
    unsigned = (
        42 if row[1] is None else xxhash.xxh64_intdigest(row[1].encode(), seed=42)
    )
    return id_order(row[0]), signed(unsigned)


def signed(unsigned: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed long, as Spark stores it."""
    return unsigned - (unsigned >> 63 << 64)


def majority_bits(hashes: Sequence[int]) -> int:
    """Return an unsigned mask of the bits set in more than half of the hashes."""
    counts = Counter(
        bit for hash_value in hashes for bit in range(64) if hash_value >> bit & 1
    )
    return sum(1 << bit for bit, count in counts.items() if 2 * count > len(hashes))


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
