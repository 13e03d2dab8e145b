"""Small test corpora and pure Python reference implementations. All texts are synthetic."""

import random
import re
import string
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """key row group node words lines found spans kept size n_words n_tokens epoch place leaf domain count lost
    text_hash line_hash fingerprint perplexity contaminated cut turns mapped header section _salt a.b""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate row and an id collision."""
    return [
        (9001, None, "en", "a"),
        (9002, "", "en", "a"),
        (9003, " \t\n\x0b\x0c\r", "en", "a"),
        (9004, "Éé ÀB\xa0c 😀 İ\x00x y\x1cz", None, "a"),
        (9005, generate_text(9005, 120_000, 10**6), "en", None),
        (9006, generate_text(9006, 70), "en", "a"),
        (9006, generate_text(9006, 70), "en", "a"),
        (9007, generate_text(9007, 70), "en", "a"),
        (9007, generate_text(9008, 70), "en", "a"),
        (None, generate_text(9009, 70), None, None),
    ]


def make_corpus(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding all ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(COLUMNS, (*row, *("en", "a")[len(row) - 2 :]))) for row in rows]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(COLUMNS))
    ).coalesce(3)
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return docs.select(
        "*", length("text").cast("bigint").alias("n_chars"), *extra_columns
    )


def preserves_corpus_columns(rows: list, docs: DataFrame) -> bool:
    """Return whether the rows have exactly the ``make_corpus`` columns, with ``CONFLICTING_COLUMNS`` unchanged."""
    return all(
        row.__fields__ == docs.columns
        and list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS
        for row in rows
    )


class ConcurrentResults:
    """Collect several DataFrames concurrently, since jobs on small tables spend most of their time waiting."""

    def __init__(self, **jobs: Callable[[], DataFrame]):
        with ThreadPoolExecutor(6) as pool:
            self.done: dict[str, Future] = {
                name: pool.submit(lambda job=job: job().collect())
                for name, job in jobs.items()
            }

    def __getitem__(self, name: str) -> list:
        return self.done[name].result()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def runs(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(words: list[str], width: int) -> set[tuple]:
    return set(runs(words, min(width, len(words)))) if words else set()


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def find_similarity_components(sets: list[set], threshold_pct: int) -> list[int]:
    """Return the lowest index in each set's connected component, using all-pairs Jaccard similarity."""

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    pairs = combinations(range(len(sets)), 2)
    return find_connected_components(
        len(sets), [pair for pair in pairs if is_similar(sets[pair[0]], sets[pair[1]])]
    )
