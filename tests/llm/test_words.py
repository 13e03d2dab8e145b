import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.arrays import merge_spans, chunk_by_size
from cardsieve.llm.packing import pack, unpack
from cardsieve.llm.words import WHITESPACE, NOT_ALPHANUMERIC, Words
from tests.llm.support import blank_words, lower, plain_words, shingle_set

TEXTS = st.lists(
    st.none() | st.text("aAb É😀\n\x0b\x00._", max_size=30), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_on_sliced_array(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    for separators, split in (
        (WHITESPACE, lambda text: blank_words(lower(text))),
        (NOT_ALPHANUMERIC, plain_words),
    ):
        words = Words(sliced, separators)
        decoded = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        assert decoded == [word for text in texts for word in split(text)]
        assert words.counts.tolist() == [len(split(text)) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(texts, pa.string()))
    hashes, sizes = words.shingles(words.bounds[:-1], words.bounds[1:], width)
    hash_sets = [set(part.tolist()) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    shingle_sets = [shingle_set(blank_words(lower(text)), width) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 2**32 - 1)), min_size=1
    )
)
@settings(deadline=None)
def test_packed_columns_round_trip(rows):
    keys, values = (np.array(column, np.int64) for column in zip(*sorted(rows)))
    assert [column.tolist() for column in unpack(pack(keys, values), 1)] == [
        keys.tolist(),
        values.tolist(),
    ]


def test_chunks_split_at_size_limit_and_cover_all_items():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_overlapping_spans_merge():
    starts, ends = merge_spans(np.array([7, 0, 1, 5]), np.array([9, 5, 2, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5], [5, 9])
