import heapq
import json
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from cardsieve.llm import tokenizing
from cardsieve.llm.huffman import Codebook, code_lengths
from cardsieve.llm.token_files import read_tokens, write_tokens
from cardsieve.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text

WORD_BPE = read_tokenizer("word_bpe_49k.json")
ROWS = [
    *((1000 - 7 * n, generate_text(n, n % 90)) for n in range(300)),
    *[(5, "a flood <|endoftext|>")] * 200,
    *make_edge_case_rows(),
]


@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, max_examples=40)
def test_length_limited_codes_are_optimal(counts, max_length):
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    min_cost = min(
        np.dot(lengths, counts)
        for lengths in candidates
        if sum(2.0**-bits for bits in lengths) <= 1
    )
    lengths = code_lengths(np.array(counts), max_length).astype(int)
    assert (
        lengths.max() <= max_length
        and (2.0**-lengths).sum() == 1
        and lengths @ counts == min_cost
    )


def test_large_length_limit_yields_huffman_codes():
    counts = np.random.default_rng(0).zipf(2, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    bits, checkpoints = Codebook(np.array([3, 1, 0, 3, 2]), 2).encode(
        np.array([1, 4, 0, 3])
    )
    assert (f"{int.from_bytes(bits[:2]):016b}", checkpoints.tolist()) == (
        "0" + "10" + "110" + "111" + "0" * 7,
        [0, 3],
    )


@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 40),
    st.booleans(),
    st.data(),
)
@settings(deadline=None)
def test_any_slice_decodes_from_checkpoints(ids, stride, skewed, data):
    counts = 2 ** np.arange(40) if skewed else np.bincount(ids)
    codebook = Codebook(code_lengths(counts, 18), stride)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        codebook.decode(*codebook.encode(np.array(ids)), start, stop).tolist()
        == ids[start:stop]
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_regardless_of_word_caching(
    name, by_word, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 30)
    encoder = Encoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    fragments = [
        "a",
        "The",
        "Éßÿ",
        "×",
        "Σ",
        "İ",
        "e\u0301",
        "\u0301",
        "'s",
        "12",
        "😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += "'!. \n\x0b\xa0\x1c\x00"
    assert encoder.by_word == encoder.by_stem == by_word

    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(fragments), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    @settings(deadline=None)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


@pytest.fixture(scope="module")
def folder(shuffling_spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('tokens')}/corpus"
    write_tokens(
        make_corpus(shuffling_spark, ROWS), path, WORD_BPE, end_id=2, stride=64
    )
    return path


def test_documents_round_trip_in_doc_id_order(spark, folder):
    tokenizer = Tokenizer.from_str(WORD_BPE)
    rows = read_tokens(spark, folder).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, *_ in ROWS
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual),
    ][:-1]
    manifest = json.loads(Path(folder, "manifest.json").read_text())
    assert (
        len(manifest["part_starts"]) > 2
        and manifest["n_bits"] < 5 * manifest["n_tokens"]
    )


def test_read_tokens_filters_by_doc_id_range(spark, folder):
    expected = (
        read_tokens(spark, folder).filter("doc_id BETWEEN -500 AND 9002").collect()
    )
    assert sorted(read_tokens(spark, folder, (-500, 9002)).collect()) == sorted(
        expected
    )
    assert read_tokens(spark, folder, (1, 2)).collect() == []


def test_detects_corruption_and_refuses_to_overwrite(spark, folder, tmp_path):
    # The bits are corrupted on purpose.
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.withColumn("bits", concat(lit(b"1234"), "bits")).write.parquet(
        f"{tmp_path}/blocks"
    )
    (tmp_path / "manifest.json").write_text(Path(folder, "manifest.json").read_text())
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_tokens(make_corpus(spark, []), folder, WORD_BPE, 2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_and_single_token_corpora_round_trip(spark, tmp_path, rows):
    write_tokens(make_corpus(spark, rows), str(tmp_path), WORD_BPE, end_id=70_000)
    assert read_tokens(spark, str(tmp_path)).collect() == [
        (1, 0, 1, (70_000).to_bytes(4, "little"))
    ] * len(rows)
