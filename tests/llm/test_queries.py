"""Tests for the built-in queries and the pipeline on the sample tables."""

import zlib
from collections import Counter
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardsieve.llm import queries
from cardsieve.llm.steps import materialize
from cardsieve.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    ConcurrentResults,
    blank_words,
    make_corpus,
    lower,
    make_edge_case_rows,
    runs,
)
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("*.sql")
)
QUERIES_WITHOUT_SQL = [
    "passage_removals",
    "document_perplexities",
    "source_mixture",
    "token_export",
]


@pytest.fixture(scope="module")
def tables(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        tables.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_stages(rows):
        docs = input_docs = make_corpus(spark, rows)
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_docs.dtypes
            docs = materialize(stage(spark, docs, data_dir))
        return docs

    return ConcurrentResults(
        pipeline=partial(corpus_pipeline.run, spark, data_dir),
        odd_pipeline=partial(run_stages, make_edge_case_rows()),
        empty_pipeline=partial(run_stages, []),
        **{
            name: partial(getattr(queries, name), spark, data_dir)
            for name in QUERIES_WITHOUT_SQL + QUERIES_WITH_SQL
        },
    )


def compute_token_checksums(doc_ids: list[int], texts: dict) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    encoded = [
        [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, queries.END_ID]
        for doc_id in doc_ids
    ]
    docs_with_offsets = zip(doc_ids, accumulate(map(len, encoded), initial=0), encoded)
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in docs_with_offsets
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, tables, name):
    expected = tables.sql(queries.get_query_sql(name))
    assert results[name][0].__fields__[: len(expected.columns)] == expected.columns
    assert_same_rows(
        [row[: len(expected.columns)] for row in results[name]], expected.fetchall()
    )


def test_exported_tokens_match_tokenizer_output(results, texts):
    assert_same_rows(
        results["token_export"], compute_token_checksums(list(texts), texts)
    )


@pytest.mark.parametrize(
    ("name", "caught"),
    [("document_perplexities", 0.6), ("quality_rule_verdicts", 0.95)],
)
def test_quality_filters_agree_with_labels(results, tables, texts, name, caught):
    kept_by_id = {row.doc_id: row.kept for row in results[name]}
    labels = tables.sql("SELECT doc_id, quality FROM labels").fetchall()
    assert (
        np.mean([not kept_by_id[doc_id] for doc_id, is_good in labels if not is_good])
        > caught
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, is_good in labels
                if is_good and len(blank_words(texts[doc_id])) >= 50
            ]
        )
        > 0.95
    )


def test_long_passages_are_deduplicated_across_documents(results, texts):
    def count_shared_ngrams(documents):
        doc_frequencies = Counter(
            ngram
            for text in documents
            for ngram in set(runs(blank_words(lower(text)), 50))
        )
        return sum(count > 1 for count in doc_frequencies.values())

    rows = results["passage_removals"]
    assert (
        count_shared_ngrams(texts.values()) > 1000
        and count_shared_ngrams(row.text for row in rows) == 0
    )
    assert all((row.text == texts[row.doc_id]) == (not row.removed) for row in rows)
    assert sum(not row.removed for row in rows) > 0.7 * len(texts)


def test_mixture_matches_domain_weights(results, texts):
    tokens_by_domain = Counter()
    for row in results["source_mixture"]:
        tokens_by_domain[row.domain] += row.n_tokens
    budget = queries.RECIPE.corpus_share * sum(
        len(blank_words(text)) for text in texts.values()
    )
    for domain, weight in {"web": 0.5, "books": 0.3, "science": 0.2}.items():
        assert weight * budget - 1 <= tokens_by_domain[domain] < 1.2 * weight * budget


def test_pipeline_applies_every_stage(results, texts):
    output_rows = sorted(results["pipeline"])
    doc_counts = Counter(row.doc_id for row in output_rows)
    assert output_rows == compute_token_checksums(
        [row.doc_id for row in output_rows], texts
    )
    assert not any(
        doc_counts[row.doc_id]
        for row in results["document_perplexities"]
        if not row.kept
    )
    assert not any(
        doc_counts[row.doc_id]
        for row in results["benchmark_overlap"]
        if row.contaminated
    )
    assert (
        len({texts[doc_id] for doc_id in doc_counts})
        == len(doc_counts)
        > 0.4 * len(texts)
    )
    assert set(doc_counts.values()) == {1, 2}


def test_stages_handle_edge_case_rows_and_empty_input(results):
    output_ids = {row.doc_id for row in results["odd_pipeline"]}
    assert {None, 9004, 9005, 9006} <= output_ids and not output_ids & {
        9001,
        9002,
        9003,
    }
    assert results["empty_pipeline"] == []
