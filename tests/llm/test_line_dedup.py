import random
from collections import defaultdict

import pytest

from cardsieve.llm.line_dedup import (
    Boilerplate,
    ingest_batch,
    build_boilerplate_report,
    drop_boilerplate,
)
from cardsieve.llm.line_runs import LineIndex
from cardsieve.sources.journal import Journal
from tests.llm.support import (
    ConcurrentResults,
    make_corpus,
    preserves_corpus_columns,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan

FOOTER = "É" * 39 + "x"
LINES = [
    FOOTER,
    f"\t{FOOTER[:-1]}X \r",
    FOOTER.lower(),
    f" {'s' * 39} ",
    "",
    *(generate_text(n, 12) for n in range(40)),
]
ROWS = [
    (n, "\n".join(random.Random(n).choices(LINES, [5] * 5 + [1] * 40, k=n % 9)))
    for n in range(70)
]
ROWS += [(None, FOOTER), *[(80, generate_text(99, 12))] * 6, *make_edge_case_rows()]


def brute_force_line_dedup() -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, report = defaultdict(set), []
    for doc_id, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text, *_ in ROWS:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        report.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return report


@pytest.fixture(scope="module")
def results(spark, shuffling_spark):
    return ConcurrentResults(
        many_batches=lambda: build_boilerplate_report(
            make_corpus(shuffling_spark, ROWS), batches=5
        ),
        one_batch=lambda: build_boilerplate_report(make_corpus(spark, ROWS), batches=1),
        rewritten=lambda: drop_boilerplate(make_corpus(spark, ROWS), batches=2),
        empty=lambda: drop_boilerplate(make_corpus(spark, [])),
    )


@pytest.mark.parametrize("name", ["one_batch", "many_batches"])
def test_line_dedup_matches_brute_force(results, name):
    assert_same_rows(results[name], brute_force_line_dedup())
    assert sum(row.n_dropped for row in results[name]) > 50


def test_drop_boilerplate_preserves_columns(spark, results):
    assert_same_rows(
        [row[:2] for row in results["rewritten"]],
        [(row[0], row[3]) for row in brute_force_line_dedup()],
    )
    assert (
        preserves_corpus_columns(results["rewritten"], make_corpus(spark, []))
        and results["empty"] == []
    )


def test_first_batch_retains_line_across_retries_and_crashes(
    spark, tmp_path, monkeypatch
):
    def ingest(batch, *doc_ids):
        docs = make_corpus(spark, [(doc_id, f"own\n{FOOTER}") for doc_id in doc_ids])
        ingested_df = ingest_batch(
            docs, LineIndex(spark, str(tmp_path)), batch, Boilerplate(min_docs=2)
        )
        return [row.doc_id for row in ingested_df.collect() if FOOTER in row.text]

    def fail_write(*_):
        raise OSError("crash")

    assert ingest(0, 1, 2) == ingest(0, 1, 2) == [2]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "write", fail_write)
        ingest(1, 3)
    assert ingest(1, 3) == []
    assert [row[1:] for row in LineIndex(spark, str(tmp_path)).totals().collect()] == [
        (3, 2)
    ]
    with pytest.raises(ValueError, match="batch 2 must be added"):
        ingest(5, 4)


def test_sorted_runs_are_compacted_by_level_and_joined_without_shuffle(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2)
    run_counts = []
    for batch in range(5):
        lines_df = spark.range(batch, batch + 20).selectExpr(
            f"{batch}L AS doc_id", "id AS line_hash"
        )
        index.add(lines_df, batch)
        run_counts.append([len(level) for level in index.levels])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert_same_rows(
        index.totals(),
        [(n, min(n, 4) - max(n - 19, 0) + 1, max(n - 19, 0)) for n in range(24)],
    )
    plan = get_physical_plan(index.unseen(lines_df))
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    for path in index.runs()[-1].inputFiles():
        hashes = [row.line_hash for row in spark.read.parquet(path).collect()]
        assert hashes == sorted(hashes)
