"""Predefined corpus queries over the standard text tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``. A ``.sql`` file of the same name
is the DuckDB reference implementation for the columns expressible in plain SQL; the tests compare the two results.
"""

import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from cardsieve.cluster import get_shared_dir
from cardsieve.llm.decontamination import measure_contamination
from cardsieve.llm.licenses import scan_licenses
from cardsieve.llm.line_dedup import build_boilerplate_report
from cardsieve.llm.minhash import Similarity
from cardsieve.llm.mixing import WILDCARD, Recipe, build_mixture_schedule
from cardsieve.llm.near_duplicates import find_near_duplicate_groups
from cardsieve.llm.passages import find_duplicate_passages
from cardsieve.llm.quality_classifier import evaluate_perplexity, get_trusted_ids
from cardsieve.llm.quality_rules import evaluate_quality_rules
from cardsieve.llm.tables import load
from cardsieve.llm.token_files import read_tokens, write_tokens
from cardsieve.llm.tokenizing import read_tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# License phrases whose exact matches are counted separately in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")

# The standard sources are numbered. The first ten default to the web domain, like any other unlisted source.
RECIPE = Recipe(
    domains={
        f"src{source_index}": "books" if source_index < 16 else "science"
        for source_index in range(10, 20)
    },
    other_domain="web",
    weights={
        ("web",): 5,
        ("books",): 3,
        ("science",): 2,
        (WILDCARD, "en"): 5,
        (WILDCARD, "de"): 2,
        (WILDCARD, "fr"): 2,
        (WILDCARD, "es"): 2,
        ("web", WILDCARD, "src0"): 3,
    },
    corpus_share=0.9,
    max_epochs=2,
)


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it passes the cutoff."""
    return evaluate_perplexity(
        load(spark, data_dir, "documents"),
        get_trusted_ids(load(spark, data_dir, "labels")),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by the standard mixture, with one row per epoch in which each is used."""
    return build_mixture_schedule(load(spark, data_dir, "documents"), RECIPE)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    contamination_df = measure_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact matches for the three most common notices."""
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    scanned_df = scan_licenses(load(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def compute_token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files with the standard tokenizer, then read them back and checksum each document.

    ``folder`` defaults to a new subdirectory of the cluster's shared directory.
    """
    spark = docs.sparkSession
    folder = folder or f"{get_shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, folder, read_tokenizer(TOKENIZER_FILE), END_ID)
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the Huffman-coded token files and a checksum of its decoded token ids."""
    return compute_token_digests(load(spark, data_dir, "documents"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, and report the words removed."""
    return find_duplicate_passages(load(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), Similarity(shingle_words=3, threshold=0.85)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, flagging outliers for its language and source."""
    return evaluate_quality_rules(load(spark, data_dir, "documents"))


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a hash of the remaining text."""
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return build_boilerplate_report(load(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", digest
    )
