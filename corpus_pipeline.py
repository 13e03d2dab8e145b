"""Pipeline that converts raw documents into token files for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard text tables, and processes
the full output of the previous stage. All stages except the last preserve their input columns. See each operator's
module for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.mixing import sample_mixture
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.quality_classifier import drop_high_perplexity, get_trusted_ids
from cardsieve.llm.queries import RECIPE, compute_token_digests
from cardsieve.llm.steps import materialize
from cardsieve.llm.tables import load


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or have high perplexity under a model trained on trusted documents."""
    return drop_high_perplexity(docs, get_trusted_ids(load(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group (5-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 13-grams from benchmark items cover at least 5% of the words."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample to match the standard mixture. Upsampled documents are repeated with the same id."""
    return sample_mixture(docs, RECIPE)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as Huffman-coded token ids and return its position and checksum, read back from the files."""
    return compute_token_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
