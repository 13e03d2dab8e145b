"""Apply one corpus operator to a Parquet table: ``python -m cardsieve.llm <command> --help``."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.chat_layouts import to_canonical_turns
from cardsieve.llm.chat_template import format_turns
from cardsieve.llm.decontamination import Overlap, drop_contaminated
from cardsieve.llm.licenses import scan_licenses
from cardsieve.llm.line_dedup import Boilerplate, drop_boilerplate
from cardsieve.llm.minhash import Similarity
from cardsieve.llm.mixing import Recipe, sample_mixture
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.passages import Repeats, drop_duplicate_passages
from cardsieve.llm.quality_classifier import (
    Cutoffs,
    drop_high_perplexity,
    get_trusted_ids,
)
from cardsieve.llm.quality_rules import Policy, filter_by_quality_rules
from cardsieve.llm.token_files import write_tokens

_SETTINGS = (
    "--settings",
    {
        "help": "the operator's settings as a JSON object",
        "type": json.loads,
        "default": {},
    },
)


def _required_option(flag: str, help_text: str, **kwargs: object) -> tuple[str, dict]:
    return flag, {"help": help_text, "required": True, **kwargs}


def format_chats(records: DataFrame) -> DataFrame:
    """Render rows of conv_id and a JSON record as training text with a loss mask."""
    return format_turns(to_canonical_turns(records))


def filter_perplexity(docs: DataFrame, labels: str, settings: dict) -> DataFrame:
    """Drop high-perplexity documents, using those labelled high quality as the reference corpus."""
    return drop_high_perplexity(
        docs,
        get_trusted_ids(docs.sparkSession.read.parquet(labels)),
        Cutoffs(**settings),
    )


def filter_rules(docs: DataFrame, settings: dict) -> DataFrame:
    """Drop documents whose quality metrics are outliers for their language and source."""
    return filter_by_quality_rules(docs, Policy(**settings))


def dedup_documents(docs: DataFrame, settings: dict) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, Similarity(**settings))


def dedup_passages(docs: DataFrame, settings: dict) -> DataFrame:
    """Remove paragraphs and passages duplicated from an earlier document."""
    return drop_duplicate_passages(docs, Repeats(**settings))


def dedup_lines(docs: DataFrame, settings: dict) -> DataFrame:
    """Remove long lines that many documents share."""
    return drop_boilerplate(docs, Boilerplate(**settings))


def decontaminate(docs: DataFrame, benchmark: str, settings: dict) -> DataFrame:
    """Drop documents that overlap a benchmark."""
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(benchmark), Overlap(**settings)
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """List the license notices of each document."""
    return scan_licenses(docs)


def mix_sources(docs: DataFrame, settings: dict) -> DataFrame:
    """Downsample and upsample documents to match mixture weights, keyed by paths such as web/en."""
    weights = {
        tuple(path.split("/", 2)): weight
        for path, weight in settings.get("weights", {}).items()
    }
    return sample_mixture(docs, Recipe(**settings | {"weights": weights}))


def export_tokens(docs: DataFrame, output: str, tokenizer: str, end_id: int) -> None:
    """Write the documents as Huffman-coded token ids."""
    write_tokens(docs, output, Path(tokenizer).read_text(encoding="utf-8"), end_id)


COMMANDS = {
    format_chats: [],
    filter_perplexity: [
        _required_option("--labels", "table of doc_id, quality and toxic"),
        _SETTINGS,
    ],
    filter_rules: [_SETTINGS],
    dedup_documents: [_SETTINGS],
    dedup_passages: [_SETTINGS],
    dedup_lines: [_SETTINGS],
    decontaminate: [
        _required_option("--benchmark", "table of item_id and text"),
        _SETTINGS,
    ],
    find_licenses: [],
    mix_sources: [_SETTINGS],
    export_tokens: [
        _required_option("--tokenizer", "tokenizer file"),
        _required_option("--end-id", "id that ends a text", type=int),
    ],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardsieve.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in [
            _required_option("--input", "Parquet table"),
            _required_option("--output", "new folder"),
            *options,
        ]:
            subparser.add_argument(flag, **kwargs)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    input_df = SparkSession.builder.getOrCreate().read.parquet(options.pop("input"))
    if job is export_tokens:
        job(input_df, **options)
    else:
        output = options.pop("output")
        job(input_df, **options).write.parquet(output)


if __name__ == "__main__":
    main()
