"""Read and write a corpus as Huffman-coded token ids, sorted by ascending ``doc_id``.

The output directory contains a ``blocks`` Parquet table and ``manifest.json``, which is written last. Each block stores
a few megabytes of complete documents: their ids, token counts, encoded bits and checkpoints. Decoding a block requires
only the manifest's code lengths, which are derived from corpus-wide token frequencies. A block is identified by its
partition (``part``) and token offset within it (``before``); the manifest records each partition's starting offset.

Null or empty texts are encoded as just the end-of-document token, and texts are never truncated. Null ids sort last.
Rows with the same id are all written, ordered by text hash. Other columns are not written, and empty input produces
a directory with no blocks.
"""

import json
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from cardsieve.llm.arrays import sizes_to_offsets
from cardsieve.llm.huffman import Codebook, code_lengths
from cardsieve.llm.steps import LARGE_ROW_WRITE_OPTIONS, materialize
from cardsieve.llm.tasks import Batches, map_partitions, slice_text_batches
from cardsieve.llm.tokenizing import encoder_for
from cardsieve.sources import files

FORMAT = "huffman-token-blocks/1"

_BLOCK_SCHEMA = "part bigint, before bigint, first_id bigint, last_id bigint, doc_ids array<bigint>, sizes array<bigint>"


def _to_single_list_array(values) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _tokenize(
    definition: Broadcast, end_id: int, id_type: str, batches: Batches
) -> Batches:
    encoder = encoder_for(definition.value)
    token_offset = 0
    for batch in slice_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_ids = batch["doc_id"].drop_null()
        doc_ids = doc_ids if len(doc_ids) else batch["doc_id"]
        block = {"part": [TaskContext.get().partitionId()], "before": [token_offset]}
        block |= {
            "first_id": doc_ids[:1],
            "last_id": doc_ids[-1:],
            "doc_ids": _to_single_list_array(batch["doc_id"]),
        }
        yield pa.record_batch(
            block
            | {
                "sizes": _to_single_list_array(np.diff(offsets) + 1),
                "ids": [ids.astype(id_type).tobytes()],
            }
        )
        token_offset += len(ids)


def _count(size: int, id_type: str, batches: Batches) -> Batches:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            counts += np.bincount(
                np.frombuffer(ids.as_buffer(), id_type), minlength=size
            )
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _encode_blocks(codebook: Broadcast, id_type: str, batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(len(batch)):
            bits, checkpoints = codebook.value.encode(
                np.frombuffer(batch["ids"][row_index].as_buffer(), id_type)
            )
            block = {
                name: batch[name][row_index : row_index + 1]
                for name in batch.schema.names
                if name != "ids"
            }
            encoded_columns = {
                "bits": [bits],
                "checkpoints": _to_single_list_array(checkpoints),
                "crc32": [zlib.crc32(bits)],
            }
            yield pa.record_batch(block | encoded_columns)


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents, breaking ties by input partition id so heavily duplicated rows can be split."""
    sort_order = [asc_nulls_last("doc_id"), "text_hash", "task"]
    sort_keys = [
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("task"),
    ]
    return (
        docs.select(*sort_keys, "text")
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select("doc_id", "text")
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    max_code_bits: int = 20,
    stride: int = 256,
) -> dict:
    """Tokenize ``docs``, append ``end_id`` to each, write them to a new ``folder`` and return the manifest.

    ``tokenizer_json`` is the content of a tokenizer file. Huffman codes are limited to ``max_code_bits``, and a
    checkpoint is stored every ``stride`` tokens.
    """
    spark = docs.sparkSession
    if end_id < 0 or stride < 1:
        raise ValueError("end_id must not be negative, and stride must be positive")
    if files.exists(spark, f"{folder}/blocks"):
        raise FileExistsError(f"{folder} holds tokens already")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(tokenizer_json), end_id, id_type
    )
    tokenized_df = materialize(
        map_partitions(_sort_documents(docs), tokenize, f"{_BLOCK_SCHEMA}, ids binary"),
        **LARGE_ROW_WRITE_OPTIONS,
    )

    partial_counts_df = map_partitions(
        tokenized_df.select("ids"),
        partial(_count, vocab_size, id_type),
        "id bigint, uses bigint",
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    lengths = code_lengths(counts, max_code_bits)

    encode = partial(
        _encode_blocks, spark.sparkContext.broadcast(Codebook(lengths, stride)), id_type
    )
    encoded_df = map_partitions(
        tokenized_df,
        encode,
        f"{_BLOCK_SCHEMA}, bits binary, checkpoints array<bigint>, crc32 bigint",
    )
    encoded_df.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/blocks")

    block_token_count = aggregate(
        "sizes", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    partition_sizes = dict(
        tokenized_df.groupBy("part").agg(F.sum(block_token_count)).collect()
    )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "stride": stride,
        "n_tokens": int(counts.sum()),
        "n_bits": int(counts @ lengths),
        "part_starts": sizes_to_offsets(
            [
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0) + 1)
            ]
        ).tolist(),
        "code_lengths": lengths.tolist(),
    }
    files.publish_text(spark, f"{folder}/manifest.json", json.dumps(manifest))
    return manifest


def _decode_blocks(
    codebook: Broadcast,
    part_starts: Broadcast,
    id_range: tuple[int, int] | None,
    batches: Batches,
) -> Batches:
    for batch in batches:
        for row_index in range(len(batch)):
            block = {name: batch[name][row_index] for name in batch.schema.names}
            bits = block["bits"].as_buffer()
            doc_ids = block["doc_ids"].values
            if zlib.crc32(bits) != block["crc32"].as_py():
                raise ValueError(
                    f"the block that begins with document {block['first_id']} is damaged"
                )
            start, stop = 0, len(doc_ids)
            if id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = np.searchsorted(non_null_ids, id_range[0])
                stop = np.searchsorted(non_null_ids, id_range[1], "right")
            offsets = sizes_to_offsets(block["sizes"].values.to_numpy())[
                start : max(start, stop) + 1
            ]
            ids = codebook.value.decode(
                bits, block["checkpoints"].values.to_numpy(), offsets[0], offsets[-1]
            )
            buffers = [
                None,
                pa.py_buffer(4 * (offsets - offsets[0])),
                pa.py_buffer(ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": part_starts.value[block["part"].as_py()]
                    + block["before"].as_py()
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(offsets) - 1, buffers
                    ).cast(pa.binary()),
                }
            )


def read_tokens(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, including the end-of-document token. Given ``id_range``, an
    inclusive ``doc_id`` range, blocks outside it are skipped and decoding starts at the nearest checkpoint.
    """
    manifest = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    if manifest.get("format") != FORMAT:
        raise ValueError(f"{folder} is not in the format {FORMAT}")
    blocks_df = spark.read.parquet(f"{folder}/blocks")
    if id_range:
        blocks_df = blocks_df.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    codebook = spark.sparkContext.broadcast(
        Codebook(np.array(manifest["code_lengths"]), manifest["stride"])
    )
    decode = partial(
        _decode_blocks,
        codebook,
        spark.sparkContext.broadcast(manifest["part_starts"]),
        id_range,
    )
    return map_partitions(
        blocks_df, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
