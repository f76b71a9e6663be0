"""Token ids of a corpus in compressed files, in the order of the documents.

Format.  A folder ``blocks`` has one row for each block of about ``BLOCK`` tokens: its ``part`` and its
``start`` in that part (their order is that of the tokens), the ``ids`` of its documents and how many tokens each has, the
rANS ``stream`` with its checkpoints, and a CRC-32 of the tokens.  Each block decodes by itself with the
table in folder ``frequencies``, which all share.  A document is never split between blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.rans import Block, Coder, share_out
from feedtables.llm.word_tokens import VOCABULARY, word_token_ids
from feedtables.session import staging_path

BLOCK = 1 << 20
BLOCKS = (
    "part int, start bigint, n_tokens bigint, ids array<bigint>, lengths array<bigint>, "
    "stream binary, states binary, places array<bigint>, crc bigint"
)


def _counts(tokens: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` token ids occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch["token_ids"]:
                found += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=size)
        seen = np.flatnonzero(found)
        yield pa.record_batch({"token": pa.array(seen), "n": pa.array(found[seen])})

    rows = tokens.select("token_ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[rows["token"].to_numpy()] = rows["n"].to_numpy()
    return out


def write_tokens(tokens: DataFrame, path: str, size: int = VOCABULARY) -> None:
    """Write ``tokens`` (id, token_ids as little-endian 16-bit numbers below ``size``) to ``path`` in order of id.

    Null ids come first; rows with equal ids stay next to each other.  No rows give a folder without blocks.
    """
    spark = tokens.sparkSession
    frequencies = share_out(_counts(tokens, size))
    table = spark.createDataFrame(pa.table({"token": pa.array(range(size), pa.int64()), "frequency": pa.array(frequencies, pa.int64())}))
    table.coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = Coder(frequencies), TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        held: list[np.ndarray] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            joined = np.concatenate(held)
            coded = coder.encode(joined)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_tokens": coded.size, "ids": ids, "lengths": [len(h) for h in held],
                "stream": coded.stream, "states": coded.states, "places": coded.places, "crc": zlib.crc32(joined.astype("<u4")),
            }], schema)

        for batch in batches:
            for id_, tokens_ in zip(batch["id"].to_pylist(), batch["token_ids"]):
                ids.append(id_)
                held.append(np.frombuffer(tokens_.as_buffer(), "<u2").copy())
                waiting += len(held[-1])
                if waiting >= BLOCK:
                    yield block()
                    ids, held, waiting, start = [], [], 0, start + waiting
        if ids:
            yield block()

    numbers = pa.list_(pa.int64())
    schema = pa.schema([
        ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", numbers), ("lengths", numbers),
        ("stream", pa.binary()), ("states", pa.binary()), ("places", numbers), ("crc", pa.int64()),
    ])
    tokens = tokens.select("id", "token_ids")
    tokens.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder that ``write_tokens`` made: id, ``start`` (tokens before it) and ``token_ids`` (32 bits each)."""
    table = spark.read.parquet(f"{path}/frequencies").toArrow()
    frequencies = np.zeros(len(table), np.uint32)
    frequencies[table["token"].to_numpy()] = table["frequency"].to_numpy()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One number for each task that wrote.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toArrow()
    before = dict(zip(parts["part"].to_pylist(), (np.cumsum(parts["n"].to_numpy()) - parts["n"].to_numpy()).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                joined = coder.decode(Block(row["n_tokens"], row["stream"], row["states"], row["places"])).astype("<u4")
                if zlib.crc32(joined) != row["crc"]:
                    raise ValueError(f"the block at {row['start']} of part {row['part']} is damaged")
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                yield pa.record_batch({
                    "id": pa.array(row["ids"], pa.int64()),
                    "start": pa.array(before[row["part"]] + row["start"] + ends - row["lengths"], pa.int64()),
                    "token_ids": pa.array([joined[e - n : e].tobytes() for n, e in zip(row["lengths"], ends)], pa.binary()),
                })

    return blocks.mapInArrow(decode, "id bigint, start bigint, token_ids binary")


def tokenizer_file() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, as read back from token files of all: where its tokens start, how many they are, and their CRC-32."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held = staging_path(spark, "token-ids")
    word_token_ids(documents, tokenizer_file(), end=1).write.option("compression", "zstd").parquet(held)
    path = staging_path(spark, "token-files")
    write_tokens(spark.read.schema("id bigint, token_ids binary").parquet(held), path)
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
