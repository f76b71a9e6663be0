"""Token ids of whole texts by a byte-level BPE vocabulary, and the bytes of token ids.

Text is encoded with the tiktoken library from a local file of ranks, without special tokens.  Long
texts are first cut where the split pattern always ends a match, so that the library never holds
more than a piece of one; the ids are the same as those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.rows import adding, carry, restore
from feedtables.llm.words import sliced

#: How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, and bytes of text in a batch of results.
PIECE = 1 << 16
BATCH_BYTES = 4 << 20
# No match goes on from a letter to a space.
_CUT = regex.compile(r"(?<=\p{L})(?= )")
# A longer run of white space overflows the library's pattern matcher; it is one match, without its last character if text follows.
_RUN = regex.compile(r"\p{White_Space}{%d,}" % PIECE)


@functools.cache
def load(path: str) -> tiktoken.Encoding:
    """The vocabulary in a file of base64 tokens and ranks; read once by each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces that split alone as they do together, of about ``PIECE`` characters where it has spaces."""
    start = 0
    while len(text) - start > 2 * PIECE:
        cut = _CUT.search(text, start + PIECE)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text."""
    if len(text) <= 2 * PIECE:
        return encoding.encode_to_numpy(text, disallowed_special=())
    found, start = [], 0
    for run in _RUN.finditer(text):
        found += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start : run.start()])]
        start = run.end() - (run.end() < len(text))
        found.append(np.array(encoding._encode_single_piece(text[run.start() : start]), np.uint32))
    found += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start:])]
    return np.concatenate(found)


def _with_ids(batch: pa.RecordBatch, path: str) -> pa.RecordBatch:
    encoding = load(path)
    ids = [encode(encoding, text or "") for text in batch["text"].to_pylist()]
    starts = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
    return batch.append_column("token_ids", pa.ListArray.from_arrays(starts.astype(np.int32), flat))


def _with_bytes(batch: pa.RecordBatch, path: str) -> pa.RecordBatch:
    encoding = load(path)
    texts = [encoding.decode_bytes(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch["token_ids"]]
    return batch.append_column("decoded", pa.array(texts, pa.binary()))


def encode_texts(documents: DataFrame, ranks: str, text_column: str = "text", decode: bool = False) -> DataFrame:
    """``documents`` with ``token_ids``, the ids of the whole text; with ``decode`` also ``decoded``, the bytes they stand for.

    ``ranks`` is the path of the vocabulary on every worker.  Null and empty texts have no ids.  Rows are
    independent: repeated rows give repeated results and an empty table an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            batch = _with_ids(batch, ranks)
            yield _with_bytes(batch, ranks) if decode else batch

    rows = carry(documents, text=text_column)
    results = ["token_ids", "decoded"] if decode else ["token_ids"]
    out = rows.mapInArrow(run, adding(rows, "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"))
    return restore(out, documents, {text_column: "text"}, results)


def decode_ids(tokens: DataFrame, ranks: str, ids_column: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its ids stand for; no ids or null give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_bytes(batch, ranks)

    rows = carry(tokens, token_ids=ids_column)
    return restore(rows.mapInArrow(run, adding(rows, "decoded binary")), tokens, {ids_column: "token_ids"}, ["decoded"])


def ranks_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_id_report(spark, folder: str) -> DataFrame:
    """For every document: how many tokens it has, and digests of their ids and of the bytes decoded from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, ranks_file(), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
