"""Shards of bounded size by extendible hashing, with DataFrame functions only.

Each row has a 64-bit hash.  A directory is indexed by the first bits of it: at first all rows share
one bucket, and only a bucket over the byte limit splits, on the next bit, until all fit.  Splitting
works on the bytes under each hash prefix, never on the rows, so a corpus of any size needs one
pass for the counts and one to look up the bucket of each row.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtables.llm.rows import REST, carry, restore
from feedtables.session import reliable_checkpoint

#: Bytes of text in a shard, at most.
LIMIT = 64 << 20
RESULTS = ["shard", "n_bytes", "shard_bytes"]


def _cell(bits: int) -> Column:
    """The first bits of the hash as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("bigint")


def _directory(sizes: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For each cell of ``high`` bits, its bucket: the first prefix of ``low`` bits or more that fits, else null."""
    cells = sizes.groupBy(_cell(high).alias("cell")).agg(
        F.sum("n_bytes").alias("bytes"), F.min("hash").alias("least"), F.max("hash").alias("most")
    )
    # A longer prefix has no more bytes, so every prefix is counted once, from the cells below it.
    prefixes = reliable_checkpoint(cells).withColumn("bits", F.explode(F.sequence(F.lit(low), F.lit(high))))
    prefixes = prefixes.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {high} - bits)"))
    buckets = prefixes.groupBy("bits", "prefix").agg(
        F.sum("bytes").alias("bytes"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    fits = buckets.where((F.col("bytes") <= limit) | (F.col("least") == F.col("most"))).select("bits", "prefix", F.col("bytes").alias("held"))
    return reliable_checkpoint(
        prefixes.join(fits, ["bits", "prefix"], "left")
        .groupBy("cell")
        .agg(F.min(F.when(F.col("held").isNotNull(), F.struct("bits", "prefix", "held"))).alias("bucket"))
    )


def _hashed_rows(documents: DataFrame, text_column: str) -> DataFrame:
    """``documents`` with their bytes of text and a hash of all columns that Spark can hash."""
    rows = carry(documents, text=text_column)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema[REST].dataType.fields}
    others = [F.col(f"{REST}.`{name}`") for name, kind in kinds.items() if "map<" not in kind and "variant" not in kind]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return rows.select("text", REST, F.xxhash64("text", *others).alias("hash"), size.alias("n_bytes"))


def _tell_copies_apart(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """``rows`` with a new hash for each one whose hash is ``crowded``, made with a number of its own.

    The numbers depend on how Spark happened to read the rows, so the result is written before it is used.
    """
    marked = rows.join(crowded.select("hash", F.lit(True).alias("crowded")), "hash", "left").withColumn("number", F.monotonically_increasing_id())
    apart = F.when(F.col("crowded"), F.xxhash64("hash", "number")).otherwise(F.col("hash"))
    return reliable_checkpoint(marked.select("text", REST, apart.alias("hash"), "n_bytes"))


def assign_shards(documents: DataFrame, text_column: str = "text", limit: int = LIMIT) -> DataFrame:
    """``documents`` with ``shard``, the first bits of the row's hash that its bucket covers, as text.

    Adds ``n_bytes`` of the row's text and ``shard_bytes``, which is at most ``limit`` unless the shard is a
    single text that is longer.  Equal rows share a shard if they fit, and else are spread over several.  If
    all texts fit in one shard, its name is the empty text.

    Null and empty texts count 0 bytes.  An empty table gives an empty table.
    """
    rows = _hashed_rows(documents, text_column)

    def count(rows: DataFrame) -> DataFrame:
        texts = F.count_if(F.col("n_bytes") > 0).alias("n_texts")
        return reliable_checkpoint(rows.groupBy("hash").agg(F.sum("n_bytes").alias("n_bytes"), texts))

    sizes = count(rows)
    crowded = sizes.where((F.col("n_texts") > 1) & (F.col("n_bytes") > limit))
    if not crowded.isEmpty():
        rows = _tell_copies_apart(rows, crowded)
        sizes = count(rows)
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, min(64, 3 + ceil(log2(max(1, total / limit))))
    out = rows.withColumn("bucket", F.lit(None).cast("struct<bits:int,prefix:bigint,held:bigint>"))
    while True:
        found = _directory(sizes, low, high, limit).withColumnsRenamed({"cell": f"cell{high}", "bucket": f"bucket{high}"})
        out = out.join(found, _cell(high) == F.col(f"cell{high}"), "left").withColumn("bucket", F.coalesce("bucket", f"bucket{high}"))
        full = found.where(F.col(f"bucket{high}").isNull()).select(f"cell{high}")
        if high == 64 or full.isEmpty():
            break
        sizes = sizes.join(full, _cell(high) == F.col(f"cell{high}"), "left_semi")
        low, high = high + 1, min(64, high + 8)
    bits = F.lpad(F.bin("bucket.prefix"), F.col("bucket.bits"), "0")
    out = out.withColumns({"shard": F.when(F.col("bucket.bits") == 0, "").otherwise(bits), "shard_bytes": F.col("bucket.held")})
    return restore(out, documents, {text_column: "text"}, RESULTS)


def write_shards(documents: DataFrame, path: str, text_column: str = "text", limit: int = LIMIT) -> None:
    """Write ``documents`` as Parquet with a folder, and one task, for each shard."""
    assign_shards(documents, text_column, limit).repartition("shard").write.partitionBy("shard").parquet(path)


def shard_report(spark, folder: str) -> DataFrame:
    """For every document: its shard, its bytes of text and those of the whole shard."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", *RESULTS)
