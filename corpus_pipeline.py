"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept and decides on them: which go, or which
passages go.  ``run`` writes each stage's result as Parquet in the shared folder and reads it again,
so that a stage starts from a table and not from the work of all before it.

Every stage looks at whole texts of any length and gives an empty table for an empty one.  Columns beside
``doc_id`` and ``text`` pass through as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.byte_bpe import encode_texts, ranks_file
from feedtables.llm.leaks import find_leaks
from feedtables.llm.near_duplicates import join_near_duplicates
from feedtables.llm.passages import remove_repeated_passages
from feedtables.llm.repetition import judge_quality
from feedtables.session import staging_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not, and equal rows fare alike."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, and all others.

    One of several equal rows stays.  Texts without words, null ones included, are like nothing and stay.
    """
    return join_near_duplicates(docs).where("is_first").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that one with a smaller id has.

    Null texts stay null, and rows with equal ids keep what they share.
    """
    out = remove_repeated_passages(docs).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else out


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item; null texts have none, and without items all stay."""
    found = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids; null and empty texts have none."""
    return encode_texts(docs, ranks_file())


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = staging_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
