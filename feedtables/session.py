"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# JSON objects with a repeated key keep the last value, as the feed's
# producers expect; without this setting parse_json rejects such lines.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def enable_json_settings(spark: SparkSession) -> None:
    """Let parse_json accept repeated keys (last value wins)."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there, so the folder must
    be on storage every executor can reach.  It is read from the session and
    never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; staging needs a shared folder")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def staging_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_out(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh folder under the checkpoint root and read back, with its true size."""
    folder = staging_path(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
