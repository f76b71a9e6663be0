"""Jobs comparing a new import with the tables an earlier load left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from feedtables.feed import FeedTables
from feedtables.operators import schedules, tables
from feedtables.session import reliable_checkpoint, staging_path
from feedtables.sinks.store import TableStore
from feedtables.plans.records import explode_segments, project_service, schedules_nested

TEXT_COLUMNS = ["uid", "train_category", "train_service_code", "scheduleDayRuns"]
DATE_COLUMNS = ["schedule_start_date", "schedule_end_date"]

SERVICE_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("uid", StringType()),
    StructField("train_category", StringType()),
    StructField("train_service_code", StringType()),
    StructField("scheduleDayRuns", StringType()),
    StructField("schedule_start_date", DateType()),
    StructField("schedule_end_date", DateType()),
])


def bind_service_rows(rows: DataFrame) -> DataFrame:
    """Service rows from positional ``values`` arrays, checked for arity."""
    service_id = F.try_variant_get(F.get("values", F.lit(0)), "$", "string")
    return tables.bind_columns(rows, "values", SERVICE_SCHEMA, F.coalesce(service_id, F.lit("without an id")))


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The import's parent rows fitted to the service table's column types."""
    return tables.conform_services(project_service(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """New parent ids the service table's primary key would reject."""
    existing = FeedTables(spark, folder).loaded_service
    return tables.primary_key_violations(project_service(spark, folder).select("id"), existing)


def end_before_start_services(spark: SparkSession, folder: str) -> DataFrame:
    """Parents of a new import whose end date is before their start date."""
    parents = project_service(spark, folder).select(
        "id", "uid", *DATE_COLUMNS,
        F.when(F.col("schedule_end_date") < F.col("schedule_start_date"), F.lit(True)).alias("_reversed"),
    )
    return schedules.rows_where_present(parents, "_reversed").drop("_reversed")


def orphan_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Stored child rows whose parent is missing from the parent table."""
    t = FeedTables(spark, folder)
    parents = t.loaded_service.select(F.col("id").alias("service_id"))
    return t.loaded_segment.join(parents, "service_id", "left_anti")


def childless_services(spark: SparkSession, folder: str) -> DataFrame:
    """Stored parents that no child row points to."""
    t = FeedTables(spark, folder)
    children = t.loaded_segment.select(F.col("service_id").alias("id")).where(F.col("id").isNotNull())
    return t.loaded_service.join(children, "id", "left_anti").select(
        "id", F.rtrim("uid").alias("uid"), *DATE_COLUMNS
    )


def _differs(a: Column, b: Column) -> Column:
    return (~a.eqNullSafe(b)).cast("int")


def reconcile_loaded_services(spark: SparkSession, folder: str) -> DataFrame:
    """Ids present on one side only, or whose parent rows differ, with the count of differing columns."""
    new = project_service(spark, folder).select(
        "id", *[F.col(c).alias(f"n_{c}") for c in TEXT_COLUMNS + DATE_COLUMNS]
    )
    old = FeedTables(spark, folder).loaded_service.select(
        "id",
        F.col("uid").alias("o_uid"),
        F.col("train_category").alias("o_train_category"),
        F.col("train_service_code").alias("o_train_service_code"),
        F.col("scheduledayruns").alias("o_scheduleDayRuns"),
        *[F.col(c).alias(f"o_{c}") for c in DATE_COLUMNS],
    ).withColumn("_old", F.lit(True))
    joined = new.withColumn("_new", F.lit(True)).join(old, "id", "full_outer")
    n_changed = sum(
        (_differs(F.rtrim(f"n_{c}"), F.rtrim(f"o_{c}")) for c in TEXT_COLUMNS),
        F.lit(0),
    ) + sum((_differs(F.col(f"n_{c}"), F.col(f"o_{c}")) for c in DATE_COLUMNS), F.lit(0))
    status = (
        F.when(F.col("_old").isNull(), F.lit("only_new"))
        .when(F.col("_new").isNull(), F.lit("only_loaded"))
        .when(n_changed > 0, F.lit("changed"))
    )
    return joined.select(
        "id",
        status.alias("status"),
        F.when(status == "changed", n_changed).otherwise(F.lit(0)).cast("int").alias("n_changed"),
    ).where(F.col("status").isNotNull())


def _point_counts(children: DataFrame, side: str) -> DataFrame:
    return children.groupBy(
        "service_id",
        F.rtrim("tiploc").alias("tiploc"),
        F.rtrim("departure").alias("departure"),
        F.rtrim("arrival").alias("arrival"),
    ).agg(F.count(F.lit(1)).alias(side))


def reconcile_loaded_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Services whose multiset of calling points differs between a new import and the stored rows."""
    new = _point_counts(explode_segments(spark, folder), "n_new")
    old = _point_counts(FeedTables(spark, folder).loaded_segment, "n_loaded")
    keys = ["service_id", "tiploc", "departure", "arrival"]
    on = [new[k].eqNullSafe(old[k]) for k in keys]
    joined = new.join(old, on, "full_outer").select(
        F.coalesce(new["service_id"], old["service_id"]).alias("service_id"),
        F.coalesce(new["n_new"], F.lit(0)).alias("a"),
        F.coalesce(old["n_loaded"], F.lit(0)).alias("b"),
    )
    per_service = joined.groupBy("service_id").agg(
        F.sum("a").alias("n_new"),
        F.sum("b").alias("n_loaded"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("n_only_new"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("n_only_loaded"),
    )
    return per_service.where((F.col("n_only_new") + F.col("n_only_loaded")) > 0).select(
        "service_id", *[F.col(c).cast("bigint") for c in ["n_new", "n_loaded", "n_only_new", "n_only_loaded"]]
    )


def upsert_into(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Replace stored parents (and all their children) by the new parents with the same ids.

    New records are validated and checkpointed first, so a faulty record
    fails the job before anything is written; the merged service and
    service_segment tables are then published together in one commit under
    ``target``.  Orphan children stay stored.  Returns one row per parent
    with text without trailing blanks and its number of children.
    """
    t = FeedTables(spark, folder)
    nested = reliable_checkpoint(schedules_nested(spark, folder))
    new_parents = tables.conform_services(schedules.parents_of(nested)).withColumnRenamed("scheduleDayRuns", "scheduledayruns")
    new_children = tables.conform_segments(schedules.children_of(nested))
    new_ids = new_parents.select("id")
    kept_parents = t.loaded_service.join(new_ids, "id", "left_anti")
    kept_children = t.loaded_segment.join(
        new_ids.withColumnRenamed("id", "service_id"), "service_id", "left_anti"
    )
    parents = new_parents.unionByName(kept_parents)
    children = new_children.unionByName(kept_children)
    store = TableStore(spark, target)
    p_folder, _ = store.stage("service", parents)
    c_folder, _ = store.stage("service_segment", children)
    store.commit(
        store.snapshot(),
        replace={"service": ([p_folder], parents.schema), "service_segment": ([c_folder], children.schema)},
    )
    snap = store.snapshot()
    stored_children = store.read("service_segment", snap=snap)
    counts = stored_children.groupBy(F.col("service_id").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    return store.read("service", snap=snap).join(counts, "id", "left").select(
        "id",
        *[F.rtrim(c).alias(c) for c in ["uid", "train_category", "train_service_code", "scheduledayruns"]],
        *DATE_COLUMNS,
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
    )


def upsert_services_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded tables after reloading the feed by id, written to a new target folder."""
    return upsert_into(spark, folder, staging_path(spark, "upsert_services_by_id"))
