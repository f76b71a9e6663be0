"""Groups of near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of 0.75 or more;
a document's component is everything that links reach from it.

Two sets that are near share a shingle among the first quarter of each, when all sets are sorted
rarest first.  Sets with identical prefixes and size form one group, and groups, not documents,
are joined on the shingles of their prefixes.  Pairs of groups are filtered by size and by how many
shingles they can still share; then groups are expanded and their members compared exactly.

Only components are wanted, so a pair that is connected already needs no comparison.  Two rounds
compare each group with one other, a hub that many share; they connect the thousands of members of
a large family by as many comparisons.  The last round compares everything that shares a prefix
shingle and is still apart, so no link between components is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.rows import restore
from feedtables.llm.shingles import NEAR, rare_first_sets
from feedtables.operators.graph import connected_components
from feedtables.session import reliable_checkpoint, staging_path

WIDTH = 5
HUB_ROUNDS = 2
RESULTS = ["n_shingles", "component_id", "is_first"]


def _sizes_fit(a: str, b: str) -> Column:
    """Whether two sets can be near by their sizes and by how many shingles of each no other set has."""
    (n, alone), (m, others_alone) = ((F.col(f"{x}n"), F.col(f"{x}n_alone")) for x in (a, b))
    return _enough(F.least(n - alone, m - others_alone), n + m)


def _enough(shared: Column, sizes: Column) -> Column:
    """Whether sets with these sizes, added up, are near when they share so many shingles."""
    return (100 + NEAR) * shared >= NEAR * sizes


def _written(rows: DataFrame, path: str, *by: str) -> DataFrame:
    """``rows`` as a table at ``path``, without the plan that made them."""
    rows.write.partitionBy(*by).option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written and no result reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs of kinds (src, dst) whose sets are near."""
    sets = sets.select("kind", "shingles")
    both = (
        pairs.join(sets.select(F.col("kind").alias("src"), F.col("shingles").alias("a")), "src")
        .join(sets.select(F.col("kind").alias("dst"), F.col("shingles").alias("b")), "dst")
        .select("src", "dst", F.size("a").alias("n"), F.size("b").alias("m"), F.size(F.array_intersect("a", "b")).alias("shared"))
    )
    return both.where(_enough(F.col("shared"), F.col("n") + F.col("m"))).select("src", "dst")


def _hub_pairs(postings: DataFrame, members: DataFrame, turn: int) -> DataFrame:
    """Each group's members with one member of one other group, or of their own.

    The first hub of a shingle is the text with the fewest shingles of its own: in a family of edited
    copies that is the one nearest to the original, and so to all others.
    """
    order = F.struct(F.when(F.lit(turn == 0), F.col("n_alone")), F.xxhash64("group", F.lit(turn)))
    hubs = postings.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "group", "n", "n_alone", "kind")).alias("hub"))
    chosen = (
        postings.join(hubs, "shingle")
        .where(_sizes_fit("", "hub."))
        .groupBy("group")
        .agg(F.min("hub").alias("hub"))
    )
    pairs = members.join(chosen, "group").select(F.col("kind").alias("src"), F.col("hub.kind").alias("dst"))
    return pairs.where("src != dst")


def _pairs_apart(postings: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs of members that can be near and are in different components so far."""
    members = members.join(labels.withColumnRenamed("vertex", "kind"), "kind", "left").select(
        "group", "kind", F.coalesce("component", "kind").alias("component")
    )
    placed = postings.select("shingle", "at", "n", "n_alone", "group").join(members.select("group", "component").distinct(), "group")
    # Most shingles now belong to one component; of the others, only what is outside the largest is joined to all.
    main = placed.groupBy("shingle").agg(
        F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    open_ = reliable_checkpoint(placed.join(main.where("low != high").select("shingle", "main"), "shingle"))
    a, b = open_.where("component != main").alias("a"), open_.alias("b")
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.component") < F.col("b.component"))
    apart = (F.col("a.component") != F.col("b.component")) & once
    side = [F.struct(F.col(f"{x}.group").alias("group"), F.col(f"{x}.component").alias("component"), F.col(f"{x}.n").alias("n")) for x in "ab"]
    left = side[0] < side[1]
    # Near sets have their first common shingle early enough for all the others to follow it.
    most = F.least(*(F.col(f"{x}.n") - F.col(f"{x}.at") for x in "ab"))
    fits = _sizes_fit("a.", "b.") & _enough(most, F.col("a.n") + F.col("b.n"))
    shared = (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & fits)
        .select(
            F.least(*side).alias("a"), F.greatest(*side).alias("b"),
            F.when(left, F.col("a.at")).otherwise(F.col("b.at")).alias("a_at"),
            F.when(left, F.col("b.at")).otherwise(F.col("a.at")).alias("b_at"),
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.max("a_at").alias("a_at"), F.max("b_at").alias("b_at"))
    )
    most = F.col("shared") + F.least(F.col("a.n") - F.col("a_at"), F.col("b.n") - F.col("b_at")) - 1
    # Members of one group meet on the group's own entry, which counts no shingle.
    fits = (F.col("a.group") == F.col("b.group")) | _enough(most, F.col("a.n") + F.col("b.n"))
    pairs = shared.where(fits).select("a", "b")
    for x, name in (("a", "src"), ("b", "dst")):
        ends = members.select(F.col("group").alias("g"), F.col("component").alias("c"), F.col("kind").alias(name))
        pairs = pairs.join(ends, (F.col(f"{x}.group") == F.col("g")) & (F.col(f"{x}.component") == F.col("c"))).drop("g", "c")
    return pairs.select("src", "dst")


def join_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, keep_text: bool = True
) -> DataFrame:
    """``documents`` with the size of each shingle set and the document's component.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the component) and ``is_first``, true for
    exactly one row of each component.  Letters A-Z count as lower case.  Without ``keep_text`` the text
    comes back as null, which saves writing it again.

    A text of fewer words than ``width`` has one shingle, the whole; null texts and texts without words
    have none and link with nothing.  Rows with equal ids are separate documents that share an id.  A
    component whose ids are all null has a null ``component_id``.  An empty table gives an empty table.
    """
    # Shingles are needed only until all links are known, so they are written apart from the documents.
    spark, path, sets_path = documents.sparkSession, staging_path(documents.sparkSession, "shingles"), staging_path(documents.sparkSession, "sets")
    found = rare_first_sets(documents, id_column, text_column, width, keep_text)
    found = found.withColumn("is_set", F.explode(F.when(F.col("kind").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    found = found.withColumns({
        "text": F.when(~F.col("is_set"), F.col("text")), "shingles": F.when(F.col("is_set"), F.col("shingles")),
    })
    found = _written(found, path, "is_set")
    rows, sets = found.where("not is_set"), found.where("is_set")
    prefix = F.col("n_shingles") - F.ceil(F.col("n_shingles") * NEAR / 100) + 1
    sets = _written(
        sets.dropDuplicates(["kind"])
        .withColumn("prefix", F.slice("shingles", F.lit(1), prefix.cast("int")))
        .select("kind", "shingles", "prefix", "n_alone", F.col("n_shingles").alias("n"), F.xxhash64("prefix", "n_shingles").alias("group")),
        sets_path,
    )
    _remove(spark, f"{path}/is_set=true")
    members = sets.select("group", "kind")
    groups = sets.groupBy("group").agg(F.min(F.struct("kind", "n", "n_alone", "prefix")).alias("first")).select("group", "first.*")
    postings = groups.select("group", "kind", "n", "n_alone", F.posexplode("prefix").alias("at", "shingle")).where("at >= n_alone")
    own = groups.select("group", "kind", "n", "n_alone", F.col("n_alone").alias("at"), F.col("group").alias("shingle"))
    postings = reliable_checkpoint(postings.unionByName(own))

    links = None
    for turn in range(HUB_ROUNDS):
        found = reliable_checkpoint(_links(_hub_pairs(postings, members, turn), sets))
        links = found if links is None else links.union(found)
    labels = connected_components(links)
    links = links.union(reliable_checkpoint(_links(_pairs_apart(postings, members, labels), sets)))
    labels = connected_components(links).withColumnRenamed("vertex", "kind")
    _remove(spark, sets_path)

    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "kind"))
    kinds = rows.where("kind is not null").groupBy("kind").agg(first.alias("first"))
    kinds = kinds.join(labels, "kind", "left").select("kind", "first", F.coalesce("component", "kind").alias("component"))
    heads = kinds.groupBy("component").agg(F.min("first").alias("head"))
    known = kinds.join(heads, "component").select("kind", "head")
    out = rows.join(known, "kind", "left").withColumns({
        "component_id": F.when(F.col("kind").isNull(), F.col("id")).otherwise(F.col("head.id")),
        "is_first": F.col("kind").isNull() | (F.col("id").eqNullSafe(F.col("head.id")) & (F.col("kind") == F.col("head.kind")) & ~F.col("again")),
    })
    return restore(out, documents, {id_column: "id", text_column: "text"}, RESULTS)


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """For every document: the size of its shingle set and its component of near duplicates."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return join_near_duplicates(documents, keep_text=False).select("doc_id", *RESULTS)
