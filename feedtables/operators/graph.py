"""Connected components of an edge list, as iterated DataFrame joins.

Every vertex has a label, a vertex of its component that is not larger.  Each
round a vertex looks at the labels that its neighbours' labels have.  The
smallest goes to the vertex and to the vertex that it was labelled with, so
whole groups join at once and long chains take few rounds.  Rounds repeat
until no label changes.  The
labels are written to the shared checkpoint folder every round and read back,
so the plan stays short and a lost executor recomputes one round, not all of
them.  A checkpointed frame would keep the size that Spark estimated for its
joins, the product of both sides: those numbers grow without bound from round
to round, whereas files have the size they have.
String comparison is by Unicode code point, so a component's label is its
smallest vertex in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.session import written_out


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (smallest vertex of its component) for an edge list.

    ``edges`` has columns src and dst; links are undirected.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = written_out(both.where(F.col("src") != F.col("dst")).distinct())
    vertices = edges.select(F.col("src").alias("vertex")).unionByName(
        edges.select(F.col("dst").alias("vertex"))
    ).distinct()
    labels = written_out(vertices.select("vertex", F.col("vertex").alias("component")))
    while True:
        up = labels.select(F.col("vertex").alias("component"), F.col("component").alias("up"))
        known = labels.select("vertex", "component").join(up, "component")
        near = both.join(known.select(F.col("vertex").alias("dst"), "up"), "dst").groupBy(F.col("src").alias("vertex")).agg(
            F.min("up").alias("near")
        )
        found = known.join(near, "vertex", "left")
        own = found.select("vertex", F.least("component", "up", "near").alias("label"), F.col("component").alias("before"))
        passed_on = found.where(F.col("near") < F.col("component")).select(
            F.col("component").alias("vertex"), F.col("near").alias("label"), F.lit(None).cast("string").alias("before")
        )
        labels = written_out(
            own.unionByName(passed_on).groupBy("vertex").agg(F.min("label").alias("component"), F.max("before").alias("before"))
        )
        if labels.where(F.col("component") != F.col("before")).isEmpty():
            return labels.select("vertex", "component")
