"""A prefix trie of conversations: which share their first turns, and how much text that saves.

Every node stands for one sequence of first turns.  A prefix is told by a digest that grows with each
turn.  Conversations are cut into blocks of ``BLOCK`` turns and grouped by the digests at the ends of
their blocks first.  Turns inside a block are grouped only where several different blocks follow the
same prefix; a block without siblings has the same members at each of its turns.

Figures over subtrees need no walk through the tree.  Each node belongs to its smallest member, so every
conversation has the nodes from where it leaves all smaller ones; what it shares with those, and
whether it ends in a leaf of its own, is added up over the members of each node.

* A first turn in a third of all conversations costs one row for each partition and block.
* A very long conversation is numbered and digested in pieces, which lie in many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtables.session import reliable_checkpoint

#: Turns in a block.
BLOCK = 4
#: Turn numbers in a piece of a conversation that one task orders.
PIECE = 1 << 14
#: Conversation ids that are written as one text.
CHUNK = 1 << 16
#: Copies of a shared node that children look up, so that those of one node lie in several tasks.
COPIES = 16
_STEP = ["depth", "node", "parent", "upto", "chars"]


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns as steps: their depth, the digest of all turns up to them and of those before, and the characters so far."""
    piece = ["id", "piece"]
    earlier = Window.partitionBy("id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.withColumn("piece", F.coalesce(F.expr(f"turn div {PIECE}"), F.lit(-(2**62))))
    sizes = rows.groupBy(*piece).agg(F.count("*").alias("n"))
    # Only conversations of several pieces have anything before a piece.
    later = sizes.withColumn("before", F.sum("n").over(earlier)).where("before is not null").select(*piece, "before")
    order = Window.partitionBy(*piece).orderBy(F.col("turn").asc_nulls_first(), "role", "chars", "a")
    rows = rows.join(later, piece, "left").withColumn("at", F.coalesce("before", _zero()) + F.row_number().over(order) - 1)
    rows = rows.withColumns({x: F.xxhash64("at", x) for x in "ab"})

    totals = {"a": F.bit_xor, "b": F.bit_xor, "chars": F.sum}
    long_ = rows.join(later.select("id").distinct(), "id", "left_semi").groupBy(*piece).agg(*[f(x).alias(x) for x, f in totals.items()])
    passed = long_.select(*piece, *[f(x).over(earlier).alias(f"{x}_passed") for x, f in totals.items()])
    so_far = Window.partitionBy(*piece).orderBy("at")
    rows = rows.withColumns({f"{x}_here": f(x).over(so_far) for x, f in totals.items()}).join(passed, piece, "left")
    node = {x: F.col(f"{x}_here").bitwiseXOR(F.coalesce(f"{x}_passed", _zero())) for x in "ab"}
    return rows.select(
        "id", (F.col("at") + 1).alias("depth"),
        F.struct(*[digest.alias(x) for x, digest in node.items()]).alias("node"),
        F.struct(*[digest.bitwiseXOR(F.col(x)).alias(x) for x, digest in node.items()]).alias("parent"),
        (F.col("chars_here") + F.coalesce("chars_passed", _zero())).alias("upto"), "chars",
    )


def _blocks(steps: DataFrame, everyone: DataFrame) -> DataFrame:
    """Blocks of each conversation: its steps in order, and ``after``, the node at its end.  Block 0 is the root."""
    nowhere = F.struct(_zero().alias("a"), _zero().alias("b"))
    root = everyone.select("id", _zero().alias("depth"), nowhere.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), _zero().alias("upto"), _zero().alias("chars"))
    block = F.expr(f"(depth + {BLOCK - 1}) div {BLOCK}").alias("block")
    blocks = steps.unionByName(root).groupBy("id", block).agg(F.sort_array(F.collect_list(F.struct(*_STEP))).alias("steps"))
    return blocks.withColumn("after", F.element_at("steps", -1)["node"])


def _grouped(classes: DataFrame, **sums) -> DataFrame:
    """The nodes in classes of equal blocks, with ``sums``: taken from the class, or gathered where it has siblings."""
    steps = classes.select("alone", *sums, F.inline("steps"))
    gathered = steps.where("not alone").groupBy(*_STEP).agg(*[f(name).alias(name) for name, f in sums.items()])
    return steps.where("alone").drop("alone").unionByName(gathered)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), and the node at which each conversation ends.

    Nodes have ``node`` (a digest), ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that of the
    parent, null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on) and
    ``saved_chars``: the characters that members repeat of each other from this turn on.  Ends have ``conv_id``
    and ``node``.

    Turns are ordered by ``turn``, null first; those with equal numbers by role, length and digest.  A null
    role or text counts as empty.  ``conversations`` may name more ids (``conv_id``), which are members of
    the root even without turns.  Repeated rows are turns of their own, rows without a conv_id are left
    out, further columns are not read, texts may have any length, and an empty table has no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
        F.length(text).cast("bigint").alias("chars"), *[F.xxhash64(F.lit(seed), role, text).alias(x) for seed, x in enumerate("ab")],
    )
    # Texts are read once; from here on a turn has a few numbers.
    rows = reliable_checkpoint(rows)
    named = rows.select("id")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select("conv_id"))
    everyone = named.distinct()
    blocks = reliable_checkpoint(_blocks(_numbered(rows), everyone))

    # Equal blocks after the same prefix form a class; the digest at its end tells both.
    classes = blocks.groupBy("after").agg(F.count("*").alias("n_convs"), F.min("id").alias("conv_id"), F.min("steps").alias("steps"))
    before = F.col("steps")[0]["parent"]
    lone = classes.groupBy(before.alias("before")).agg(F.count("*").alias("n"), F.min("after").alias("after")).where("n = 1")
    classes = classes.join(lone.select("after", F.lit(True).alias("alone")), "after", "left")
    classes = reliable_checkpoint(classes.withColumn("alone", F.coalesce("alone", F.lit(False))))
    nodes = _grouped(classes, n_convs=F.sum, conv_id=F.min)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = reliable_checkpoint(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", _zero())))

    # A conversation's own nodes begin where it leaves all smaller ones.
    owners = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "parent", (F.col("upto") - F.col("chars")).alias("shared"))).alias("top"),
        F.max(F.struct("depth", (F.col("n_children") == 0).cast("bigint").alias("leaf"))).alias("last"),
    ).select("conv_id", "top.*", "last.leaf", F.pmod(F.xxhash64("conv_id"), F.lit(COPIES)).alias("copy"))
    parents = nodes.where("n_convs > 1").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(_zero(), F.lit(COPIES - 1))).alias("copy")
    )
    owners = reliable_checkpoint(owners.join(parents, ["parent", "copy"], "left").select("conv_id", F.col("depth").alias("top"), "shared", "leaf", "parent_conv_id"))

    last = F.struct("block", "after", F.element_at("steps", -1)["upto"].alias("shared"))
    ends = blocks.groupBy("id").agg(F.max(last).alias("last")).select(F.col("id").alias("conv_id"), "last.after", "last.shared")
    # A conversation without nodes of its own shares all it has.
    parts = ends.join(owners.select("conv_id", F.col("shared").alias("own"), "leaf"), "conv_id", "left").select(
        F.col("conv_id").alias("id"), F.coalesce("own", "shared").alias("shared"), F.coalesce("leaf", _zero()).alias("n_leaves")
    )
    sums = blocks.select("id", "after").join(parts, "id").groupBy("after").agg(F.sum("shared").alias("shared"), F.sum("n_leaves").alias("n_leaves"))
    totals = _grouped(classes.drop("n_convs", "conv_id").join(sums, "after"), shared=F.sum, n_leaves=F.sum)
    found = nodes.join(totals.select("node", F.col("shared").alias("all_shared"), "n_leaves"), "node").join(owners.drop("leaf"), "conv_id")
    repeated = F.col("all_shared") - F.col("shared") - (F.col("n_convs") - 1) * (F.col("upto") - F.col("chars"))
    result = found.select(
        "node", "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", repeated.alias("saved_chars"),
    )
    return result, ends.select("conv_id", F.col("after").alias("node"))


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with ``ends_sha256``, the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are written in chunks of bounded size, and the chunks of a node are read one after the other, so
    that a node at which a third of all conversations end is never held as one text.
    """
    chunk = F.shiftright("conv_id", CHUNK.bit_length() - 1).alias("chunk")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = ends.groupBy("node", chunk).agg(ids.alias("ids")).select("node.a", "node.b", "chunk", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, running.hexdigest())])

    ordered = chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk")
    told = ordered.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")
    told = told.select(F.struct("a", "b").alias("node"), "ends_sha256")
    return nodes.join(told, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "ends_sha256": pa.array(digests, pa.string())})
