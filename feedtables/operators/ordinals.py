"""Gap-free 0-based ordinals in feed order, computed without a single-task sort.

A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id()`` has gaps and follows partition layout, not
file order.  Instead each file is cut into blocks of a few thousand line
positions, and the rows of each block are counted.  Blocks are put together in
groups: a running sum over the groups, in feed order, and one over the blocks
within each group give the number of rows before a block.  Within a block a
``row_number`` adds the local position.

The only shuffle of data rows is by (file_id, block), which the join with the
offsets and the in-block window share.  A file holding a third of all lines
is spread over many blocks, so no task holds more than a few of them.  The one
ordered sum sees a row for each group, one in some 16 million lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_LINES = 1 << 12
# Blocks of a file, or files that are ordered by their id alone, in one group.
GROUP = 1 << 12


def assign_ordinals(
    lines: DataFrame,
    file_keys: DataFrame | None,
    name: str = "ordinal",
    *,
    file_order: Sequence[str] = ("file_name",),
    line_order: Sequence[str] = ("line_no",),
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Add ``name``: the row's 0-based position over all ``lines``.

    Order: files by ``file_order`` columns of ``file_keys`` (then file_id),
    rows within a file by ``line_order``.  ``lines`` needs file_id and
    line_no; ``file_keys`` has one row per file_id, or is None to order files
    by file_id alone.  Apply it after a filter to number only the rows that
    pass.
    """
    block = F.expr(f"line_no div {int(block_lines)}")
    tagged = lines.withColumn("_block", block)
    counts = tagged.groupBy("file_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
    if file_keys is None:
        group = [F.expr(f"file_id div {GROUP}").alias("_range")]
        ordered: list[Column] = [F.col("_range")]
    else:
        counts = counts.join(file_keys.select("file_id", *file_order), "file_id", "left")
        group = [*file_order, "file_id", F.expr(f"_block div {GROUP}").alias("_range")]
        ordered = [*[F.col(c).asc_nulls_last() for c in file_order], F.col("file_id"), F.col("_range")]
    names = ["_range"] if file_keys is None else ["file_id", "_range"]
    counts = counts.withColumn("_range", group[-1])
    earlier = (Window.unboundedPreceding, -1)
    groups = counts.groupBy(*group[:-1], "_range").agg(F.sum("_n").alias("_n"))
    groups = groups.select(*names, F.coalesce(F.sum("_n").over(Window.orderBy(*ordered).rowsBetween(*earlier)), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*names).orderBy("file_id", "_block").rowsBetween(*earlier)
    offsets = (
        counts.select("file_id", "_block", "_range", F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_inside"))
        .join(groups, names)
        .select("file_id", "_block", (F.col("_start") + F.col("_inside")).alias("_base"))
    )
    within = Window.partitionBy("file_id", "_block").orderBy(*line_order)
    # An outer join never sends the lines themselves to the offsets, which may lie in one task.
    return (
        tagged.join(offsets, ["file_id", "_block"], "left")
        .withColumn(name, F.col("_base") + F.row_number().over(within) - F.lit(1))
        .drop("_block", "_base")
    )
