"""Line-delimited text files as a line table: file_name, line_no, value.

Files are cut into blocks of bytes, one row for each.  A first pass counts the
lines that begin in each block; the counts of the blocks before it give the
number of its first line, and a second pass reads each block's lines with
their numbers.  Only the counts are shuffled, and no line is joined to anything.

A line ends at a line feed, a carriage return or both together.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 32 << 20
BATCH_LINES = 10_000
# Read behind the end of a block at once, to find where its last line ends.
AHEAD_BYTES = 64 << 10
FEED, RETURN = 10, 13


def _ends(data: np.ndarray) -> np.ndarray:
    """Where lines end: the last byte of each terminator.  A carriage return at the very end is not taken for one."""
    found = data == FEED
    found[:-1] |= (data[:-1] == RETURN) & (data[1:] != FEED)
    return np.flatnonzero(found)


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem().open_input_file(path.removeprefix("file:"))
    files, name = pa.fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return files.open_input_file(name)


def _starts(file: pa.NativeFile, start: int, end: int) -> tuple[bytes, int, np.ndarray]:
    """The bytes of a block, with one on either side; where they begin; and where its lines do, as offsets in them."""
    low = max(0, start - 1)
    data = file.read_at(min(end + 1, file.size()) - low, low)
    starts = _ends(np.frombuffer(data, np.uint8)) + 1
    if start == 0:
        starts = np.concatenate([[0], starts])
    return data, low, starts[starts + low < min(end, file.size())]


def count_lines(path: str, start: int, end: int) -> int:
    """How many lines begin from byte ``start`` up to ``end``."""
    with _open(path) as file:
        return len(_starts(file, start, end)[2])


def read_lines(path: str, start: int, end: int) -> Iterator[list[bytes]]:
    """The lines that begin from byte ``start`` up to ``end``, whole and without their terminators."""
    with _open(path) as file:
        data, low, starts = _starts(file, start, end)
        if not len(starts):
            return
        # The last line may go on for any number of bytes.
        last, size = data[starts[-1] :], file.size()
        while not len(found := _ends(np.frombuffer(last, np.uint8))) and low + starts[-1] + len(last) < size:
            last += file.read_at(AHEAD_BYTES, low + int(starts[-1]) + len(last))
        lines = [data[a:b] for a, b in zip(starts[:-1], starts[1:])] + [last[: found[0] + 1] if len(found) else last]
        for at in range(0, len(lines), BATCH_LINES):
            yield [_bare(line) for line in lines[at : at + BATCH_LINES]]


def _bare(line: bytes) -> bytes:
    if line.endswith(b"\r\n"):
        return line[:-2]
    return line[:-1] if line.endswith((b"\n", b"\r")) else line


def scan_text_lines(spark: SparkSession, paths: str | list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per line of every file: file_name, line_no (0-based in its file), value.

    ``paths`` are files or folders in a file system that both Spark and Arrow can open.  Blank lines are
    kept as empty text, and so is everything else but the terminators, a byte-order mark included; invalid
    bytes read as U+FFFD.  An empty file has no lines.
    """
    files = spark.read.format("binaryFile").load(paths).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_bytes).cast("bigint")))
    blocks = files.select("path", starts.alias("start")).withColumn("end", F.col("start") + block_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("n", pa.array([count_lines(*block.values()) for block in batch.to_pylist()], pa.int64()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                number = block["first"]
                for lines in read_lines(block["path"], block["start"], block["end"]):
                    yield pa.record_batch({
                        "path": pa.array([block["path"]] * len(lines)),
                        "line_no": pa.array(range(number, number + len(lines)), pa.int64()),
                        "value": pa.array([line.decode("utf-8", "replace") for line in lines]),
                    })
                    number += len(lines)

    # Blocks are dealt to as many tasks as the session uses, however few files or folders hold them.
    spread = blocks.repartition("path", "start")
    counts = spread.mapInArrow(count, "path string, start bigint, end bigint, n bigint")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counts.select("path", "start", "end", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    lines = numbered.repartition("path", "start").mapInArrow(read, "path string, line_no bigint, value string")
    return lines.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "line_no", "value")
