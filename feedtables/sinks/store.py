"""Target tables kept as Parquet folders, changed together through a commit log.

A store is one folder.  Every write goes to a fresh staging folder that no
reader looks at; a change becomes visible only when a commit file naming the
folders of every table is created under ``_commits``.  Commit files are
numbered and renamed into place with "fail if it exists", so two writers cannot both
publish the same number.  The newest commit file is the state of all tables,
which makes a change to two tables atomic: readers see both changes or none,
and a run that stops before its commit leaves nothing visible.  A commit may
carry notes (which chunks or files it covered), which is what restartable
jobs read to find where to continue.

Staging folders of failed runs stay behind unreferenced; they never affect a
read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "_commits"


@dataclass
class TableState:
    """Committed state of one table: its data folders and schema."""

    folders: list[str]
    schema: str


@dataclass
class Snapshot:
    """The state of all tables as of one commit (seq -1: nothing committed yet)."""

    seq: int
    tables: dict[str, TableState] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class TableStore:
    """Named tables under ``root``, read and published as one unit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _rename_new(self, source, target) -> None:
        """Rename a file; fails if ``target`` exists."""
        sc = self.spark.sparkContext
        fs = sc._jvm.org.apache.hadoop.fs
        context = fs.FileContext.getFileContext(self._fs.getUri(), sc._jsc.hadoopConfiguration())
        keep = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(self._fs.makeQualified(source), self._fs.makeQualified(target), keep)

    # -- reading ---------------------------------------------------------------
    def _commit_path(self, seq: int):
        return self._path(f"{self.root}/{COMMITS}/{seq:012d}.json")

    def snapshot(self) -> Snapshot:
        folder = self._path(f"{self.root}/{COMMITS}")
        if not self._fs.exists(folder):
            return Snapshot(-1)
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        seqs = sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))
        if not seqs:
            return Snapshot(-1)
        stream = self._fs.open(self._commit_path(seqs[-1]))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        body = json.loads(text)
        tables = {k: TableState(v["folders"], v["schema"]) for k, v in body["tables"].items()}
        return Snapshot(body["seq"], tables, body.get("notes", {}))

    def read(self, name: str, schema: StructType | None = None, snap: Snapshot | None = None) -> DataFrame:
        """The committed rows of ``name``; empty with ``schema`` when never written."""
        snap = snap or self.snapshot()
        state = snap.tables.get(name)
        if state is None:
            if schema is None:
                raise KeyError(f"table {name} has no committed data in {self.root}")
            return self.spark.createDataFrame([], schema)
        stored = StructType.fromJson(json.loads(state.schema))
        if not state.folders:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(*state.folders)

    # -- writing ---------------------------------------------------------------
    def stage(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write ``df`` to a new folder no reader sees yet; return it and its staged rows."""
        folder = f"{self.root}/{name}/part-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        return folder, self.spark.read.schema(df.schema).parquet(folder)

    def commit(
        self,
        base: Snapshot,
        *,
        append: dict[str, tuple[str, StructType]] | None = None,
        replace: dict[str, tuple[list[str], StructType]] | None = None,
        notes: dict | None = None,
    ) -> Snapshot:
        """Publish staged folders on top of ``base``, all tables at once.

        ``append`` adds one folder to a table; ``replace`` makes a table
        exactly the given folders.  Fails if another commit was published
        since ``base`` was read.
        """
        tables = {k: TableState(list(v.folders), v.schema) for k, v in base.tables.items()}
        for name, (folder, schema) in (append or {}).items():
            state = tables.get(name) or TableState([], schema.json())
            state.folders.append(folder)
            tables[name] = state
        for name, (folders, schema) in (replace or {}).items():
            tables[name] = TableState(list(folders), schema.json())
        merged_notes = dict(base.notes)
        merged_notes.update(notes or {})
        seq = base.seq + 1
        body = {
            "seq": seq,
            "tables": {k: {"folders": v.folders, "schema": v.schema} for k, v in tables.items()},
            "notes": merged_notes,
        }
        # Written aside and then renamed, so that a stop while writing leaves no half commit.
        aside = self._path(f"{self.root}/{COMMITS}/{uuid.uuid4().hex}.tmp")
        out = self._fs.create(aside, False)
        try:
            out.write(bytearray(json.dumps(body).encode("utf-8")))
        finally:
            out.close()
        self._rename_new(aside, self._commit_path(seq))
        return Snapshot(seq, tables, merged_notes)


def check_staged_count(staged: DataFrame, expected: int, what: str) -> None:
    """Refuse to publish a staged folder whose row count is not the expected one."""
    found = staged.count()
    if found != expected:
        raise RuntimeError(f"staged {what} holds {found} rows, expected {expected}")
