"""A folder of curated Parquet tables that changes only by atomic commits.

Layout under the store folder::

    <table>/run=<run id>/kind=rows/part=<n>/*.parquet      rows written by one run
    <table>/run=<run id>/kind=rejects/part=<n>/*.parquet   rows that the table can't hold
    _manifest/<sequence>.json                              one file per commit

The rows of a user are all in one part, given by a hash of the user id.  A run
writes its folders first and then commits by creating the next manifest file,
which lists for every part of every table the runs that make it up.  Readers
only follow the latest manifest, so a run stopped at any point leaves nothing
visible: no half-written table, no doubled rows.  Creating a file that must not
exist yet is atomic on HDFS and object stores alike.

A run that changes some users only writes their parts; all other parts keep
their files.  Nothing is deleted by a commit: :meth:`TableStore.unlisted` names
the folders that no reader follows any more, for the storage's clean-up to remove.

Every path goes through Hadoop's FileSystem API, so the store works the
same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_manifest"
ROWS, REJECTS = "rows", "rejects"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text_exclusive(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding all of ``text`` at once; fails if it already exists.

    The text goes to a file of another name first, so a stop while writing
    leaves nothing under ``path``.
    """
    fs, unfinished = _fs(spark, f"{path}.{uuid.uuid4().hex}.unfinished")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files = hadoop.FileContext.getFileContext(fs.makeQualified(unfinished).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(unfinished), fs.makeQualified(hadoop.Path(path)), no_overwrite)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


@dataclass(frozen=True)
class Manifest:
    """What one commit lists: per table its schema and, per kind and part, the runs that hold it."""

    sequence: int = 0
    run_id: str | None = None
    parts: int = 0
    tables: dict = field(default_factory=dict)  # name -> {"schema": json, "rows": {part: [run ids]}, "rejects": {...}}
    batches: dict = field(default_factory=dict)  # table -> last batch merged from a stream


class TableStore:
    """Curated tables in one folder, committed atomically through a manifest.

    ``parts`` is how many parts a new store divides each table in; a store keeps
    the number it began with.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = self.manifest().parts or parts

    def part_of(self, user: str | Column) -> Column:
        """The part that holds a user's rows; spaces around the id make no difference."""
        return F.pmod(F.xxhash64(F.trim(user)), F.lit(self.parts)).cast("int")

    # Reading -----------------------------------------------------------

    def manifest(self) -> Manifest:
        names = [n for n in list_names(self.spark, f"{self.root}/{MANIFEST}") if n.endswith(".json")]
        return Manifest(**json.loads(read_text(self.spark, f"{self.root}/{MANIFEST}/{names[-1]}"))) if names else Manifest()

    def tables(self) -> list[str]:
        return sorted(self.manifest().tables)

    def read(self, m: Manifest, name: str, kind: str = ROWS, parts: Iterable[int] | None = None, runs: Callable[[str], bool] = lambda run: True) -> DataFrame:
        """The rows that a manifest lists for a table, of all parts or some, from all runs or some."""
        entry = m.tables[name]
        chosen = entry[kind] if parts is None else {str(p): entry[kind].get(str(p), []) for p in parts}
        paths = [f"{self.root}/{name}/run={r}/kind={kind}/part={p}" for p, listed in chosen.items() for r in listed if runs(r)]
        schema = StructType.fromJson(json.loads(entry["schema"]))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def load_table(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The committed rows of one table, or of some of its parts."""
        m = self.manifest()
        if name not in m.tables:
            raise KeyError(f"no committed table {name!r} in {self.root}")
        return self.read(m, name, ROWS, parts)

    def load_rejects(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows that the table couldn't hold, with its name in ``table_name``."""
        return self.read(self.manifest(), name, REJECTS, parts).withColumn("table_name", F.lit(name))

    def unlisted(self) -> list[str]:
        """Folders of runs, or of their parts, that the latest commit doesn't list.

        Only while no run is in progress are these free to be removed.
        """
        m, out = self.manifest(), []
        for name, entry in m.tables.items():
            for run in list_names(self.spark, f"{self.root}/{name}"):
                for kind, parts in self._written(name, run.removeprefix("run=")).items():
                    out += [f"{self.root}/{name}/{run}/kind={kind}/part={p}" for p in parts if run.removeprefix("run=") not in entry[kind].get(p, [])]
        return out

    # Writing -----------------------------------------------------------

    def gathered(self, df: DataFrame) -> DataFrame:
        """``df`` with each part's rows together, in order of user and session; a part with very many rows is in several tasks."""
        order = [c for c in ("user_id", "session_id") if c in df.columns]
        return df.withColumn("part", self.part_of("user_id")).hint("rebalance", "part").sortWithinPartitions("part", *order).drop("part")

    def write_run(self, name: str, run_id: str, df: DataFrame, rejected: Column | None = None, gather: bool = True) -> None:
        """Write one table's rows for ``run_id``; rewriting the same run replaces them.

        Rows for which ``rejected`` holds are set apart.  A part with very many
        rows is written by several tasks.  Rows read from files that hold
        :meth:`gathered` rows needn't be gathered again (``gather``), nor those of a
        store with a single part.
        """
        kind = F.lit(ROWS) if rejected is None else F.when(rejected, REJECTS).otherwise(ROWS)
        part = self.part_of("user_id") if "user_id" in df.columns and self.parts > 1 else F.lit(0)
        placed = df.withColumns({"kind": kind, "part": F.coalesce(part, F.lit(0))})
        if gather and self.parts > 1:
            placed = placed.hint("rebalance", "kind", "part")
        placed.write.mode("overwrite").option("compression", "zstd").partitionBy("kind", "part").parquet(f"{self.root}/{name}/run={run_id}")

    def _written(self, name: str, run_id: str) -> dict[str, list[str]]:
        """The parts that a run has written, by kind."""
        folder = f"{self.root}/{name}/run={run_id}"
        return {k: [n.removeprefix("part=") for n in list_names(self.spark, f"{folder}/kind={k}") if n.startswith("part=")] for k in (ROWS, REJECTS)}

    def advance(self, base: Manifest, run_id: str, schemas: dict[str, StructType], mode: str, parts: Iterable[int] = (), runs: Callable[[str], bool] = lambda run: True) -> Manifest:
        """The manifest after ``run_id``: it replaces each table (``overwrite``) or its ``parts`` (``merge``), or adds to it (``append``).

        A merge replaces only what ``runs`` wrote of the parts, by default all.
        """
        tables, gone = dict(base.tables), {str(p) for p in parts}
        for name, schema in schemas.items():
            old, written = tables.get(name, {}), self._written(name, run_id)
            tables[name] = {"schema": schema.json()}
            for kind in (ROWS, REJECTS):
                before = {} if mode == "overwrite" else old.get(kind, {})
                left = {p: [r for r in ran if r != run_id and not (p in gone and runs(r))] for p, ran in before.items()}
                listed = {p: ran for p, ran in left.items() if ran}
                for p in written[kind]:
                    listed[p] = [*listed.get(p, []), run_id]
                tables[name][kind] = listed
        return replace(base, sequence=base.sequence + 1, run_id=run_id, parts=self.parts, tables=tables)

    def commit(self, m: Manifest) -> None:
        """Make a manifest the latest one; fails if another run committed first."""
        write_text_exclusive(self.spark, f"{self.root}/{MANIFEST}/{m.sequence:020d}.json", json.dumps(vars(m), sort_keys=True))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the table's rows, which it may be computed from, and return them as stored."""
        base = self.manifest()
        run_id = f"{base.sequence + 1}-{uuid.uuid4().hex[:8]}"
        self.write_run(name, run_id, df)
        self.commit(self.advance(base, run_id, {name: df.schema}, "overwrite"))
        return self.load_table(name)

    def merge(self, name: str, new: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int | None = None, last: int | None = None) -> None:
        """Merge new rows into the parts of a table that hold their users.

        ``combine`` makes the rows to store from the stored and the new rows
        together.  With a ``batch_id``, a batch that was merged before changes
        nothing.  With ``last``, the new rows are merged only with those of so many
        last merges, and who reads the table combines the rest.
        """
        base = self.manifest()
        if batch_id is not None and base.batches.get(name, -1) >= batch_id:
            return
        parts = [r.part for r in new.select(self.part_of("user_id").alias("part")).distinct().collect()] if self.parts > 1 else [0]
        run_id = f"{base.sequence + 1}-{uuid.uuid4().hex[:8]}"
        merged = lambda run: last is None or int(run.split("-")[0]) >= base.sequence + 1 - last
        rows = new
        if last != 0 and name in base.tables:
            rows = self.read(base, name, ROWS, parts, merged).select(*new.columns).unionByName(new)
        self.write_run(name, run_id, combine(rows))
        m = self.advance(base, run_id, {name: new.schema}, "merge", parts, merged)
        self.commit(m if batch_id is None else replace(m, batches=base.batches | {name: batch_id}))
