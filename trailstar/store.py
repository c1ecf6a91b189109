"""A folder of tables that switch to a new snapshot only after it is fully written.

Each write goes to a new folder; a row appended to a small catalog afterwards makes it the
current version.  A reader follows the catalog, so a job that stops half way leaves the
previous version in place, and a rerun can see which steps of a run already committed.
Everything goes through Spark and its file systems, so the folder can live on any shared one.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CATALOG_SCHEMA = ("table_name string, kind string, path string, tag string, rows long, "
                   "committed_at timestamp, earlier array<string>")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._catalog_path = f"{self.root}/_catalog"
        self._rows = None  # catalog rows, read once and kept current by this instance

    # catalog -------------------------------------------------------------------------------
    def _catalog(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_CATALOG_SCHEMA).json(self._catalog_path)
        except Exception as err:  # no catalog yet: nothing committed
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _all(self) -> list:
        if self._rows is None:
            cat = self._catalog()
            self._rows = [] if cat is None else [r.asDict() for r in
                                                 cat.orderBy("committed_at", "path").collect()]
        return self._rows

    def _entries(self, table_name: str, kind: str | None = None) -> list:
        return [r for r in self._all()
                if r["table_name"] == table_name and (kind is None or r["kind"] == kind)]

    def _commit(self, table_name: str, kind: str, path: str, tag: str, rows: int,
                earlier: list[str] | None = None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = dict(table_name=table_name, kind=kind, path=path, tag=tag, rows=int(rows), committed_at=now,
                   earlier=earlier)
        self._add_file(json.dumps(row | {"committed_at": now.isoformat(timespec="microseconds")}))
        self._all().append(row)

    def _add_file(self, line: str) -> None:
        """Put one small file into the catalog; it gets its name when it is complete."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        name = uuid.uuid4().hex
        draft, final = (hadoop_path(f"{self._catalog_path}/{n}") for n in (f"_{name}", f"{name}.json"))
        files = final.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(draft)
        out.write(bytearray(line.encode()))
        out.close()
        if not files.rename(draft, final):
            raise OSError(f"could not add {final.toString()}")

    def _write(self, df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
        """Write ``df`` to a new folder and return its number of rows, counted on the way."""
        written = Observation()
        (df.observe(written, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").parquet(path, partitionBy=partition_by, compression="zstd"))
        return int(written.get["rows"])

    def committed_tags(self, table_name: str) -> set[str]:
        return {r["tag"] for r in self._entries(table_name)}

    def entry(self, table_name: str, tag: str):
        for r in reversed(self._entries(table_name)):
            if r["tag"] == tag:
                return r
        return None

    # snapshots -----------------------------------------------------------------------------
    def write_snapshot(self, table_name: str, df: DataFrame, tag: str = "",
                       partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and make it current; returns its path."""
        path = f"{self.root}/{table_name}/v-{uuid.uuid4().hex[:12]}"
        self._commit(table_name, "snapshot", path, tag, self._write(df, path, partition_by))
        return path

    def extend_snapshot(self, table_name: str, tag: str, new_tag: str, df: DataFrame) -> None:
        """Make the version ``tag`` with the rows of ``df`` added current as ``new_tag``.

        Only the new rows are written; the folders of the version before are read along with theirs.
        """
        before = self.entry(table_name, tag)
        path = f"{self.root}/{table_name}/v-{uuid.uuid4().hex[:12]}"
        rows = self._write(df, path)
        self._commit(table_name, "snapshot", path, new_tag, before["rows"] + rows, self._folders(before))

    @staticmethod
    def _folders(entry: dict) -> list[str]:
        return [entry["path"], *(entry.get("earlier") or [])]

    def read_version(self, table_name: str, tag: str) -> DataFrame:
        """The version that was written under ``tag``."""
        return self.spark.read.parquet(*self._folders(self.entry(table_name, tag)))

    def current_path(self, table_name: str) -> str | None:
        snaps = self._entries(table_name, "snapshot")
        return snaps[-1]["path"] if snaps else None

    def read(self, table_name: str, schema: StructType | None = None) -> DataFrame:
        """The current version; a table with partitions that may be empty needs its ``schema``."""
        snaps = self._entries(table_name, "snapshot")
        if not snaps:
            raise KeyError(f"no committed snapshot of {table_name} under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*self._folders(snaps[-1]))

    def has(self, table_name: str) -> bool:
        return self.current_path(table_name) is not None

    # appends -------------------------------------------------------------------------------
    def append(self, table_name: str, df: DataFrame, tag: str) -> int:
        """Add ``df`` as one committed batch; a batch whose tag already committed is skipped.

        Returns the number of rows added (0 for a skipped batch).
        """
        if tag in self.committed_tags(table_name):
            return 0
        path = f"{self.root}/{table_name}/batch-{uuid.uuid4().hex[:12]}"
        rows = self._write(df, path)
        self._commit(table_name, "append", path, tag, rows)
        return rows

    def read_appended(self, table_name: str, schema: str | None = None) -> DataFrame | None:
        paths = [r["path"] for r in self._entries(table_name, "append")]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)
