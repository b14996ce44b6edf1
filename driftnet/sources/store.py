"""Append-only tables made of immutable run folders and a commit log.

Each run writes its rows to a new folder named by run id and a random suffix, then records a
one-row commit. Readers see only committed folders, so a run that stopped half-way leaves no
visible rows and repeating a committed run is a no-op. Everything goes through Spark's file
sources, so the same code works on any file system the cluster uses.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("next_id", T.LongType()),
    ]
)


class RunStore:
    """A table under ``root`` whose contents are the union (or the latest) of committed runs."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._known: list[dict] | None = None

    def refresh(self) -> None:
        """Forget the cached commit log, e.g. after another writer committed."""
        self._known = None

    def commits(self) -> list[dict]:
        """Committed runs in run order (the log holds one small row per run)."""
        if self._known is not None:
            return list(self._known)
        self._known = self._load()
        return list(self._known)

    def _load(self) -> list[dict]:
        try:
            rows = (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/_commits")
                .collect()
            )
        except AnalysisException:
            return []
        first: dict[int, dict] = {}
        for r in rows:
            first.setdefault(r["run"], r.asDict())
        return [first[k] for k in sorted(first)]

    def last(self) -> dict | None:
        done = self.commits()
        return done[-1] if done else None

    def has_run(self, run: int) -> bool:
        return any(c["run"] == run for c in self.commits())

    def read(self, latest_only: bool = False, since_snapshot: bool = False) -> DataFrame:
        """All committed appends, only the latest committed snapshot, or that and all after it."""
        done = self.commits()
        if since_snapshot:
            done = done[max((i for i, c in enumerate(done) if c["kind"] == "snapshot"), default=0) :]
        if latest_only:
            done = [c for c in done if c["kind"] == "snapshot"][-1:]
        folders = [c["folder"] for c in done if c["folder"]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def commit(
        self,
        run: int,
        rows: DataFrame | None,
        kind: str = "append",
        last_seq: int | None = None,
        next_id: int | None = None,
    ) -> bool:
        """Write ``rows`` for ``run`` and commit it; returns False when the run was committed before."""
        if self.has_run(run):
            return False
        folder = None
        if rows is not None:
            folder = f"{self.root}/data/run-{run:08d}-{uuid.uuid4().hex[:8]}"
            rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(folder)
        record = self.spark.createDataFrame([(run, folder, kind, last_seq, next_id)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/run-{run:08d}-{uuid.uuid4().hex[:8]}"
        )
        self._known = sorted(self.commits() + [record.first().asDict()], key=lambda r: r["run"])
        return True
