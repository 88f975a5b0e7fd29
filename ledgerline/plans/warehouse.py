"""Warehouse storage: run-scoped table versions published by the run log.

Every run writes each table it produces under ``{root}/{table}/run_id={id}``.
Readers take the versions of the latest COMPLETED run, so marking a run completed
publishes all of its outputs at once, and a run that fails before that point
publishes nothing. The run log is a folder of small status events; the latest
event of a run wins. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.functions.columns import EPOCH
from ledgerline.plans import runs as runlog


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._events_path = f"{self.root}/_run_events"
        self._events: list[dict] | None = None

    # -- run log ---------------------------------------------------------------
    # The log is tiny (one event per status change), so it is kept in memory after
    # the first read and every new event is appended as its own small file.

    def _load_events(self) -> list[dict]:
        if self._events is None:
            try:
                rows = self.spark.read.schema(schemas.RUN_EVENTS).parquet(self._events_path).collect()
            except AnalysisException:
                # No run has been recorded yet.
                rows = []
            self._events = sorted((r.asDict() for r in rows), key=lambda e: e["event_seq"])
        return self._events

    def events(self) -> DataFrame:
        return self.spark.createDataFrame(self._load_events(), schemas.RUN_EVENTS)

    def runs(self) -> DataFrame:
        """The run log as an ``etl_runs`` table."""
        return runlog.latest_status(self.events())

    def _latest(self) -> dict[int, dict]:
        latest: dict[int, dict] = {}
        for e in self._load_events():
            latest[e["run_id"]] = e
        return latest

    def _append_event(self, row: dict) -> None:
        events = self._load_events()
        full = {f.name: row.get(f.name) for f in schemas.RUN_EVENTS.fields}
        full["event_seq"] = (events[-1]["event_seq"] if events else 0) + 1
        self.spark.createDataFrame([full], schemas.RUN_EVENTS).coalesce(1).write.mode("append").parquet(
            self._events_path
        )
        events.append(full)

    def begin(self, now, stream_batch: tuple[int, int] | None = None) -> dict:
        """Record a RUNNING run with its window before any load; return it.

        ``stream_batch`` is the micro-batch and landed batch that a streamed run loads.
        """
        latest = self._latest().values()
        done = [e["watermark_upper_bound"] for e in latest if e["status"] == "COMPLETED"]
        row = {
            "run_id": max((e["run_id"] for e in latest), default=0) + 1,
            "started_at": now,
            "ended_at": None,
            "status": "RUNNING",
            "batch_effective_date": now.date(),
            "watermark_lower_bound": max(done) if done else EPOCH,
            "watermark_upper_bound": now,
            "stream_batch_id": stream_batch and stream_batch[0],
            "landed": stream_batch and stream_batch[1],
        }
        self._append_event(row)
        return row

    def complete(self, run: dict, ended_at) -> None:
        """Mark ``run`` COMPLETED, which publishes its tables."""
        self._append_event({**run, "status": "COMPLETED", "ended_at": ended_at})

    def published_runs(self) -> list[int]:
        """Every run that published its tables, oldest first."""
        return sorted(e["run_id"] for e in self._latest().values() if e["status"] == "COMPLETED")

    def published_run(self) -> int | None:
        return max(self.published_runs(), default=None)

    def completed_stream_batches(self) -> set[tuple[int, int]]:
        """The micro-batch and landed batch of every completed streamed run."""
        return {
            (e["stream_batch_id"], e["landed"])
            for e in self._latest().values()
            if e["status"] == "COMPLETED" and e["stream_batch_id"] is not None
        }

    # -- tables ----------------------------------------------------------------

    def path(self, table: str, run_id: int) -> str:
        return f"{self.root}/{table}/run_id={run_id}"

    def write(self, table: str, df: DataFrame, run_id: int) -> DataFrame:
        """Write a table version of ``run_id`` and return it read back (cutting lineage)."""
        schema = schemas.WAREHOUSE[table]
        schemas.conform(df, schema).write.mode("overwrite").parquet(self.path(table, run_id))
        return self.spark.read.schema(schema).parquet(self.path(table, run_id))

    def read(self, table: str, run_id: int | None) -> DataFrame:
        """The version of ``table`` written by ``run_id`` (empty when ``run_id`` is None)."""
        schema = schemas.WAREHOUSE[table]
        if run_id is None:
            return schemas.empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(table, run_id))

    def published(self, table: str) -> DataFrame:
        """The published version of ``table``."""
        return self.read(table, self.published_run())
