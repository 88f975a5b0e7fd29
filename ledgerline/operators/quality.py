"""Data-quality rules evaluated as one projection per table.

A rule flags rows of a prepared frame and describes each flagged row. All rules of a
table are evaluated in a single ``select``: each contributes one ``struct`` to an
array, the array is filtered to the rules that fired, and ``explode`` yields one
issue per fired rule. Rules whose issues share a log key (same issue type and
detail key for one record) are folded in the same projection, the later rule's
detail winning, so the issue set is unique per log key without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    ``flag`` and ``detail`` build columns over the prepared frame of ``table``.
    ``order`` is the rule's position in the run; among rules sharing a log key the
    highest order supplies the detail. ``needs`` names preparation steps the frame
    must have had (for example a parent lookup or a lowest-id lookup).
    """

    name: str
    table: str
    issue_type: str
    flag: Callable[[], Column]
    detail: Callable[[], Column]
    order: int
    detail_key: str = ""
    needs: frozenset = frozenset()


def issues_from(frame: DataFrame, id_col: str, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Issues of ``rules`` over ``frame``: one row per record and log key."""
    if not rules:
        return schemas.empty(frame.sparkSession, schemas.ISSUES)
    groups: dict[tuple[str, str], list[Rule]] = {}
    for r in rules:
        groups.setdefault((r.issue_type, r.detail_key), []).append(r)
    structs = []
    for (issue_type, detail_key), members in groups.items():
        members = sorted(members, key=lambda r: r.order, reverse=True)
        detail = F.coalesce(*[F.when(r.flag(), r.detail()) for r in members]) if len(
            members
        ) > 1 else F.when(members[0].flag(), members[0].detail())
        structs.append(
            F.struct(
                F.lit(issue_type).alias("issue_type"),
                F.lit(detail_key).alias("detail_key"),
                detail.alias("detail"),
            )
        )
    fired = F.filter(F.array(*structs), lambda s: s["detail"].isNotNull())
    return frame.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_col).cast("bigint").alias("record_id"),
        F.explode(fired).alias("_issue"),
    ).select(
        "table_name",
        "record_id",
        F.col("_issue.issue_type").alias("issue_type"),
        F.col("_issue.detail_key").alias("detail_key"),
        F.col("_issue.detail").alias("detail"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_into_log(log: DataFrame, issues: DataFrame, run_id: int, now) -> DataFrame:
    """Fold a run's issues (unique per log key) into the persistent log.

    A new log key is inserted with this run as first and last seen and ``now`` as its
    detection time. A key already logged keeps its id, first run and detection time;
    its last-seen run advances and its detail is replaced. Keys not seen in this run
    are left unchanged. Nothing is deleted.
    """
    from ledgerline.operators.merge import upsert_changed

    key_cols = ["table_name", "record_id", "issue_type", "detail_key"]
    staged = issues.select(
        *key_cols,
        "detail",
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(run_id).cast("bigint").alias("last_seen_run_id"),
        F.lit(now).cast("timestamp_ntz").alias("detected_at"),
    )
    merged = upsert_changed(
        log,
        staged,
        key=key_cols,
        columns=["detail", "last_seen_run_id"],
        now=now,
        compare=None,
        surrogate="log_id",
        audit=False,
        insert_columns=["run_id", "detected_at"],
        surrogate_order=["record_id", "table_name", "issue_type", "detail_key"],
    )
    return schemas.conform(merged, schemas.DQ_LOG)
