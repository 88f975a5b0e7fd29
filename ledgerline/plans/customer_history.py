"""Customer history over many run boundaries, worked out for all of them at once.

Loading one boundary after the other takes as long as there are boundaries, however little
each brings. What a load does with a customer depends only on that customer's earlier loads and
on the others of its own window, so every customer gets one row per boundary that changes it,
and each row is compared with the one before. The result is that of one load per boundary:

* Rows of one window with the same natural key keep the lowest id.
* A load that would close a version before it opens fails as a whole and changes nothing; the next
  one covers its window again. That is the history without the failed boundaries. Loads that fail
  in a row are found together.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.columns import EPOCH, OPEN_END, differs
from ledgerline.operators.conformance import TableSpec, repeated_ids, row_conforms
from ledgerline.operators.edits import apply_edits
from ledgerline.operators.keys import assign_surrogates
from ledgerline.plans import clean, rules, star

c = F.col


def _loads() -> WindowSpec:
    """A customer's rows in the order of the loads."""
    return Window.partitionBy("source_customer_id").orderBy("bound")


def with_load(rows: DataFrame, time: str, bounds: Sequence) -> DataFrame:
    """``rows`` with the first of ``bounds`` that is not before their ``time``, as ``bound``."""
    windows = rows.sparkSession.createDataFrame(
        [*zip([EPOCH, *bounds[:-1]], bounds)], "lower TIMESTAMP_NTZ, bound TIMESTAMP_NTZ"
    )
    # A day has few loads, so joining by the day leaves few windows to compare a time with.
    days = windows.withColumn("day", F.explode(F.sequence(F.to_date("lower"), F.to_date("bound"))))
    hits = rows.withColumn("day", F.to_date(time)).join(F.broadcast(days), on="day")
    return hits.where((c(time) > c("lower")) & (c(time) <= c("bound"))).drop("day", "lower")


def loads_of(times: DataFrame, bounds: Sequence) -> DataFrame:
    """Each ``key`` of ``times`` (``key``, ``time``) with the first of ``bounds`` not before each of its times."""
    return with_load(times, "time", bounds).select("key", "bound").distinct()


def landed_again(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The ids that landed more than once, and when they did for the second time (``_again``)."""
    landed = raw.where(c("ingested_at").isNotNull())
    copy = F.row_number().over(Window.partitionBy(spec.id_col).orderBy("ingested_at"))
    copies = landed.select(spec.id_col, "ingested_at").join(repeated_ids(landed, spec), on=spec.id_col)
    return copies.withColumn("_copy", copy).where(c("_copy") == 2).select(spec.id_col, c("ingested_at").alias("_again"))


def landed_once(raw: DataFrame, spec: TableSpec, again: DataFrame | None = None) -> DataFrame:
    """The first row of every id, and when the id landed again (``_again``): from then on no row of it conforms.

    ``again`` may be given where :func:`landed_again` has been stored: Spark then knows how few rows it has.
    """
    again = landed_again(raw, spec) if again is None else again
    rows = raw.where(c("ingested_at").isNotNull()).join(again, on=spec.id_col, how="left")
    return rows.where(c("_again").isNull() | (c("ingested_at") < c("_again")))


def raw_states(raw: DataFrame, edits: DataFrame, spec: TableSpec, columns: Sequence[str], bounds: Sequence) -> DataFrame:
    """Each raw row as it stood from one of ``bounds`` on (``bound``) until it landed or was edited
    anew (``until``), and whether it conforms."""
    key = spec.id_col
    times = raw.select(c(key).alias("key"), c("ingested_at").alias("time")).unionByName(
        edits.select(c(key).alias("key"), c("edited_at").alias("time"))
    )
    rows = landed_once(raw, spec).join(loads_of(times, bounds).withColumnRenamed("key", key), on=key)
    rows = rows.where(c("ingested_at") <= c("bound"))
    by_then = edits.join(rows.select(key, "bound"), on=key).where(c("edited_at") <= c("bound"))
    once = c("_again").isNull() | (c("bound") < c("_again"))
    return (
        apply_edits(rows, by_then, [key, "bound"], columns)
        .withColumn("until", F.lead("bound").over(Window.partitionBy(key).orderBy("bound")))
        .withColumn("conforms", once & row_conforms(spec))
        .drop("_again")
    )


def taken(states: DataFrame, bounds: Sequence, kept: Collection) -> DataFrame:
    """The conforming ``states`` that the loads at the ``kept`` ones of ``bounds`` find in their windows."""
    loads, load = [], None
    for bound in reversed(bounds):
        load = bound if bound in kept else load
        loads.append((bound, load))
    loads = states.sparkSession.createDataFrame(loads, "bound TIMESTAMP_NTZ, load TIMESTAMP_NTZ")
    rows = states.join(F.broadcast(loads), on="bound").where(c("conforms") & c("load").isNotNull())
    rows = rows.where(c("until").isNull() | (c("until") > c("load")))
    return rows.drop("bound", "conforms").withColumnRenamed("load", "bound")


def _changes(rows: DataFrame, compare: Sequence[Column]) -> DataFrame:
    """The rows that differ in any ``compare`` from the customer's row before."""
    rows = rows.withColumn("_now", F.struct(*compare)).withColumn("_before", F.lag("_now").over(_loads()))
    return rows.where(differs("_now", "_before")).drop("_now", "_before")


def clean_versions(states: DataFrame) -> DataFrame:
    """Every row that clean customers have held, with the ``bound`` whose load stored it."""
    return _changes(clean.valid_customers(states, per=["bound"]), [f(c) for f in clean.CUSTOMER_CHANGES])


def latest(versions: DataFrame) -> DataFrame:
    """Clean customers after the last load."""
    return versions.withColumn("_next", F.lead("bound").over(_loads())).where(c("_next").isNull()).drop("_next")


def dimension_versions(versions: DataFrame) -> DataFrame:
    """Type 2 customer versions, without surrogates, and the bound whose load ``closed`` each."""
    updated = F.to_date("source_updated_at")
    opened = _changes(versions, [f(c) for f in star.TRACKED])
    return opened.select(
        "*",
        F.when(F.lag("bound").over(_loads()).isNull(), c("signup_date")).otherwise(updated).alias("valid_from"),
        F.coalesce(F.date_sub(F.lead(updated).over(_loads()), 1), F.lit(OPEN_END)).alias("valid_to"),
        F.lead("bound").over(_loads()).alias("closed"),
    )


def failed_bound(versions: DataFrame):
    """The first bound whose load closes a version before it opens (None if there is none)."""
    return versions.where(c("valid_from") > c("valid_to")).agg(F.min("closed")).first()[0]


def failed_retries(states: DataFrame, versions: DataFrame, last, bounds: Sequence) -> set:
    """Those of ``bounds`` whose load would close a version before it opens if ``last`` was the latest load.

    A customer that makes a load fail does so again until it is edited anew, or until a customer with
    the same natural key and a lower id joins the window.
    """
    current = versions.where((c("bound") <= F.lit(last)) & (c("closed").isNull() | (c("closed") > F.lit(last))))
    current = current.select(
        c("source_customer_id").alias("customer_id"), "valid_from", F.struct(*[f(c) for f in star.TRACKED]).alias("_current")
    )
    window = rules.customer_key_columns(clean.sound_customers(states.where(c("conforms") & (c("bound") > F.lit(last)))))
    early = window.join(current, on="customer_id").where(
        differs(F.struct(*[f(c) for f in star.TRACKED]), "_current") & (F.to_date("source_updated_at") <= c("valid_from"))
    )
    loads = states.sparkSession.createDataFrame([(b,) for b in bounds], "load TIMESTAMP_NTZ")
    stands = (c("load") >= c("bound")) & (c("until").isNull() | (c("load") < c("until")))
    tried = early.join(F.broadcast(loads), on=stands).select("load", "customer_id", *rules.CUSTOMER_KEY)
    lower = window.select(*rules.CUSTOMER_KEY, c("customer_id").alias("_lower"), "bound", "until")
    beaten = tried.join(lower, on=rules.CUSTOMER_KEY).where(stands & (c("_lower") < c("customer_id")))
    failing = tried.join(beaten.select("load", "customer_id"), on=["load", "customer_id"], how="left_anti")
    return {row[0] for row in failing.select("load").distinct().collect()}


def dimension(versions: DataFrame) -> DataFrame:
    """The customer dimension, its surrogates in the order of the loads and then of the source ids."""
    rows = versions.select(
        "*",
        c("closed").isNull().alias("is_current"),
        c("bound").alias("created_at"),
        F.coalesce("closed", "bound").alias("updated_at"),
        (F.unix_micros(c("bound").cast("timestamp")).cast("decimal(38,0)") * F.lit(Decimal(10**19)) + c("source_customer_id"))
        .cast("decimal(38,0)")
        .alias("_order"),
    )
    return schemas.conform(assign_surrogates(rows, ["_order"], "customer_id"), schemas.DIM_CUSTOMER)
