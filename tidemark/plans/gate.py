"""The gate between a delivered batch and the history: unusual batches are kept out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profiling
from tidemark.schema import BATCH_COLUMN, RAW_COLUMNS, SUBSCRIBER_SCHEMA
from tidemark.session import cut_lineage, work_dir
from tidemark.sources import history, tables
from tidemark.sources.batches import BatchTable


def _bad_values(rows: DataFrame, dom: tables.Domains, columns: Sequence[str]) -> DataFrame:
    """``column_name, bad, n``: values that fail their column's check, from one scan."""
    failures = profiling.failed_checks(rows, columns, dom.choices, dom.ranges)
    wide = rows.agg(F.count(F.lit(1)).alias("n"),
                    *(F.count_if(failed).alias(c) for c, failed in failures.items()))
    return wide.unpivot(["n"], list(failures), "column_name", "bad")


def batch_quality(batch: DataFrame, past: DataFrame, dom: tables.Domains,
                  deviations: int = 3) -> DataFrame:
    """Per column: the batch's bad values against their usual share, with an alarm.

    The alarm sounds when the batch's share lies more than ``deviations`` standard
    deviations of a sample of its size above the share in ``past``.  An empty batch or an
    empty past raises none.
    """
    usual = _bad_values(past, dom, RAW_COLUMNS).select(
        "column_name", F.try_divide("bad", "n").alias("usual_share"))
    p, n = F.col("usual_share"), F.col("n")
    highest = p + deviations * F.sqrt(F.try_divide(p * (1 - p), n))
    return (_bad_values(batch, dom, RAW_COLUMNS).join(usual, "column_name")
            .withColumn("batch_share", F.try_divide("bad", "n")).withColumn("max_share", highest)
            .select("column_name", F.col("bad").alias("bad_rows"), "batch_share", "usual_share",
                    "max_share", F.coalesce(F.col("batch_share") > F.col("max_share"),
                                            F.lit(False)).alias("alarm")))


def quarantine(spark: SparkSession, root: str) -> BatchTable:
    """The table of refused batches at ``root``, whole and unchanged."""
    return BatchTable(spark, root, SUBSCRIBER_SCHEMA)


def admit_batch(batch: DataFrame, history_root: str, quarantine_root: str,
                dom: tables.Domains) -> DataFrame:
    """Append ``batch`` to the stored history, or to the quarantine if a column has an alarm.

    Returns the report that decided.  The batch is compared with the history's other
    batches, so a rerun decides as the first run did and adds nothing.  A refused batch
    leaves the history as it was, also if it holds an earlier delivery of that batch.
    """
    spark = batch.sparkSession
    past = history.read_store(spark, history_root).join(
        batch.select(BATCH_COLUMN).distinct(), BATCH_COLUMN, "left_anti")
    report = cut_lineage(batch_quality(batch, past, dom), "batch-quality")
    if report.filter("alarm").isEmpty():
        history.append_batch(batch, history_root)
    else:
        quarantine(spark, quarantine_root).put(batch)
    return report


def batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the newest batch against the history and store it where it belongs."""
    root = work_dir(spark, "batch-gate")
    history.create_store(tables.history(spark, data_dir), f"{root}/history")
    return admit_batch(tables.batch(spark, data_dir), f"{root}/history", f"{root}/quarantine",
                       tables.domains(spark, data_dir))
