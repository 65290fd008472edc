"""Batches that pass the gate join the history; refused ones go to the quarantine."""

from __future__ import annotations

from tidemark.plans import gate
from tidemark.sources import tables


def test_empty_tables_raise_no_alarm(spark, small_dir):
    batch, dom = tables.batch(spark, small_dir), tables.domains(spark, small_dir)
    for rows, past in ((batch.limit(0), batch), (batch, batch.limit(0))):
        report = gate.batch_quality(rows, past, dom).collect()
        assert len(report) == 21 and not any(r["alarm"] or r["max_share"] for r in report)
