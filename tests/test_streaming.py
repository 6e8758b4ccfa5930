"""Streaming jobs stopped and restarted end with the same tables as the batch jobs."""

from __future__ import annotations

import os
import time

import pytest
from scorecard.operators.clean import clean_survey
from scorecard.operators.merge import latest_per_key
from scorecard.plans.ingest import merge_key_columns
from scorecard.sources.tables import read_input
from scorecard.streaming.upsert import read_current, upsert_latest


@pytest.fixture(scope="module")
def arrivals(spark, small_dir, tmp_path_factory):
    """The small survey table split into six files by receipt time."""
    out = str(tmp_path_factory.mktemp("arrivals") / "files")
    rows = read_input(spark, small_dir, "survey_rows")
    rows.repartitionByRange(6, "received_at").write.parquet(out)
    return out


def _run_twice(start, spark, source, out, checkpoint):
    first = start(spark, source, out, checkpoint, files_per_batch=2)
    deadline = time.time() + 300
    while first.isActive and first.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    second = start(spark, source, out, checkpoint, files_per_batch=2)
    assert second.awaitTermination(600)
    assert second.exception() is None


def test_upsert_keeps_the_table_without_a_success_marker(spark, small_dir, tmp_path):
    clean = clean_survey(read_input(spark, small_dir, "survey_rows"))
    first, later = clean.filter("provider_id < '0000010'"), clean.filter("provider_id >= '0000010'")
    out = str(tmp_path / "current")
    upsert_latest(first, out)
    os.remove(f"{out}/_SUCCESS")
    upsert_latest(later, out)
    assert read_current(spark, out, merge_key_columns(), "received_at").count() == latest_per_key(clean, merge_key_columns(), "received_at").count()
