"""Test that streaming output is independent of micro-batch boundaries, arrival order, restarts and replays."""

import random

import numpy as np
import pytest

from convlab import files
from convlab.queries import streams
from convlab.streaming.models import start_live_scoring, start_online_training
from convlab.streaming.runner import state_defaults
from tests import brute_force
from tests.builders import append_table_file, read_rows, table, collect_sorted_tuples
from tests.sql_check import assert_matches_sql

STREAMED_TABLES = ["ad_clicks", "click_lines", "late_installs", "score_log"]


def crash_after_next_commit(monkeypatch):
    """Inject a failure after the next sink commit but before Spark checkpoints it, forcing a batch replay."""
    original_write = files.write_text

    def fail_after_commit_marker(spark, location, text, **kwargs):
        original_write(spark, location, text, **kwargs)
        if location.endswith("/_COMMITTED"):
            monkeypatch.setattr(files, "write_text", original_write)
            raise InterruptedError

    monkeypatch.setattr(files, "write_text", fail_after_commit_marker)
    return pytest.raises(Exception, match="InterruptedError")


@pytest.mark.parametrize(
    "name",
    [
        "stream_click_ingest",
        "stream_click_scoring",
        "stream_enrich_clicks",
        "stream_new_app_keys",
        "stream_hourly_install_rate",
        "stream_loss_monitor",
        "stream_late_install_match",
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, output, monkeypatch, name
):
    monkeypatch.setattr(streams, "fresh_output", lambda spark, job: output)
    input_dir = str(tmp_path / "inbox")
    query = getattr(streams, name)
    for static_table in ("app_catalog", "model_weights"):
        append_table_file(input_dir, static_table, read_rows(awkward_dir, static_table))

    def append_batch(batch_index):
        for streamed_table in STREAMED_TABLES:
            rows = read_rows(awkward_dir, streamed_table)
            random.Random(1).shuffle(rows)
            append_table_file(input_dir, streamed_table, rows[batch_index::3])

    append_batch(0)
    query(spark, input_dir)
    append_batch(1)
    with crash_after_next_commit(monkeypatch):
        query(spark, input_dir)
    append_batch(2)
    assert_matches_sql(
        query(spark, input_dir), getattr(streams, f"{name.upper()}_SQL"), awkward_dir
    )
    assert output.latest().number == 2


def assert_model_beats_baseline(weights, clicks):
    clicks = brute_force.labelled(clicks)
    features = [brute_force.features(row) for row in clicks]
    labels = [row["label"] for row in clicks]
    assert weights.keys() == {-1}.union(*features)
    p = brute_force.probabilities(features, weights)
    assert brute_force.auc(p, labels) > 0.7
    assert (
        brute_force.mean_log_loss(p, labels)
        < brute_force.mean_log_loss(np.mean(labels), labels) - 0.01
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_online_training_beats_baseline_after_single_large_batch(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    weights = dict(streams.stream_online_training(spark, data_dir).collect())
    assert_model_beats_baseline(weights, read_rows(data_dir, "ad_clicks"))


def test_state_store_defaults_to_rocksdb_unless_configured(spark, configure):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    with state_defaults(spark):
        assert "RocksDB" in spark.conf.get(config_key)
    assert spark.conf.get(config_key, None) is None
    configure(config_key, "own.Provider")
    with state_defaults(spark):
        assert spark.conf.get(config_key) == "own.Provider"
