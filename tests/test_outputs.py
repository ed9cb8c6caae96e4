from types import SimpleNamespace

import pytest

from convlab import files
from convlab.workspace import CHECKPOINT_SETTING, get_shared_folder
from tests.builders import collect_sorted_tuples


def commit_numbers(output, *range_args):
    with output.commit() as version:
        version.write("numbers", output.spark.range(*range_args))


def test_reads_latest_version_or_union_of_all_versions(output):
    commit_numbers(output, 0, 2)
    commit_numbers(output, 5, 6)
    assert collect_sorted_tuples(output.read_latest("numbers")) == [(5,)]
    assert collect_sorted_tuples(output.read_all("numbers")) == [(0,), (1,), (5,)]


def test_failed_commit_is_not_visible_and_version_number_is_reused(spark, output):
    commit_numbers(output, 1)
    with pytest.raises(InterruptedError), output.commit() as version:
        version.write("numbers", spark.range(100))
        raise InterruptedError
    assert (
        collect_sorted_tuples(output.read_latest("numbers"))
        == collect_sorted_tuples(output.read_all("numbers"))
        == [(0,)]
    )
    commit_numbers(output, 7, 8)
    assert output.latest().number == 1
    assert collect_sorted_tuples(output.read_all("numbers")) == [(0,), (7,)]


def test_concurrent_commit_of_same_version_fails(spark, output):
    with pytest.raises(FileExistsError), output.commit() as conflicting_version:
        conflicting_version.write("numbers", spark.range(100))
        commit_numbers(output, 1)
    assert collect_sorted_tuples(output.read_all("numbers")) == [(0,)]


def test_latest_version_resolves_without_listing_root_after_interrupted_commit(
    spark, output, monkeypatch
):
    for version_number in (3, 50, 7):
        with output.commit(version_number):
            pass
    original_write = files.write_text
    original_matching = files.matching
    listed_paths = []

    def fail_on_commit_marker(spark, location, *args, **kwargs):
        if location.endswith("_COMMITTED"):
            raise InterruptedError
        original_write(spark, location, *args, **kwargs)

    monkeypatch.setattr(files, "write_text", fail_on_commit_marker)
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.append(args[1]) or original_matching(*args),
    )
    with pytest.raises(InterruptedError), output.commit(90):
        pass
    assert output.latest().number == 50 and output.root not in listed_paths
    original_write(spark, f"{output.root}/_NEWEST", "[9", replace=True)
    assert output.latest().number == 50


def test_reading_output_with_no_versions(output):
    assert output.latest() is None
    assert output.read_all("numbers", "id bigint").collect() == []
    for read in (output.read_latest, output.read_all):
        with pytest.raises(FileNotFoundError):
            read("numbers")


def make_fake_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_is_read_from_session_config():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert "convlab-" in get_shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_session("yarn", {}))
