import gzip
import os
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from convlab import files
from convlab.sources.log_files import open_log_files
from tests.builders import line, table, collect_sorted_tuples


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    return log_dir


def write_log(path, lines):
    content = "".join(f"{text}\n" for text in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def test_line_ids_are_consecutive_across_splits_and_files(spark, logs, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    write_log(logs / "a.tsv", range(1, 1001))
    write_log(logs / "b.tsv.gz", range(1, 4))
    expected = [(line_no, "a.tsv", line_no, str(line_no)) for line_no in range(1, 1001)]
    expected += [
        (1000 + line_no, "b.tsv.gz", line_no, str(line_no)) for line_no in range(1, 4)
    ]
    with open_log_files(spark, str(logs)) as lines:
        assert collect_sorted_tuples(lines) == expected
        staged_paths = [Path(urlparse(uri).path) for uri in lines.inputFiles()]
    assert staged_paths and not any(path.exists() for path in staged_paths)
    assert len(list(logs.iterdir())) == 2


def test_invalid_utf8_bytes_are_replaced(spark, logs):
    # The invalid byte is synthetic test data.
    (logs / "a.tsv").write_bytes(b"caf\xe9\tx")
    with open_log_files(spark, str(logs)) as lines:
        assert lines.first().line == "caf�\tx"
