"""Builders for small test input rows. All data is synthetic."""

import json
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from convlab.schema import ATTRIBUTE_COLUMNS, CLICK_FIELDS, TABLE_SCHEMAS

NOON = datetime(2024, 3, 4, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_LOOKUP_RESULT = {
    "contentAdvisoryRating": "4+",
    "currency": "USD",
    "averageUserRating": 4.5,
    "primaryGenreId": 6014,
    "primaryGenreName": "Games",
    "formattedPrice": "Free",
    "userRatingCount": 120,
}
ATTRIBUTE_VALUES = tuple(_DEFAULT_LOOKUP_RESULT.values())


def click(click_id, label=0, received_at=NOON, **fields):
    return (
        dict.fromkeys(CLICK_FIELDS, "")
        | {"click_id": click_id, "label": label, "received_at": received_at}
        | fields
    )


def record(label="0", **fields):
    return "\t".join([*(fields.get(name) or "" for name in CLICK_FIELDS), str(label)])


def line(line_id, text, log_file="a.tsv.gz"):
    return {"line_id": line_id, "log_file": log_file, "arrived_at": NOON, "line": text}


def lookup_result(without=None, **overrides):
    return {
        key: value
        for key, value in (_DEFAULT_LOOKUP_RESULT | overrides).items()
        if key != without
    }


def body(*results):
    return json.dumps({"resultCount": len(results), "results": results})


def response(fetch_id, app_id, response_body, fetched_at=NOON):
    return {
        "fetch_id": fetch_id,
        "app_id": app_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": response_body,
    }


def app(app_id, updated_at=NOON, **overrides):
    return {
        "app_id": app_id,
        **dict(zip(ATTRIBUTE_COLUMNS, ATTRIBUTE_VALUES)),
        "updated_at": updated_at,
    } | overrides


def install_notice(click_id, installed_at):
    return {"click_id": click_id, "installed_at": installed_at, "received_at": NOON}


def score(
    score_id, p, label, model="m", split="validation", click_id=None, scored_at=NOON
):
    return dict(
        score_id=score_id,
        click_id=click_id,
        model=model,
        split=split,
        scored_at=scored_at,
        p=p,
        label=label,
    )


def model_weight_rows(model, weights):
    return [
        {"model": model, "idx": idx, "weight": weight}
        for idx, weight in weights.items()
    ]


def to_arrow_table(table_name, rows):
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[data_type] for column, data_type in columns}),
    )


def table(spark, table_name, rows):
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_table_file(folder, table_name, rows):
    """Add one Parquet file to a table's folder. The file appears atomically, as streaming file sources require."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows of a DataFrame as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
