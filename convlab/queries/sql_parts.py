"""Shared DuckDB SQL fragments. Subquery fragments include their enclosing parentheses."""

from collections.abc import Sequence

from convlab.schema import (
    APP_ATTRIBUTES,
    ATTRIBUTE_COLUMNS,
    CLICK_FIELDS,
    LEAK_FREE_FIELDS,
)


def md5_low_bits(text: str) -> str:
    """Build an expression for the MD5 hash of `text` modulo 2^32."""
    return f"('0x' || right(md5({text}), 8))::BIGINT"


def draw(key: str, seed: int = 32) -> str:
    return md5_low_bits(f"'{seed}:' || {key}")


def train_validation_split(key: str) -> str:
    return f"if({draw(key)} < 2 ** 31, 'train', 'validation')"


def three_way_split(key: str, seed: int) -> str:
    rest_cutoff, train_cutoff = (0.9, 0.95) if seed == 32 else (0.95, 0.975)
    return f"""CASE WHEN {draw(key, seed)} < floor({rest_cutoff} * 2 ** 32) THEN 'rest'
        WHEN {draw(key, seed)} < floor({train_cutoff} * 2 ** 32) THEN 'train' ELSE 'validation' END"""


def stripped(text: str) -> str:
    return rf"regexp_replace({text}, '[^\x00-\x7F]', '', 'g')"


def tokens(fields: Sequence[str] = LEAK_FREE_FIELDS) -> str:
    return (
        "["
        + ", ".join(
            f"concat('{i}', {stripped(field)})" for i, field in enumerate(fields)
        )
        + "]"
    )


def hash_buckets(token_list: str = tokens(), width: int | str = 32768) -> str:
    return (
        f"[({md5_low_bits('t')} % {width})::INT FOR t IN list_distinct({token_list})]"
    )


def parse_log_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0, {parsed}, NULL)"


def loss(p: str = "p") -> str:
    clipped_p = f"CASE {p} WHEN 0 THEN 1e-11 WHEN 1 THEN 1 - 1e-11 ELSE {p} END"
    return f"-ln(if(label = 1, {clipped_p}, 1 - {clipped_p}))"


def sigmoid(margin: str) -> str:
    return f"if({margin} < -709, 0, 1 / (1 + exp(-{margin})))"


def feature_pairs(clicks: str) -> str:
    values = ", ".join(f"coalesce({field}, '')" for field in CLICK_FIELDS)
    return f"(SELECT *, unnest(range(24))::INT AS field_no, unnest([{values}]) AS field_value FROM {clicks})"


def model_scores(clicks: str, key: str) -> str:
    """Build a subquery of (`key`, model, margin, p) for every saved model. `key` must be unique in `clicks`."""
    return f"""(
        SELECT {key}, model, coalesce(sum(weight), 0) AS margin, {sigmoid("margin")} AS p
        FROM (SELECT {key}, unnest([-1] || {hash_buckets()}) AS idx FROM {clicks})
        JOIN (SELECT DISTINCT model FROM model_weights) ON true
        LEFT JOIN model_weights USING (model, idx)
        GROUP BY {key}, model)"""


def metrics(scores: str, group_by: str, order_by: str = "p") -> str:
    """Build a subquery of (`group_by`, n, installs, mean_p, log_loss, auc). AUC uses the midranks of positive rows."""
    return f"""(
        SELECT {group_by}, count(*) AS n, sum(label)::BIGINT AS installs, avg(p) AS mean_p, avg({loss()}) AS log_loss,
            (sum(label * midrank) - installs * (installs + 1) / 2) / nullif(installs * (n - installs), 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {order_by})
                + (count(*) OVER (PARTITION BY {group_by}, {order_by}) - 1) / 2 AS midrank
            FROM {scores})
        GROUP BY {group_by})"""


def gradient_descent(
    examples: str, steps: int = 50, step_size: str = "1", start: str | None = None
) -> str:
    """Build a WITH clause that trains one model per `run` of `examples` (run, split, label, features).

    Defines the CTEs `history` (t, run, idx, weight), `weights` (run, idx, weight) and `scores` (run, split, label,
    p). Features are cast to text; '-1' is the intercept. `start` (run, idx, weight) overrides the initial weights.
    """
    start = start or "(SELECT DISTINCT run, '-1' AS idx, 1.0 AS weight FROM cells)"
    return f"""
    WITH RECURSIVE examples AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {examples}),
    cells AS MATERIALIZED (SELECT run, id, split, label, unnest(['-1'] || features::TEXT[]) AS idx FROM examples),
    train AS MATERIALIZED (
        SELECT *, count(DISTINCT id) OVER (PARTITION BY run) AS n FROM cells WHERE split = 'train'),
    history(t, run, idx, weight) AS (
        SELECT 0, run, idx, coalesce(weight, 0)::DOUBLE
        FROM (SELECT DISTINCT run, idx FROM train) FULL JOIN {start} USING (run, idx)
        UNION ALL (
            WITH residuals AS (
                SELECT id, {sigmoid("sum(weight)")} - label AS residual
                FROM train JOIN history USING (run, idx) GROUP BY id, label),
            gradients AS (
                SELECT run, idx, sum(residual) / n AS gradient
                FROM train JOIN residuals USING (id) GROUP BY run, idx, n)
            SELECT t + 1, run, idx, weight * (1 - {step_size} / sqrt(t + 1) * 1e-6)
                - {step_size} / sqrt(t + 1) * coalesce(gradient, 0)
            FROM history LEFT JOIN gradients USING (run, idx) WHERE t < {steps})),
    weights AS (SELECT run, idx, weight FROM history WHERE t = {steps}),
    scores AS MATERIALIZED (
        SELECT run, split, label, {sigmoid("sum(weight)")} AS p
        FROM cells JOIN weights USING (run, idx) GROUP BY run, id, split, label)"""


def job_metrics(examples: str, key_columns: str = "split") -> str:
    """Build SQL for a training job's metrics per `run` and split. See `gradient_descent` for the `examples` schema."""
    return f"""{gradient_descent(examples)},
    baselines AS (
        SELECT run, split, avg({loss("rate")}) AS baseline_log_loss
        FROM scores JOIN (SELECT run, avg(label) AS rate FROM scores WHERE split = 'train' GROUP BY run) USING (run)
        GROUP BY run, split)
    SELECT {key_columns}, n, installs, baseline_log_loss, log_loss AS model_log_loss, auc
    FROM {metrics("scores", "run, split", "round(p, 12)")} JOIN baselines USING (run, split)"""


ATTRIBUTES = ", ".join(ATTRIBUTE_COLUMNS)
ATTRIBUTES_AS_TEXT = ", ".join(
    f"{column}::TEXT AS {column}" for column in ATTRIBUTE_COLUMNS
)
IS_COMPLETE = (
    "(" + " AND ".join(f"{column} IS NOT NULL" for column in ATTRIBUTE_COLUMNS) + ")"
)
ONEHOT_FEATURES = (
    "["
    + ", ".join(f"concat('{i:02}', {field})" for i, field in enumerate(CLICK_FIELDS))
    + "]"
)
INSTALL_RATE_AGGREGATES = (
    "count(*) AS n, sum(label)::BIGINT AS installs, avg(label) AS install_rate"
)

DISTINCT_CLICKS = "(SELECT DISTINCT * FROM ad_clicks)"
SPLIT_CLICKS = f"(SELECT *, {train_validation_split('click_id')} AS split FROM ad_clicks WHERE label IN (0, 1))"
VALID_SCORES = "(SELECT * FROM score_log WHERE label IN (0, 1) AND p BETWEEN 0 AND 1)"

_NAMED_FIELDS = ", ".join(
    f"fields[{i + 1}] AS {field}" for i, field in enumerate(CLICK_FIELDS)
)
LINES = f"""(
    SELECT *, string_split(line, chr(9)) AS fields, len(fields)::INT AS field_count, {_NAMED_FIELDS},
        CASE WHEN field_count < 25 THEN 'too_short' WHEN fields[25] NOT IN ('0', '1') THEN 'bad_label' END
            AS reason
    FROM click_lines)"""
VALID_LINES = (
    f"(SELECT *, (fields[25] = '1')::INT AS label FROM {LINES} WHERE reason IS NULL)"
)

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
_TYPED_ATTRIBUTES = ", ".join(
    f"""if(json_type(document, '$.results[0].{key}') IN ({_JSON_TYPES[data_type]}),
        try_cast(document ->> '$.results[0].{key}' AS {data_type}), NULL) AS {column}"""
    for column, key, data_type in APP_ATTRIBUTES
)
_ATTRIBUTES_IF_OK = ", ".join(
    f"if(status = 'ok', {column}, NULL) AS {column}" for column in ATTRIBUTE_COLUMNS
)
RESPONSES = f"""(
    SELECT fetch_id, app_id, fetched_at,
        CASE WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'error'
            WHEN json_array_length(document, '$.results') = 0 THEN 'not_found'
            WHEN {IS_COMPLETE} THEN 'ok' ELSE 'incomplete' END AS status,
        {_ATTRIBUTES_IF_OK}
    FROM (SELECT *, {_TYPED_ATTRIBUTES} FROM (SELECT *, try_cast(body AS JSON) AS document FROM app_lookups)))"""
IS_LATEST_RESPONSE = "row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1"
LATEST_RESPONSES = f"(SELECT * FROM {RESPONSES} QUALIFY {IS_LATEST_RESPONSE})"
ENRICHED_LINES = f"""(
    SELECT * FROM {VALID_LINES}
    JOIN (SELECT app_id, {ATTRIBUTES_AS_TEXT} FROM {LATEST_RESPONSES} WHERE status = 'ok') USING (app_id))"""
