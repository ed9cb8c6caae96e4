"""Small synthetic versions of all input tables, deliberately filled with edge cases and corrupt values.

The data is skewed: one click, one app and one score each account for about a third of their table.
"""

import random
from datetime import datetime, timedelta

from convlab.schema import CLICK_FIELDS, NON_TIME_FIELDS
from tests import brute_force
from tests.builders import (
    NOON,
    app,
    body,
    click,
    append_table_file,
    line,
    model_weight_rows,
    install_notice,
    record,
    response,
    lookup_result,
    score,
)

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "1",
    "11",
    "01",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "aé",
    "日本",
    "😀",
    '"q',
    "\\",
    "NULL",
]
EDGE_CASE_VALUES += ["x\ty", "x y", "long" * 1500]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-03-10 02:30:00",
    "2024-03-10 01:59:59",
    "2024-03-10 03:30:00",
    "2024-02-29 23:00:01",
]
EDGE_CASE_TIMESTAMPS += [
    "2024-02-30 00:00:00",
    "0000-00-00 00:00:00",
    "2024-3-1 1:02:03",
    "2024-03-01T01:02:03",
    "2024-03-01",
]
EDGE_CASE_TIMESTAMPS += [
    "2024-03-01 24:00:00",
    " 2024-03-01 01:02:03",
    "2024-03-01 01:02:03.5",
    "2024-03-12 02:29:59",
]
EDGE_CASE_APP_IDS = [None, "", "hot ", "HOT", *(f"app{i}" for i in range(16))]
EDGE_CASE_PROBABILITIES = [
    None,
    float("nan"),
    float("inf"),
    -0.1,
    1.5,
    0.0,
    -0.0,
    1.0,
    5e-324,
    1e-300,
    1e-15,
    1 - 2**-53,
]

EDGE_CASE_BODIES = [
    body(lookup_result()),
    body(
        lookup_result(
            averageUserRating=4, primaryGenreName="Cafés 😀", formattedPrice='"1\\2"'
        ),
        {},
    ),
    "\n "
    + body(lookup_result(averageUserRating=4.37, userRatingCount=2**40, currency=""))
    + "\n",
    body(lookup_result(primaryGenreName="two\tcolumns")),
    body(lookup_result(), 5),
    body(),
    body({}, lookup_result()),
    body(None),
    body(7),
    body(lookup_result(without="currency")),
    body(lookup_result(currency=None)),
    body(lookup_result(currency=5)),
    body(lookup_result(userRatingCount="120")),
    body(lookup_result(primaryGenreId=6014.5)),
    body(lookup_result(averageUserRating=True)),
    None,
    "",
    "<html>Busy</html>",
    body(lookup_result())[:-1],
    body(lookup_result()) + " and more",
    f"[{body(lookup_result())}]",
    '{"Results": []}',
    '{"results": {}}',
    '{"results": null}',
]


def _generate_clicks(rng, count):
    return [
        click(
            click_id,
            label=rng.choice([0] * 6 + [1] * 3 + [None, 2, -1]),
            received_at=datetime(2024, 3, 2, 23, 30)
            + timedelta(hours=rng.randrange(24 * 12)),
            **{
                field: rng.choice(
                    EDGE_CASE_VALUES[: rng.choice([3, 7, len(EDGE_CASE_VALUES)])]
                )
                for field in NON_TIME_FIELDS
            }
            | {
                "app_id": (
                    "hot" if rng.random() < 0.33 else rng.choice(EDGE_CASE_APP_IDS)
                )
            }
            | {
                "click_time": rng.choice(EDGE_CASE_TIMESTAMPS),
                "install_time": rng.choice(
                    EDGE_CASE_TIMESTAMPS[:3] * 4 + EDGE_CASE_TIMESTAMPS
                ),
            },
        )
        for click_id in range(-3, count)
    ]


def _generate_lines(rng):
    raw_lines = [
        record(row["label"], **{name: row[name] for name in CLICK_FIELDS})
        for row in _generate_clicks(rng, 700)
    ]
    raw_lines += [record("1", app_id="hot")] * 300
    raw_lines += [
        "",
        "\t",
        "a,b,c",
        "\t" * 22,
        "\t" * 23,
        "\t" * 24,
        "\t".join([*CLICK_FIELDS, "label"]),
    ]
    raw_lines += [
        record(label, app_id="hot")
        for label in ("1 ", "01", "1.0", "1\textra", "0\t", "\t1")
    ]
    rng.shuffle(raw_lines)
    file_names = ["big.tsv.gz"] * 3 + [
        "a b+c%20.tsv.gz",
        "x=1.tsv.gz",
        "_b[1].tsv.gz",
        "10:00?.tsv.gz",
    ]
    return [
        line(3 * i - 7, text, rng.choice(file_names))
        for i, text in enumerate(raw_lines)
    ]


def _generate_scores(rng):
    def sample_probability():
        return rng.choice([0.25, rng.random(), rng.choice(EDGE_CASE_PROBABILITIES)])

    rows = [
        score(
            score_id,
            sample_probability(),
            rng.choice([0, 0, 0, 1, 1, None, -1]),
            model=rng.choice(["a", "a", "B", "é"]),
            split=rng.choice(["train", "validation"]),
            click_id=rng.choice(
                [None, 0, 0, 10**9, rng.randrange(40), rng.randrange(40)]
            ),
            scored_at=datetime(2024, 3, 9, 22) + timedelta(hours=rng.randrange(6)),
        )
        for score_id in rng.sample(range(-500, 5000), 900)
    ]
    rows += [
        score(6000 + i, rng.random(), 0, "no installs", click_id=i) for i in range(7)
    ]
    return rows + [
        score(7000, 0.5, 1, "only installs", "train"),
        score(7001, 0.5, 0, "only installs"),
    ]


def _generate_onehot_weights(rng):
    values = sorted(
        {
            value
            for value in (
                *EDGE_CASE_VALUES,
                *EDGE_CASE_TIMESTAMPS,
                *EDGE_CASE_APP_IDS,
                "hot",
            )
            if value is not None
        }
    )
    features = [
        (field_no, value)
        for field_no in range(len(CLICK_FIELDS) + 1)
        for value in values
    ]
    models = {
        "mild": {(-1, ""): -1.0, (-1, "a"): 9.0}
        | {feature: rng.randrange(-8, 9) / 16 for feature in features[::2]},
        "wild": {
            feature: rng.choice([-400.0, 400.0])
            for feature in rng.sample(features, 400)
        },
        "intercept only": {(-1, ""): 0.25},
    }
    return [
        {"model": model, "field_no": field_no, "field_value": value, "weight": weight}
        for model, weights in models.items()
        for (field_no, value), weight in weights.items()
    ]


def write_edge_case_tables(folder):
    rng = random.Random(5)
    clicks = _generate_clicks(rng, 240)
    hot_click = next(
        row
        for row in clicks
        if row["label"] == 0 and row["click_time"] == EDGE_CASE_TIMESTAMPS[2]
    )
    clicks += [hot_click] * 120 + rng.sample(clicks, 20)
    rng.shuffle(clicks)

    install_times = [
        None,
        *(
            datetime(2024, 3, 10, 2, 29, 59, 999_999) + timedelta(minutes=m)
            for m in range(0, 900, 30)
        ),
    ]
    click_ids = [None, 10**9, *[hot_click["click_id"]] * 30, *range(60)]
    responses = [
        response(i, f"app{i % 16}", text)
        for i, text in enumerate(EDGE_CASE_BODIES[::-1])
    ]
    responses += [
        response(100 + i, "hot", text, NOON - timedelta(days=i))
        for i, text in enumerate(EDGE_CASE_BODIES[1:])
    ]
    catalog = [app(f"app{i}", NOON + timedelta(days=i % 3 - 1)) for i in range(2, 9)]
    catalog += [
        app("hot", avg_rating=4.0, genre_name="Cafés"),
        app("", price=""),
        app("app9", avg_rating=None),
    ]

    active_buckets = sorted(
        {bucket for row in clicks for bucket in brute_force.features(row)}
    )
    weights = model_weight_rows(
        "mild",
        {-1: -1.0}
        | {bucket: rng.randrange(-8, 9) / 16 for bucket in active_buckets[::2]},
    )
    weights += model_weight_rows(
        "wild",
        {
            bucket: rng.choice([-400.0, 400.0])
            for bucket in [*active_buckets[::3], 7, 40_000]
        },
    )
    weights += model_weight_rows("intercept only", {-1: 0.25})

    tables = {
        "ad_clicks": clicks,
        "click_lines": _generate_lines(rng),
        "late_installs": [
            install_notice(rng.choice(click_ids), rng.choice(install_times))
            for _ in range(150)
        ],
        "app_lookups": responses,
        "app_catalog": catalog,
        "model_weights": weights,
        "score_log": _generate_scores(rng),
        "onehot_weights": _generate_onehot_weights(rng),
    }
    for name, rows in tables.items():
        append_table_file(folder, name, rows[::2])
        append_table_file(folder, name, rows[1::2])
