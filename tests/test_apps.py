import itertools
import json
import time
from collections import Counter
from datetime import timedelta
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from convlab.operators.responses import parse_responses
from convlab.plans import apps
from convlab.sources import app_store
from convlab.sources.app_store import (
    AppNotFound,
    FatalFetchError,
    FetchPolicy,
    RateLimitedClient,
    UrlFetcher,
)
from tests import brute_force
from tests.builders import (
    ATTRIBUTE_VALUES,
    NOON,
    app,
    body,
    click,
    response,
    lookup_result,
    table,
    collect_sorted_tuples,
)

NO_BACKOFF_POLICY = FetchPolicy(workers=2, backoff_seconds=0)


def make_app_clicks_df(spark, app_ids):
    return table(
        spark,
        "ad_clicks",
        [click(click_id, app_id=app_id) for click_id, app_id in enumerate(app_ids)],
    )


def make_logging_fetcher(log_path, bodies):
    """Return a fake fetcher that logs each request to a file, since it runs in separate worker processes."""

    def fetch(app_id):
        with log_path.open("a") as log_file:
            log_file.write(f"{app_id}|{time.time()}\n")
        if app_id == "down":
            raise TimeoutError
        if app_id == "gone":
            raise AppNotFound
        return bodies[app_id]

    return fetch


def count_logged_requests(log_path):
    return Counter(entry.split("|")[0] for entry in log_path.read_text().splitlines())


def test_parse_responses_assigns_expected_status(spark):
    # The malformed response bodies are synthetic test data.
    expected = {
        body(lookup_result(), lookup_result(currency="EUR")): "ok",
        body(lookup_result(note=1, other=2)).replace("other", "note"): "ok",
        body(): "not_found",
        body(json.dumps(lookup_result())): "incomplete",
        body(lookup_result(without="averageUserRating")): "incomplete",
        body(lookup_result(primaryGenreId=6014.0)): "incomplete",
        body(lookup_result(userRatingCount=2**70)): "incomplete",
        body(lookup_result(without="currency", Currency="USD")): "incomplete",
        body(lookup_result(averageUserRating=float("nan"))): "error",
        "{'results': []}": "error",
        '{"results": []}}': "error",
        "<html>": "error",
    }
    responses = table(
        spark,
        "app_lookups",
        [response(fetch_id, text, text) for fetch_id, text in enumerate(expected)],
    )
    for text, status, *attributes in parse_responses(
        responses.select("app_id", "body")
    ).collect():
        assert status == expected[text], text
        assert tuple(attributes) == (
            ATTRIBUTE_VALUES if status == "ok" else (None,) * 7
        )


def test_parsing_mutated_responses_matches_python_reference(spark):
    # The malformed response bodies are synthetic test data.
    valid_body = body(
        lookup_result(primaryGenreName='Caf\u00e9 "1"', tags=[{"results": []}]), {}
    )
    texts = {valid_body[:pos] for pos in range(len(valid_body))}
    texts |= {
        valid_body[:pos] + char + valid_body[pos + 1 :]
        for pos in range(len(valid_body) + 1)
        for char in ["", *'{}[]",:0.\\ ']
    }
    fragments = [
        ",",
        "}",
        "]",
        '"x":1',
        '"ended":true',
        '{"body":',
        "[",
        valid_body,
        " ",
    ]
    suffixes = [
        "".join(parts)
        for length in range(1, 5)
        for parts in itertools.product(fragments, repeat=length)
    ]
    texts |= {prefix + suffix for prefix in (valid_body, body()) for suffix in suffixes}
    responses = table(spark, "app_lookups", [response(0, text, text) for text in texts])
    for text, *parsed in parse_responses(responses.select("app_id", "body")).collect():
        assert parsed == brute_force.parse_response(text), text


def test_fetch_deduplicates_keys_and_records_failures(spark, output, tmp_path):
    fetcher = make_logging_fetcher(tmp_path / "log", {"a": "A", " a": "", "null": None})
    clicks = make_app_clicks_df(
        spark, ["a"] * 50 + [" a", "bug", "gone", "down", "null", "", None]
    )
    assert collect_sorted_tuples(
        apps.fetch_apps(clicks, fetcher, output, NO_BACKOFF_POLICY)
    ) == [
        (" a", True, "", None),
        ("a", True, "A", None),
        ("bug", False, None, "KeyError: 'bug'"),
        ("down", False, None, "TimeoutError: "),
        ("gone", False, None, "AppNotFound: "),
        ("null", False, None, "TypeError: the fetcher returned NoneType, not text"),
    ]
    assert count_logged_requests(tmp_path / "log") == {
        "a": 1,
        " a": 1,
        "bug": 3,
        "gone": 1,
        "down": 3,
        "null": 3,
    }


def test_restart_fetches_only_uncommitted_keys(spark, output, tmp_path, monkeypatch):
    bodies = {f"app{i}": str(i) for i in range(30)}
    fetcher = make_logging_fetcher(tmp_path / "log", bodies)
    clicks = make_app_clicks_df(spark, bodies)
    batch_counter = itertools.count()
    original_fetch = apps.fetch_responses

    def fail_after_first_batch(*args):
        if next(batch_counter):
            raise InterruptedError
        return original_fetch(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(apps, "fetch_responses", fail_after_first_batch)
        apps.fetch_apps(clicks, fetcher, output, NO_BACKOFF_POLICY, keys_per_commit=10)
    assert 0 < len(count_logged_requests(tmp_path / "log")) < 30
    for _ in range(2):
        assert (
            dict(
                apps.fetch_apps(clicks, fetcher, output, NO_BACKOFF_POLICY)
                .select("app_id", "body")
                .collect()
            )
            == bodies
        )
    assert count_logged_requests(tmp_path / "log") == dict.fromkeys(bodies, 1)


def test_rate_limit_applies_across_all_workers(spark, output, tmp_path):
    bodies = {f"app{i}": "" for i in range(22)}
    policy = FetchPolicy(workers=2, requests_per_second=20)
    apps.fetch_apps(
        make_app_clicks_df(spark, bodies),
        make_logging_fetcher(tmp_path / "log", bodies),
        output,
        policy,
    )
    timestamps = [
        float(entry.split("|")[1])
        for entry in (tmp_path / "log").read_text().splitlines()
    ]
    assert max(timestamps) - min(timestamps) > 0.95


def test_retries_with_exponential_backoff_until_success(monkeypatch):
    delays = []
    responses = iter([None, None, None, "at last"])
    monkeypatch.setattr(time, "sleep", delays.append)
    client = RateLimitedClient(
        lambda app_id: next(responses), FetchPolicy(attempts=5, backoff_seconds=0.5)
    )
    assert client.request("a") == ("at last", None)
    assert delays == [0.5, 1.0, 2.0]


def test_http_errors_are_handled_by_status_code(monkeypatch):
    def raise_http_error(url, timeout):
        # The HTTP errors are simulated; no request is sent.
        raise HTTPError(
            url,
            int(url),
            "refused",
            {"Retry-After": "30"} if url == "429" else {},
            None,
        )

    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    monkeypatch.setattr(app_store, "urlopen", raise_http_error)
    client = RateLimitedClient(UrlFetcher("{app_id}"), FetchPolicy(attempts=2))
    assert client.request("404")[1].startswith("AppNotFound") and delays == []
    with pytest.raises(FatalFetchError):
        client.request("401")
    assert client.request("500")[1].startswith("HTTPError") and delays == [1]
    assert client.request("429")[1].startswith("StoreBusy") and delays == pytest.approx(
        [1, 30], abs=0.5
    )


def test_url_fetcher_escapes_app_id(tmp_path):
    (tmp_path / "a b?#.json").write_bytes("café".encode())
    assert UrlFetcher(f"{tmp_path.as_uri()}/{{app_id}}.json")("a b?#") == "café"


def test_upsert_is_idempotent_and_preserves_catalog_on_failure(spark, output):
    later = NOON + timedelta(hours=1)
    catalog = table(
        spark, "app_catalog", [app("old", price="1"), app("same time", price="1")]
    )
    lookups = [
        ("old", body(lookup_result()), later),
        ("old", "<html>", later),
        ("same time", body(lookup_result()), NOON),
    ]
    lookups.append(("new", body(lookup_result()), NOON))
    responses = table(
        spark,
        "app_lookups",
        [response(fetch_id, *lookup) for fetch_id, lookup in enumerate(lookups)],
    )

    first_upsert = apps.upsert_catalog(catalog, responses, output)
    assert collect_sorted_tuples(first_upsert, "app_id", "price", "outcome") == [
        ("new", "Free", "inserted"),
        ("old", "Free", "updated"),
        ("same time", "1", "kept"),
    ]
    assert collect_sorted_tuples(
        output.read_latest("set_aside"), "fetch_id", "reason"
    ) == [(1, "error")]

    with pytest.raises(Exception, match="disk full"):
        apps.upsert_catalog(
            first_upsert.withColumn("price", F.raise_error("disk full").cast("string")),
            responses,
            output,
        )
    assert collect_sorted_tuples(
        output.read_latest("catalog")
    ) == collect_sorted_tuples(first_upsert)

    second_upsert = apps.upsert_catalog(first_upsert, responses, output)
    assert collect_sorted_tuples(second_upsert) == collect_sorted_tuples(
        first_upsert.withColumn("outcome", F.lit("kept"))
    )


def test_refresh_fetches_only_new_stale_or_incomplete_clicked_apps(
    spark, output, tmp_path
):
    fresh_time = NOON - timedelta(days=1)
    stale_time = NOON - timedelta(days=31)
    existing_apps = [
        app("fresh", fresh_time),
        app("stale", stale_time),
        app("gaps", fresh_time, price=None),
    ]
    catalog = table(
        spark,
        "app_catalog",
        [*existing_apps, app("unclicked", stale_time), app("down", stale_time)],
    )
    clicks = make_app_clicks_df(spark, ["fresh", "stale", "gaps", "new", "down"])
    fetcher = make_logging_fetcher(
        tmp_path / "log", dict.fromkeys(["stale", "gaps", "new"], body(lookup_result()))
    )

    for _ in range(2):
        merged = apps.refresh_catalog(
            clicks, catalog, fetcher, output, NOON, policy=NO_BACKOFF_POLICY
        )
    assert count_logged_requests(tmp_path / "log") == {
        "stale": 1,
        "gaps": 1,
        "new": 1,
        "down": 3,
    }
    changed = collect_sorted_tuples(
        merged.filter("outcome <> 'kept'"), "app_id", "updated_at"
    )
    assert changed == [("gaps", NOON), ("new", NOON), ("stale", NOON)]

    apps.refresh_catalog(
        clicks,
        merged,
        fetcher,
        output,
        NOON + timedelta(days=1),
        policy=NO_BACKOFF_POLICY,
    )
    assert count_logged_requests(tmp_path / "log") == {
        "stale": 1,
        "gaps": 1,
        "new": 1,
        "down": 6,
    }
