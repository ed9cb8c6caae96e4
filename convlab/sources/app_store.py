"""App store lookups, run on the executors with one request per distinct key."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "app_id string, fetched boolean, body string, failure string"

# Takes an app ID and returns the response body, or raises. Must be idempotent, since Spark may rerun a
# task. Errors other than the three below are retried, and then recorded as the app's failure.
Fetcher = Callable[[str], str]

_RESPONSES_PER_BATCH = 500


class AppNotFound(Exception):
    """The app does not exist in the store. Recorded as a failure without retrying."""


class StoreBusy(Exception):
    """The store is throttling requests and requires a delay before the next one."""

    def __init__(self, seconds: float) -> None:
        super().__init__(f"retry after {seconds:g} s")
        self.seconds = seconds


class FatalFetchError(Exception):
    """An error affecting all requests, such as bad credentials. Fails the job without recording an app failure."""


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, rate limit and retry settings. `requests_per_second` is shared by all workers and retries.

    `locality` is a SQL expression over `app_id`. Apps with the same value are requested consecutively by one
    worker, for stores that respond faster to that access pattern.
    """

    workers: int = 8
    requests_per_second: float | None = None
    attempts: int = 3
    backoff_seconds: float = 1.0
    longest_pause_seconds: float = 600.0
    locality: str = "app_id"

    def __post_init__(self) -> None:
        if self.workers < 1 or self.attempts < 1:
            raise ValueError("a fetch needs at least one worker and one attempt")


@dataclass(frozen=True)
class UrlFetcher:
    """Fetch responses from a URL template with an `{app_id}` placeholder."""

    url_template: str
    timeout_seconds: float = 10.0

    def __call__(self, app_id: str) -> str:
        url = self.url_template.format(app_id=quote(app_id, safe=""))
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.read().decode("utf-8", errors="replace")
        except HTTPError as error:
            if error.code in (HTTPStatus.NOT_FOUND, HTTPStatus.GONE):
                raise AppNotFound(str(error)) from error
            if error.code == HTTPStatus.UNAUTHORIZED:
                raise FatalFetchError(str(error)) from error
            if retry_after := error.headers.get("Retry-After", "").strip():
                seconds = (
                    int(retry_after)
                    if retry_after.isdigit()
                    else parsedate_to_datetime(retry_after).timestamp() - time.time()
                )
                raise StoreBusy(seconds) from error
            raise


class RateLimitedClient:
    """Client that enforces one worker's share of the rate limit and retries with exponential backoff."""

    def __init__(self, fetcher: Fetcher, policy: FetchPolicy) -> None:
        self._fetcher, self._policy = fetcher, policy
        self._interval = (
            policy.workers / policy.requests_per_second
            if policy.requests_per_second
            else 0.0
        )
        self._not_before = 0.0

    def request(self, app_id: str) -> tuple[str | None, str | None]:
        """Return `(body, None)` on success, or `(None, failure)` with the last attempt's error message."""
        for attempt in range(self._policy.attempts):
            backoff = (
                self._policy.backoff_seconds * 2 ** (attempt - 1) if attempt else 0.0
            )
            if (delay := max(backoff, self._not_before - time.monotonic())) > 0:
                time.sleep(delay)
            self._not_before = time.monotonic() + self._interval
            try:
                body = self._fetcher(app_id)
                if not isinstance(body, str):
                    raise TypeError(
                        f"the fetcher returned {type(body).__name__}, not text"
                    )
                return body, None
            except FatalFetchError:
                raise
            except Exception as error:
                failure = f"{type(error).__name__}: {error}"
                if isinstance(error, AppNotFound):
                    break
                if isinstance(error, StoreBusy):
                    retry_after = min(error.seconds, self._policy.longest_pause_seconds)
                    self._not_before = max(
                        self._not_before, time.monotonic() + retry_after
                    )
        return None, failure


def fetch_responses(
    keys: DataFrame, fetcher: Fetcher, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch one `RESPONSE_SCHEMA` row per row of `keys`. Every action refetches, so write the result once."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(fetcher, policy)
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                app_ids = batch["app_id"].slice(offset, _RESPONSES_PER_BATCH)
                response_columns = zip(*map(client.request, app_ids.to_pylist()))
                bodies, failures = (
                    pa.array(values, pa.string()) for values in response_columns
                )
                yield pa.record_batch(
                    {
                        "app_id": app_ids,
                        "fetched": bodies.is_valid(),
                        "body": bodies,
                        "failure": failures,
                    }
                )

    partition_key = F.expr(policy.locality)
    sorted_keys = (
        keys.select("app_id")
        .repartition(policy.workers, partition_key)
        .sortWithinPartitions(partition_key)
    )
    return sorted_keys.mapInArrow(fetch_partition, RESPONSE_SCHEMA)
