"""Archive and HTTP implementations of `links.Downloader`. A failed URL yields a status row without failing the job."""

from __future__ import annotations

import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Executor, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import requests
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from waferlens.functions.status import (
    BAD_LINK,
    CONNECTION_ERROR,
    HTTP_ERROR,
    NO_RESPONSE,
    NOT_FOUND,
    OK,
    TIMEOUT,
    TLS_ERROR,
)
from waferlens.functions.values import map_lookup
from waferlens.operators.links import DOWNLOAD_SCHEMA
from waferlens.operators.picking import pick
from waferlens.operators.skew import repartition_by_key
from waferlens.session import ship_package

# HTTP statuses that indicate a missing image rather than a server problem.
_NOT_FOUND_STATUSES = (404, 410)
# HTTP statuses that indicate the server is throttling requests.
_THROTTLED_STATUSES = (429, 503)
_HOST_PATTERN = r"(?i)^\s*https?://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_SLOT_COL = "_lane"
_MAX_BUFFERED_RESPONSES = 64
_RESPONSE_TYPES = (pa.string(), pa.binary(), pa.string(), pa.int32(), pa.string())


@dataclass(frozen=True)
class ArchiveDownloader:
    """Serves downloads from a table of ``url`` and ``content``, such as a mirror of the image servers.

    Null content is treated as a connection error, unless the table records a ``cause`` and ``http_status``.
    """

    bodies: DataFrame

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        passthrough_cols = urls_df.drop("url").columns
        matched_df = pick(self.bodies, urls_df, "url")
        is_failed = col("content").isNull()
        cause, code = (
            col(name) if name in matched_df.columns else lit(None)
            for name in ("cause", "http_status")
        )
        return matched_df.select(
            "url",
            when(is_failed, NO_RESPONSE).otherwise(OK).alias("status"),
            "content",
            when(is_failed, coalesce(cause, lit(CONNECTION_ERROR))).alias("cause"),
            when(is_failed, code).otherwise(200).alias("http_status"),
            lit(None).cast("string").alias("detail"),
            *passthrough_cols,
        )


class _DownloadResponse(NamedTuple):
    status: str
    content: bytes | None = None
    cause: str | None = None
    http_status: int | None = None
    detail: str | None = None


class _CircuitBreakerState(NamedTuple):
    """A slot's count of consecutive timeouts or connection errors, its last failure, and when its cooldown ends."""

    links: int = 0
    last: _DownloadResponse | None = None
    rests_until: float = 0.0


@dataclass(frozen=True)
class HostPolicy:
    """Cluster-wide concurrency limits, retries and circuit breaking for each host.

    A host's URLs are hashed into ``connections`` connection slots, which ``by_host`` can override by lowercase host
    name. Each slot belongs to one task and has one request in flight at a time. On a 429 or 503, the slot waits for the
    longer of ``Retry-After`` and an exponential backoff, capped at ``longest_pause`` seconds. Each URL is tried up to
    ``attempts`` times.

    An unresponsive server costs a full timeout per URL, which adds up to weeks for a million URLs. Setting
    ``rest_seconds`` enables a circuit breaker: after ``attempts`` consecutive URLs get no response, the slot cools down
    for that long and then probes with one URL. URLs processed during the cooldown fail fast with the same cause, so
    their heads stay pending.
    """

    connections: int = 8
    by_host: Mapping[str, int] = field(default_factory=dict)
    attempts: int = 4
    first_pause: float = 0.5
    longest_pause: float = 60.0
    rest_seconds: float = 0.0

    def __post_init__(self):
        if min(self.connections, self.attempts, *self.by_host.values()) < 1:
            raise ValueError("A host needs at least one connection and one attempt")

    def lane(self, url_col: str, row_hash: Column) -> Column:
        """Return a slot ID per host and connection. URLs without a host send no request, so they use the row hash."""
        host = lower(regexp_extract(url_col, _HOST_PATTERN, 1))
        max_connections = coalesce(
            map_lookup(host, self.by_host), lit(self.connections)
        )
        return when(
            host != "", xxhash64(host, pmod(row_hash, max_connections))
        ).otherwise(row_hash)

    def pause(self, attempts_made: int, retry_after: str) -> float:
        """Return the backoff in seconds, given a ``Retry-After`` header containing seconds or an HTTP date."""
        try:
            requested_delay = (
                int(retry_after)
                if retry_after.isdigit()
                else _seconds_until(retry_after)
            )
        except ValueError:
            requested_delay = 0
        return min(
            max(requested_delay, self.first_pause * 2 ** (attempts_made - 1)),
            self.longest_pause,
        )


def _seconds_until(http_date: str) -> float:
    return parsedate_to_datetime(http_date).timestamp() - time.time()


@dataclass(frozen=True)
class HttpDownloader:
    """Downloads HTTP(S) URLs on the executors, verifying certificates and enforcing the ``hosts`` policy.

    Each of the ``partitions`` tasks runs up to ``threads`` connection slots concurrently. Limits apply to the host in
    the original URL, regardless of redirects. They hold only if Spark never runs two attempts of a task at once, as it
    does with ``spark.speculation``.
    ``new_session`` is called once per task; use it to configure credentials, proxies or a private CA.
    ``to_png`` converts response bodies in formats that Spark cannot decode. If it raises ``OSError`` or
    ``ValueError``, the body is passed through unchanged.
    """

    partitions: int | None = None
    threads: int = 8
    timeout_seconds: float = 30.0
    new_session: Callable[[], requests.Session] = requests.Session
    to_png: Callable[[bytes], bytes] = bytes
    hosts: HostPolicy = field(default_factory=HostPolicy)

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        ship_package(urls_df.sparkSession)
        schema = StructType(
            [*StructType.fromDDL(DOWNLOAD_SCHEMA), *urls_df.drop("url").schema]
        )
        row_hash = xxhash64(*urls_df.columns)
        partitioned_df = repartition_by_key(
            urls_df.withColumn(_SLOT_COL, self.hosts.lane("url", row_hash)),
            _SLOT_COL,
            self.partitions,
        )
        # Sort by hash to interleave the slots, so that each batch has URLs from all of the task's slots.
        return partitioned_df.sortWithinPartitions(row_hash).mapInArrow(
            self._download_all, schema
        )

    def _download_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with self.new_session() as session, ThreadPoolExecutor(self.threads) as pool:
            slots = _ConnectionSlots(self, session, pool)
            for batch in batches:
                for completed in batched(slots.answers(batch), _MAX_BUFFERED_RESPONSES):
                    row_indices, responses = zip(*completed)
                    rows = batch.take(row_indices)
                    passthrough = rows.drop_columns(["url", _SLOT_COL])
                    columns = [
                        rows["url"],
                        *map(pa.array, zip(*responses), _RESPONSE_TYPES),
                        *passthrough.columns,
                    ]
                    yield pa.record_batch(
                        columns,
                        ["url", *_DownloadResponse._fields, *passthrough.column_names],
                    )


class _ConnectionSlots:
    """Schedules one task's requests across its connection slots.

    A slot is marked as down when a URL is throttled on every attempt. Later URLs in that slot get one attempt each
    until the server stops throttling, so that an outage does not cost the full backoff for every URL.
    """

    def __init__(
        self, settings: HttpDownloader, session: requests.Session, pool: Executor
    ):
        self._settings = settings
        self._session = session
        self._pool = pool
        self._down: set[int] = set()
        self._silences: dict[int, _CircuitBreakerState] = {}

    def answers(self, batch: pa.RecordBatch) -> Iterator[tuple[int, _DownloadResponse]]:
        """Yield each row's index and response in completion order.

        Slots are scheduled round-robin, so a slow host delays only its own URLs.
        """
        pending_by_slot = defaultdict(deque)
        in_flight = {}
        for row_index, (slot, url) in enumerate(
            zip(batch[_SLOT_COL].to_pylist(), batch["url"].to_pylist())
        ):
            pending_by_slot[slot].append((row_index, url))
        idle_slots = deque(pending_by_slot)
        while idle_slots or in_flight:
            while idle_slots and len(in_flight) < self._settings.threads:
                slot = idle_slots.popleft()
                row_index, url = pending_by_slot[slot].popleft()
                in_flight[
                    self._pool.submit(self._download_unless_resting, slot, url)
                ] = (slot, row_index)
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                slot, row_index = in_flight.pop(future)
                if pending_by_slot[slot]:
                    idle_slots.append(slot)
                yield row_index, future.result()

    def _get(self, slot: int, url: str) -> requests.Response:
        policy = self._settings.hosts
        for attempt in range(1, policy.attempts + 1):
            response = self._session.get(url, timeout=self._settings.timeout_seconds)
            if response.status_code not in _THROTTLED_STATUSES:
                self._down.discard(slot)
                break
            if slot in self._down or attempt == policy.attempts:
                self._down.add(slot)
                break
            time.sleep(
                policy.pause(attempt, response.headers.get("Retry-After", "").strip())
            )
        return response

    def _download_unless_resting(self, slot: int, url: str) -> _DownloadResponse:
        policy = self._settings.hosts
        breaker = self._silences.get(slot, _CircuitBreakerState())
        if breaker.links >= policy.attempts and time.monotonic() < breaker.rests_until:
            return breaker.last._replace(
                detail=f"Not requested, as the server had gone silent: {breaker.last.detail}"
            )
        response = self._download(slot, url)
        if response.cause in (TIMEOUT, CONNECTION_ERROR):
            self._silences[slot] = _CircuitBreakerState(
                breaker.links + 1, response, time.monotonic() + policy.rest_seconds
            )
        else:
            self._silences.pop(slot, None)
        return response

    def _download(self, slot: int, url: str) -> _DownloadResponse:
        try:
            response = self._get(slot, url)
        except ValueError as error:
            # Malformed URLs and unsupported schemes such as file: are rejected before a request is sent.
            return _DownloadResponse(NOT_FOUND, cause=BAD_LINK, detail=repr(error))
        except requests.exceptions.SSLError as error:
            return _DownloadResponse(NO_RESPONSE, cause=TLS_ERROR, detail=repr(error))
        except requests.Timeout as error:
            return _DownloadResponse(NO_RESPONSE, cause=TIMEOUT, detail=repr(error))
        except requests.RequestException as error:
            return _DownloadResponse(
                NO_RESPONSE, cause=CONNECTION_ERROR, detail=repr(error)
            )
        code = response.status_code
        if not response.ok:
            return _DownloadResponse(
                NOT_FOUND if code in _NOT_FOUND_STATUSES else NO_RESPONSE,
                cause=HTTP_ERROR,
                http_status=code,
            )
        try:
            return _DownloadResponse(
                OK, self._settings.to_png(response.content), http_status=code
            )
        except (OSError, ValueError):
            return _DownloadResponse(OK, response.content, http_status=code)
