import io
import time
from collections import Counter
from email.utils import formatdate
from itertools import accumulate

import pytest
import requests
from pyspark.sql.functions import spark_partition_id

from tests.support.tables import assert_same_rows, make_df
from waferlens.sources.downloads import HostPolicy, HttpDownloader


@pytest.fixture
def servers(tmp_path):
    """Fake HTTP servers. A URL's last segment lists the status codes of successive requests; the last code repeats.

    Status code 0 simulates a timeout.
    """
    request_log = tmp_path / "requests"

    class RecordingAdapter(requests.adapters.BaseAdapter):
        def __init__(self):
            self.asked = Counter()

        def send(self, request, **_):
            start = time.monotonic()
            statuses = request.url.rsplit("/", 1)[1].split("-")
            response = requests.Response()
            response.status_code = int(
                statuses[min(self.asked[request.url], len(statuses) - 1)]
            )
            response.raw = io.BytesIO(b"body")
            if response.status_code == 429:
                response.headers["Retry-After"] = "1"
            self.asked[request.url] += 1
            time.sleep(0.01)
            with request_log.open("a") as log_file:
                log_file.write(f"{start} {time.monotonic()} {request.url}\n")
            if not response.status_code:
                raise requests.Timeout()
            return response

        def close(self):
            pass

    class FakeServers:
        def __call__(self):
            session = requests.Session()
            session.mount("https://", RecordingAdapter())
            return session

        def requests_for(self, url_substring):
            entries = map(str.split, request_log.read_text().splitlines())
            return sorted(
                (float(start), float(end))
                for start, end, url in entries
                if url_substring in url
            )

        def most_open(self, host):
            events = sorted(
                event
                for interval in self.requests_for(host)
                for event in zip(interval, (1, -1))
            )
            return max(accumulate(delta for _, delta in events))

    return FakeServers()


def test_failures_are_isolated_per_url(spark):
    class StubAdapter(requests.adapters.BaseAdapter):
        """Return the status code, or raise the exception, named by the URL's last segment."""

        def send(self, request, timeout=None, verify=None, **_):
            assert timeout == 3 and verify
            outcome = request.url.rsplit("/", 1)[1]
            if not outcome.isdigit():
                raise getattr(requests.exceptions, outcome)()
            response = requests.Response()
            response.status_code, response.raw = int(outcome), io.BytesIO(
                b"body" if outcome != "204" else b""
            )
            return response

        def close(self):
            pass

    def new_session():
        session = requests.Session()
        session.mount("https://", StubAdapter())
        return session

    def fake_to_png(body):
        if not body:
            raise OSError("no picture")
        return body.upper()

    expected = [
        ("https://pictures.example/200", "ok", b"BODY", None, 200),
        ("https://pictures.example/204", "ok", b"", None, 204),
        ("https://pictures.example/404", "not_found", None, "http_error", 404),
        ("https://pictures.example/503", "no_response", None, "http_error", 503),
        ("https://pictures.example/Timeout", "no_response", None, "timeout", None),
        ("https://pictures.example/SSLError", "no_response", None, "tls_error", None),
        ("file:///etc/hostname", "not_found", None, "bad_link", None),
        ("to follow", "not_found", None, "bad_link", None),
        ("https://", "not_found", None, "bad_link", None),
    ]
    urls_df = make_df(spark, [row[:1] for row in expected], "url string")
    downloader = HttpDownloader(
        1, threads=1, timeout_seconds=3, new_session=new_session, to_png=fake_to_png
    )
    rows = downloader(urls_df).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(row.http_status or row.detail for row in rows)


def test_connection_limits_hold_under_host_skew(spark, servers):
    hosts = ["hot.example", "HOT.example:443", "user@hot.example"] * 3 + [
        "frail.example"
    ]
    url_rows = [(f"https://{hosts[i % 10]}/{i}/200", i) for i in range(600)]
    downloader = HttpDownloader(
        new_session=servers,
        hosts=HostPolicy(connections=4, by_host={"frail.example": 1}),
    )
    rows = (
        downloader(make_df(spark, url_rows, "url string, number int"))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [(row.url, row.number, row.status) for row in rows],
        [(*url_row, "ok") for url_row in url_rows],
    )
    assert (
        1 < servers.most_open("hot.example") <= 4
        and servers.most_open("frail.example") == 1
    )
    assert len({row.task for row in rows if "frail" not in row.url}) > 1


def test_retries_with_backoff_without_blocking_other_hosts(spark, servers):
    urls = ["https://limited.example/429-200", "https://busy.example/503-503-200"]
    urls += [
        f"https://{host}.example/{n}/{code}"
        for host, code in (("down", 503), ("up", 200))
        for n in range(10)
    ]
    downloader = HttpDownloader(
        1,
        new_session=servers,
        hosts=HostPolicy(connections=1, attempts=3, first_pause=0.1),
    )
    result_df = downloader(
        make_df(spark, [(url,) for url in urls], "url string")
    ).select("url", "http_status")
    assert_same_rows(result_df, [(url, 503 if "down" in url else 200) for url in urls])
    (_, throttled_at), (retried_at, _) = servers.requests_for("limited")
    assert (
        retried_at - throttled_at >= 1
        and retried_at > servers.requests_for("up.example")[-1][1]
    )
    first, second, third = servers.requests_for("busy")
    assert second[0] - first[1] >= 0.1 and third[0] - second[1] >= 0.2
    assert len(servers.requests_for("down")) == 3 + 9


@pytest.mark.parametrize(
    "rest_seconds, requests_made",
    [(0, 20), (1e-9, 20), (600, 3)],
    ids=["none", "over", "long"],
)
def test_circuit_breaker_skips_unresponsive_host_without_dropping_rows(
    spark, servers, rest_seconds, requests_made
):
    statuses = {"silent": [0] * 20, "flaky": [0, 0] + [200] * 18}
    urls = [
        f"https://{host}.example/{n}/{code}"
        for host, codes in statuses.items()
        for n, code in enumerate(codes)
    ]
    policy = HostPolicy(connections=1, attempts=3, rest_seconds=rest_seconds)
    urls_df = make_df(spark, [(url,) for url in urls], "url string")
    rows = HttpDownloader(1, new_session=servers, hosts=policy)(urls_df).collect()
    expected = [
        (url, *(("no_response", "timeout") if url.endswith("/0") else ("ok", None)))
        for url in urls
    ]
    assert_same_rows([(row.url, row.status, row.cause) for row in rows], expected)
    assert len(servers.requests_for("silent")) == requests_made
    assert (
        sum("Not requested" in (row.detail or "") for row in rows) == 20 - requests_made
    )


def test_backoff_respects_retry_after_within_bounds():
    headers = [
        "",
        "soon",
        "0",
        "7",
        "86400",
        formatdate(time.time() + 30, usegmt=True),
        formatdate(0, usegmt=True),
    ]
    assert [HostPolicy().pause(3, header) for header in headers] == [
        2,
        2,
        2,
        7,
        60,
        pytest.approx(30, abs=2),
        2,
    ]
