"""Stateful processing for the classification stream: tracks each head's best row and each failed URL.

All events share one schema. Spark's state store holds a single event per key, so no value grows with a head's row count:

- Keyed by head: the row that produced its prediction. A `SCORED` row may replace it, and the best row is emitted as
  `WINNER` to be stored. A `CLAIM`, which is a row for an already classified head, is `ADMITTED` for download only if
  it outranks the current best row.
- Keyed by head and URL: a `FAILED` row, re-emitted as `DUE` when its timeout fires. It is also emitted as `NEWS` for
  the error log unless its cause matches the last one logged.

Timeouts follow the watermark, which only the stream's own ticks advance. A replayed batch therefore sees the same
event time as the original, and timeouts still fire in a run with no new rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    struct,
    timestamp_millis,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waferlens.functions.dates import timestamp
from waferlens.schemas import IMAGE_URL, SERIAL, CAPTURE_TIME
from waferlens.session import ship_package

EVENT_SCHEMA = (
    f"kind string, {SERIAL} string, {IMAGE_URL} string, {CAPTURE_TIME} timestamp_ntz, insert_date timestamp_ntz, "
    "date_before timestamp_ntz, logits array<double>, run_date date, "
    "status string, cause string, http_status int, detail string, attempts int, logged_cause string, tried_at bigint"
)
SCORED = "scored"
CLAIM = "claim"
FAILED = "failed"
WINNER = "winner"
ADMITTED = "admitted"
DUE = "due"
NEWS = "news"

RETRY_BACKOFF = timedelta(minutes=30)
MAX_RETRY_BACKOFF = timedelta(days=1)
MILLISECOND = timedelta(milliseconds=1)

# Events are passed to Python as JSON, since building a wide pandas DataFrame takes longer than processing a head.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_EVENTS_PER_BATCH = 10_000


def row_precedence() -> Column:
    """Return a sort key that is highest for the earliest insert, then latest capture, then greatest URL; nulls last."""
    insert_priority = timestamp(datetime(2000, 1, 1)) - col("insert_date")
    return struct(insert_priority.alias("earliness"), CAPTURE_TIME, IMAGE_URL)


def build_event_stream(outcomes_df: DataFrame, ticks_df: DataFrame) -> DataFrame:
    """Build the output events from a stream of `SCORED`, `CLAIM` and `FAILED` rows and one of ``milliseconds`` ticks."""
    ship_package(outcomes_df.sparkSession)
    failed_url = when(col("kind") == FAILED, col(IMAGE_URL))
    events_df = outcomes_df.select(
        to_json(array(SERIAL, failed_url)).alias("key"),
        to_json(struct("*"), _JSON_OPTIONS).alias("event"),
    )
    event_times_df = ticks_df.select(timestamp_millis("milliseconds").alias("time"))
    grouped_events = (
        events_df.unionByName(event_times_df, allowMissingColumns=True)
        .withWatermark("time", "0 seconds")
        .groupBy("key")
    )
    output_df = grouped_events.applyInPandasWithState(
        _process_state_group,
        "event string",
        "event string",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return output_df.select(
        inline(array(from_json("event", EVENT_SCHEMA, _JSON_OPTIONS)))
    )


def _process_state_group(
    key: tuple[str | None], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if key[0] is None:
        return
    _, failed_url = json.loads(key[0])
    events = (
        json.loads(event_json) for frame in frames for event_json in frame["event"]
    )
    for chunk in batched(
        (_update_best_record if failed_url is None else _schedule_retry)(events, state),
        _EVENTS_PER_BATCH,
    ):
        yield pd.DataFrame({"event": [json.dumps(event) for event in chunk]})


def _update_best_record(events: Iterable[dict], state: GroupState) -> Iterator[dict]:
    """Update and emit a head's best scored record, and admit claims that outrank it.

    ``date_before`` is the capture time stored before the head's first prediction. It is the fallback when the best
    record has no capture time.
    """
    best_record = _load_state(state)
    was_scored = False
    for event in events:
        if event["kind"] == SCORED:
            was_scored = True
            if best_record is None or _rank(event) >= _rank(best_record):
                best_record = event | {
                    "date_before": (best_record or event).get("date_before")
                }
        elif best_record and _rank(event) > _rank(best_record):
            yield event | {"kind": ADMITTED}
    if was_scored:
        state.update((json.dumps(best_record),))
        yield best_record | {"kind": WINNER}


def _schedule_retry(failures: Iterable[dict], state: GroupState) -> Iterator[dict]:
    pending_retry = _load_state(state)
    if state.hasTimedOut:
        state.remove()
        yield pending_retry | {"kind": DUE}
        return
    # The watermark visible to a group lags behind the ticks, so a backoff based on it alone would expire too early.
    last_attempt_ms = max(state.getCurrentWatermarkMs(), 1)
    for failure in failures:
        previous = pending_retry or failure
        if (
            failure.get("cause") != previous.get("logged_cause")
            or not previous["attempts"]
        ):
            yield failure | {"kind": NEWS}
        attempts = max(failure["attempts"] + 1, previous["attempts"])
        pending_retry = max(failure, previous, key=_rank) | {
            "attempts": attempts,
            "logged_cause": failure.get("cause"),
        }
        last_attempt_ms = max(last_attempt_ms, failure.get("tried_at", 0))
    backoff = RETRY_BACKOFF * min(
        2 ** (pending_retry["attempts"] - 1) - 1, MAX_RETRY_BACKOFF // RETRY_BACKOFF
    )
    state.update((json.dumps(pending_retry),))
    state.setTimeoutTimestamp(last_attempt_ms + backoff // MILLISECOND)


def _load_state(state: GroupState) -> dict | None:
    return json.loads(state.get[0]) if state.exists else None


def _rank(event: dict) -> tuple:
    """Return a sort key with the same ordering as `row_precedence`."""
    insert_date = (
        datetime.fromisoformat(event["insert_date"])
        if "insert_date" in event
        else datetime.max
    )
    return datetime.max - insert_date, event.get(CAPTURE_TIME, ""), event[IMAGE_URL]
