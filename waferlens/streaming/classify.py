"""Streaming job that classifies heads as their source rows arrive."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    struct,
    when,
)

from waferlens.functions.dates import timestamp
from waferlens.functions.status import is_ok
from waferlens.jobs.classify import APP
from waferlens.jobs.failures import build_download_error_rows
from waferlens.jobs.repeating import repeat
from waferlens.operators import scoring, selection
from waferlens.operators.links import Downloader, with_downloads
from waferlens.operators.skew import lookup_join
from waferlens.schemas import IMAGE_URL, SERIAL, CAPTURE_TIME
from waferlens.session import Scratch
from waferlens.sources.image_source import with_jvm_fallback
from waferlens.sources.tables import KeyedTable, ParquetLog, create_small_df
from waferlens.streaming import head_state
from waferlens.streaming.batches import (
    read_parquet_stream,
    open_state_table,
    start_foreach_batch,
)
from waferlens.streaming.head_state import (
    ADMITTED,
    CLAIM,
    DUE,
    EVENT_SCHEMA,
    FAILED,
    NEWS,
    SCORED,
    WINNER,
    row_precedence,
)
from waferlens.vision.models import Classifier

_ARRIVED = "arrived"
_TICK_SCHEMA = "milliseconds bigint, first_day date, cutoff timestamp_ntz"


class ClassifyStream:
    """Keeps ``results`` up to date with a stream of source rows.

    Only unclassified heads are scored, and only from images newer than a cutoff that is fixed on the very first start.
    A head's prediction comes from its earliest inserted row with a valid image. If that row arrives late, or its
    download succeeds only on a retry, it replaces the prediction this stream made from a later row, so the result does
    not depend on micro-batch boundaries.

    Each batch downloads and scores its rows and writes the outcomes to the ``progress`` directory. The next batch
    reads them back, and `head_state` decides what is stored, logged and retried. A failure is never dropped, and is
    logged again only if its cause changes. It is retried on the next run, then with exponential backoff (1, 3, 7, ...
    times 30 minutes, capped at one day), which keeps dead URLs cheap. The first run after a start retries all failures.
    """

    def __init__(
        self,
        spark: SparkSession,
        results: KeyedTable,
        error_log: ParquetLog,
        download: Downloader,
        model: Classifier,
        progress: str,
        clock: Callable[[], datetime] = datetime.now,
    ):
        self._spark = spark
        self._results = results
        self._error_log = error_log
        self._download = download
        self._model = model
        self._progress = progress
        self._clock = clock
        self._ticks = open_state_table(spark, progress, "ticks", _TICK_SCHEMA)
        self._outcomes = ParquetLog(spark, f"{progress}/outcomes", EVENT_SCHEMA)
        self._last_tick: dict = {}
        self._ticked_at: datetime | None = None

    def follow(
        self, source_df: DataFrame, run_times: Iterable[datetime] | None = None
    ) -> None:
        """Call `drain` at each of ``run_times``, hourly by default. A failure is logged and aborts only that run."""
        repeat(
            self._spark,
            lambda _: self.drain(source_df),
            self._error_log,
            APP,
            run_times,
        )

    def drain(self, source_df: DataFrame) -> None:
        """Run once: process all available rows, and any retries that are due even if there are no new rows.

        Afterwards, all ``outcomes`` and the superseded ``ticks`` in the progress directory can be expired.
        """
        self._tick()
        recent_df = selection.filter_with_serial_and_link(source_df).filter(
            selection.is_recent(self._last_tick["cutoff"])
        )
        arrived_df = recent_df.select(
            lit(_ARRIVED).alias("kind"), SERIAL, IMAGE_URL, CAPTURE_TIME, "insert_date"
        )
        outcomes_df = read_parquet_stream(
            self._spark, f"{self._progress}/outcomes/*", EVENT_SCHEMA
        )
        ticks_df = read_parquet_stream(
            self._spark, f"{self._progress}/ticks/*", _TICK_SCHEMA
        )
        events_df = head_state.build_event_stream(outcomes_df, ticks_df).unionByName(
            arrived_df, allowMissingColumns=True
        )
        # An availableNow trigger would snapshot the file list at startup and miss the outcomes of its own batches.
        query = start_foreach_batch(
            events_df, self._handle, self._progress, every="0 seconds"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _tick(self) -> None:
        """Advance event time by the elapsed time or, on startup, by enough to fire every state timeout."""
        now = self._clock()
        if self._ticked_at:
            last_tick = self._last_tick
            elapsed = now - self._ticked_at
        elif self._ticks.is_written():
            last_tick = self._ticks.read().first().asDict()
            elapsed = head_state.MAX_RETRY_BACKOFF
        else:
            cutoff = selection.get_lookback_cutoff(self._results.read())
            last_tick = {"milliseconds": 0, "first_day": now.date(), "cutoff": cutoff}
            elapsed = head_state.MAX_RETRY_BACKOFF
        tick = last_tick | {
            "milliseconds": last_tick["milliseconds"]
            + max(elapsed // head_state.MILLISECOND, 0)
            + 1
        }
        self._ticks.replace(create_small_df(self._spark, [tick], _TICK_SCHEMA))
        self._last_tick, self._ticked_at = tick, now

    def _handle(self, events_df: DataFrame, batch_key: str) -> None:
        """Process one micro-batch. Idempotent, even after a partial failure."""
        now, kind = self._clock(), col("kind")
        kinds = set(events_df.agg(collect_set("kind")).first()[0])
        if WINNER in kinds:
            best_df = events_df.filter(kind == WINNER).withColumn(
                CAPTURE_TIME, coalesce(CAPTURE_TIME, "date_before")
            )
            self._results.put(scoring.build_result_rows(best_df, col("run_date")))
        if NEWS in kinds:
            self._error_log.append(
                build_download_error_rows(events_df.filter(kind == NEWS), APP, now),
                once_as=batch_key,
            )
        if kinds & {_ARRIVED, DUE, ADMITTED}:
            with Scratch(self._spark) as scratch:
                candidates_df = scratch.materialize(
                    self._contenders(
                        events_df.filter(kind.isin(_ARRIVED, DUE, ADMITTED))
                    )
                )
                if not candidates_df.isEmpty():
                    time_cols = {
                        "run_date": lit(now.date()),
                        "tried_at": lit(self._last_tick["milliseconds"]),
                    }
                    self._outcomes.append(
                        self._outcomes_of(candidates_df, scratch).withColumns(
                            time_cols
                        ),
                        once_as=batch_key,
                    )
        # A run does not end while rows keep arriving, so tick here to keep timeouts from waiting for the next run.
        if _ARRIVED in kinds and now - self._ticked_at > head_state.RETRY_BACKOFF:
            self._tick()

    def _contenders(self, events_df: DataFrame) -> DataFrame:
        """Return the best row per head and URL, if the head ``is_open`` or this stream may have classified it."""
        best_df = events_df.groupBy(SERIAL, IMAGE_URL).agg(
            max_by(struct(CAPTURE_TIME, "insert_date"), row_precedence()).alias(
                "dates"
            ),
            coalesce(F.max("attempts"), lit(0)).alias("attempts"),
            F.max("logged_cause").alias("logged_cause"),
            bool_or(col("kind") == ADMITTED).alias("is_admitted"),
        )
        existing_df = self._results.matching(
            events_df.select(col(SERIAL).alias("hd_num")).distinct()
        )
        existing_df = existing_df.selectExpr(
            f"hd_num AS {SERIAL}",
            f"{CAPTURE_TIME} AS date_before",
            "peg_class",
            "last_update_date",
        )
        is_open = col("peg_class").isNull() | col("is_admitted")
        updated_since_start = col("last_update_date") >= timestamp(
            self._last_tick["first_day"]
        )
        candidates_df = (
            lookup_join(best_df, existing_df, [SERIAL])
            .filter(is_open | updated_since_start)
            .withColumn("is_open", is_open)
        )
        return candidates_df.select(
            SERIAL,
            IMAGE_URL,
            "dates.*",
            "date_before",
            "attempts",
            "logged_cause",
            "is_open",
        )

    def _outcomes_of(self, candidates_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Score the ``is_open`` rows. Return each head's best valid row, all failures, and other rows as `CLAIM`."""
        score = with_jvm_fallback(
            lambda images_df: scoring.score_pictures(images_df, self._model), scratch
        )
        attempted_df = with_downloads(
            candidates_df.filter("is_open"), self._download, score
        )
        attempted_df = attempted_df.withColumn(
            "kind", when(is_ok(), SCORED).otherwise(FAILED)
        )
        best_row = max_by(struct(*attempted_df.columns), row_precedence()).alias("best")
        deduplicated_df = (
            attempted_df.groupBy(SERIAL, when(~is_ok(), col(IMAGE_URL)))
            .agg(best_row)
            .select("best.*")
        )
        claims_df = candidates_df.filter("NOT is_open").withColumn("kind", lit(CLAIM))
        return deduplicated_df.unionByName(claims_df, allowMissingColumns=True)
