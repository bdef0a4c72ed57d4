"""Hourly classification job: find unclassified heads, download and score their images, and upsert the predictions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from waferlens.functions.formats import picture_format
from waferlens.functions.status import is_ok
from waferlens.jobs.failures import build_download_error_rows
from waferlens.operators import quality, scoring, selection
from waferlens.operators.links import Downloader, with_downloads
from waferlens.operators.selection import RECENT_SCOPE, Scope
from waferlens.schemas import IMAGE_URL, SERIAL
from waferlens.session import Scratch
from waferlens.sources.image_source import with_jvm_fallback
from waferlens.sources.tables import KeyedTable, Log, OverwriteTable
from waferlens.vision.models import Classifier

APP = "classify"
ATTEMPTS_SCHEMA = f"run_date date, {SERIAL} string, {IMAGE_URL} string, status string, picture_format string, width int, height int"
MISSING_LINKS_SCHEMA = "head_serial_num string, missing_rows bigint, latest_date timestamp_ntz, linked_elsewhere boolean"
NULL_PREDICTION = {
    "peg_class": None,
    "probability_deformation": None,
    "probability_intact": None,
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """Counts of the pending heads that a run classified and of those that failed because they had no usable image."""

    classified: int = 0
    failed: int = 0


@dataclass(frozen=True)
class ClassifyJob:
    """Incrementally updates ``results`` from a source of registered images in any format in `formats.SIGNATURES`.

    The results table is the job's only state, and each run updates it atomically. An interrupted run is therefore
    safe to restart, and a head whose download fails stays pending for the next run.
    If ``attempts`` is set, every download attempt is appended to it using `ATTEMPTS_SCHEMA`.
    """

    results: KeyedTable
    error_log: Log
    download: Downloader
    model: Classifier
    missing_links: OverwriteTable | None = None
    attempts: Log | None = None

    def run(
        self,
        source: DataFrame,
        run_time: datetime | None = None,
        scope: Scope = RECENT_SCOPE,
    ) -> RunCounts:
        """Classify the pending heads in ``scope``. Predictions are dated by ``run_time``, which defaults to now.

        Nothing is written if no head is pending. Model and write errors propagate to the caller.
        """
        return self.classify(
            selection.get_pending_heads(source, self.results.read(), scope),
            lambda: source,
            run_time,
        )

    def classify(
        self,
        pending_df: DataFrame,
        get_report_source: Callable[[], DataFrame],
        run_time: datetime | None,
    ) -> RunCounts:
        """Like `run`, for preselected heads. ``get_report_source`` returns the source rows for the missing-link report."""
        run_time = run_time or datetime.now()
        with Scratch(pending_df.sparkSession) as scratch:
            pending_df = scratch.materialize(pending_df)
            if pending_df.isEmpty():
                logger.info("No head is pending")
                return RunCounts()
            scored_df, counts = self._score(pending_df, scratch)
            if counts.failed:
                self.error_log.append(
                    build_download_error_rows(scored_df, APP, run_time)
                )
            if self.missing_links:
                self.missing_links.replace(
                    quality.missing_links(get_report_source(), scratch)
                )
            if self.attempts:
                self.attempts.append(
                    scored_df.withColumn("run_date", lit(run_time.date()))
                )
            # Upsert last: once it commits, a restarted run may find nothing pending and skip the other writes.
            if counts.classified:
                self.results.upsert(
                    scoring.build_result_rows(
                        scored_df.filter(is_ok()), run_time.date()
                    )
                )
        logger.info(
            "Classified %d heads; %d have no usable picture",
            counts.classified,
            counts.failed,
        )
        return counts

    def _score(
        self, pending_df: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, RunCounts]:
        def score_images(downloads_df: DataFrame) -> DataFrame:
            images_df = downloads_df.withColumn(
                "picture_format", picture_format("content")
            )
            return with_jvm_fallback(
                partial(scoring.score_and_describe, model=self.model), scratch
            )(images_df)

        observation = Observation()
        scored_df = with_downloads(pending_df, self.download, score_images).observe(
            observation,
            count_if(is_ok()).alias("classified"),
            count_if(~is_ok()).alias("failed"),
        )
        return scratch.materialize(scored_df), RunCounts(**observation.get)


def upsert_scores(
    scores_df: DataFrame, source: DataFrame, results_table: KeyedTable, run_date: date
) -> None:
    """Join precomputed logits (one row per head) to each head's latest image and upsert the results.

    Existing predictions are overwritten, except where the new logits are invalid.
    """
    with Scratch(source.sparkSession) as scratch:
        scored_df = selection.get_latest_images(source).join(
            scores_df.select(SERIAL, "logits"), SERIAL
        )
        results_table.upsert(
            scratch.materialize(scoring.build_result_rows(scored_df, run_date))
        )
