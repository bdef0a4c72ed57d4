"""Select the source rows for an incremental run, based on the results stored by earlier runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from waferlens.functions.dates import timestamp
from waferlens.functions.serials import lot_id, wafer_code
from waferlens.functions.values import is_non_empty
from waferlens.operators.skew import lookup_join
from waferlens.schemas import IMAGE_URL, SERIAL, CAPTURE_TIME

# Maximum age of an image, relative to the latest result, for it to still be processed.
LOOKBACK = timedelta(days=365)
# Default last update time, used when no result has one.
FIRST_UPDATE = datetime(2023, 4, 1)


@dataclass(frozen=True)
class Scope:
    """The subset of the source to process. In order of precedence: listed heads, listed wafers, or recent rows.

    ``heads`` is a DataFrame of any size with a ``head_serial_num`` column. An empty one is treated as no list.
    """

    heads: DataFrame | None = None
    wafers: Sequence[str] = ()
    lookback: timedelta = LOOKBACK

    def lists_heads(self) -> bool:
        """Return whether the scope has a non-empty head list."""
        return self.heads is not None and not self.heads.isEmpty()

    def is_by_date(self) -> bool:
        """Return whether rows are selected by date, because there is no head or wafer list."""
        return not self.wafers and not self.lists_heads()


RECENT_SCOPE = Scope()


def latest_update(results: DataFrame) -> datetime | None:
    """Return the maximum ``last_update_date`` as a value, which unlike a subquery can be pushed down to any scan."""
    return results.agg(F.max("last_update_date")).first()[0]


def get_lookback_cutoff(
    results: DataFrame, lookback: timedelta = LOOKBACK
) -> datetime | None:
    """Return the start of the lookback window, or None if no result has an update date."""
    last_update = latest_update(results)
    return last_update and last_update - lookback


def is_recent(cutoff: datetime | None) -> Column:
    """Return whether a source row was captured strictly after the cutoff. Without a cutoff, all rows are recent."""
    return col(CAPTURE_TIME) > timestamp(cutoff) if cutoff else lit(True)


def filter_by_scope(
    source: DataFrame,
    results: DataFrame,
    scope: Scope = RECENT_SCOPE,
    backfill: bool = True,
) -> DataFrame:
    """Return the in-scope source rows that have a link. Head and wafer lists have no date limit.

    If no result has an update date, a date-based scope selects all rows when ``backfill`` is set and none otherwise.
    """
    linked = source.filter(is_non_empty(IMAGE_URL))
    if scope.lists_heads():
        return lookup_join(
            linked, scope.heads.select(SERIAL).distinct(), [SERIAL], "left_semi"
        )
    if scope.wafers:
        return linked.filter(col("wafercode").isin(*scope.wafers))
    cutoff = get_lookback_cutoff(results, scope.lookback)
    return linked.filter(is_recent(cutoff) if cutoff or backfill else lit(False))


def join_results(
    source: DataFrame,
    results: DataFrame,
    source_columns: Sequence[str],
    result_columns: Sequence[str],
    scope: Scope = RECENT_SCOPE,
) -> DataFrame:
    """Left join the in-scope source rows to their head's stored result and select the requested columns.

    A result column with the same name as a selected source column is prefixed with ``stored_``.
    """
    left_columns = list(dict.fromkeys([SERIAL, *source_columns]))
    aliases = {
        name: f"stored_{name}" if name in left_columns else name
        for name in result_columns
    }
    stored = results.select(
        col("hd_num").alias(SERIAL),
        *[col(old).alias(new) for old, new in aliases.items()],
    )
    in_scope = filter_by_scope(source, results, scope, backfill=False).select(
        *left_columns
    )
    return in_scope.join(stored, SERIAL, "left").select(
        *source_columns, *aliases.values()
    )


def exclude_already_stored(
    source: DataFrame, results: DataFrame, scope: Scope = RECENT_SCOPE
) -> DataFrame:
    """Drop the source rows that earlier runs have processed, whether or not they produced a prediction.

    With a head or wafer list, this drops the listed heads that are already stored and keeps unlisted rows. Otherwise
    it keeps only the rows captured at or after the last update.
    """
    if scope.is_by_date():
        return source.filter(
            col(CAPTURE_TIME) >= timestamp(latest_update(results) or FIRST_UPDATE)
        )
    if scope.lists_heads():
        processed_heads = get_stored_heads(results).join(
            scope.heads.select(SERIAL).distinct(), SERIAL, "left_semi"
        )
    else:
        processed_heads = get_stored_heads(
            results.filter(col("wafercode").isin(*scope.wafers))
        )
    return lookup_join(source, processed_heads, [SERIAL], "left_anti")


def get_stored_heads(results: DataFrame) -> DataFrame:
    """Return the serials in the results table, aliased to the source's column name."""
    return results.select(col("hd_num").alias(SERIAL))


def get_classified_heads(results: DataFrame) -> DataFrame:
    """Return the serials that have a prediction. A stored row with a null class is still unclassified."""
    return get_stored_heads(results.filter(col("peg_class").isNotNull()))


def get_unseen_heads(source: DataFrame, results: DataFrame) -> DataFrame:
    """Return the distinct source serials that have no row in the results table."""
    return (
        source.filter(is_non_empty(SERIAL))
        .select(SERIAL)
        .distinct()
        .join(get_stored_heads(results), SERIAL, "left_anti")
    )


def filter_with_serial_and_link(source: DataFrame) -> DataFrame:
    """Keep the source rows that have both a serial and an image link."""
    return source.filter(is_non_empty(SERIAL) & is_non_empty(IMAGE_URL))


def latest_image_agg() -> Column:
    """Aggregate to the date and link of a head's latest image. Null dates rank lowest; the greatest link wins ties."""
    return F.max(struct(CAPTURE_TIME, IMAGE_URL))


def get_latest_images(source: DataFrame) -> DataFrame:
    """Deduplicate to one row per head, with the link and date selected by `latest_image_agg`."""
    latest = (
        filter_with_serial_and_link(source)
        .groupBy(SERIAL)
        .agg(latest_image_agg().alias("newest"))
    )
    return latest.select(SERIAL, f"newest.{IMAGE_URL}", f"newest.{CAPTURE_TIME}")


def with_wafer_and_lot(heads: DataFrame) -> DataFrame:
    """Derive ``wafercode`` and ``wafer_substrate_lot_id`` from the serial, which is more reliable than manual entry."""
    return heads.withColumns(
        {"wafercode": wafer_code(SERIAL), "wafer_substrate_lot_id": lot_id(SERIAL)}
    )


def get_distinct_images(source: DataFrame) -> DataFrame:
    """Return the distinct combinations of serial, link and date."""
    return (
        filter_with_serial_and_link(source)
        .select(SERIAL, IMAGE_URL, CAPTURE_TIME)
        .distinct()
    )


def get_pending_heads(
    source: DataFrame, results: DataFrame, scope: Scope = RECENT_SCOPE
) -> DataFrame:
    """Return the heads to process: every in-scope head without a prediction, with its latest image, wafer and lot."""
    if scope.lists_heads():
        # A head list matches all of a head's rows or none, so it can be applied after deduplication.
        heads = get_latest_images(source).join(
            scope.heads.select(SERIAL).distinct(), SERIAL, "left_semi"
        )
    else:
        heads = get_latest_images(filter_by_scope(source, results, scope))
    return with_wafer_and_lot(
        heads.join(get_classified_heads(results), SERIAL, "left_anti")
    )
