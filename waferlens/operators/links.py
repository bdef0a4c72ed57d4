"""Download each distinct URL in a table once and join the result back to every row that references it."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from waferlens.functions.formats import picture_format
from waferlens.functions.status import (
    BAD_IMAGE,
    BAD_LINK,
    BROKEN_PICTURE,
    EMPTY_BODY,
    HTTP_ERROR,
    NOT_A_PICTURE,
    NOT_FOUND,
    is_ok,
)
from waferlens.functions.values import digest_columns
from waferlens.operators.merge import update_where
from waferlens.operators.pictures import ImageOperator, has_image_data
from waferlens.operators.skew import lookup_join
from waferlens.schemas import IMAGE_URL, SERIAL

DOWNLOAD_SCHEMA = "url string, status string, content binary, cause string, http_status int, detail string"
HEADS_PER_BUNDLE = 1000


class Downloader(Protocol):
    """Maps distinct rows with a ``url`` to `DOWNLOAD_SCHEMA` rows, passing any other columns through.

    URLs missing from the output are treated as not found, and rows for unrequested URLs are ignored.
    """

    def __call__(self, urls_df: DataFrame) -> DataFrame: ...


def with_downloads(
    df: DataFrame,
    downloader: Downloader,
    operator: ImageOperator,
    url_col: str = IMAGE_URL,
) -> DataFrame:
    """Download each row's image, apply ``operator``, and add its output and a ``status``.

    The status is ok, not_found, no_response, or bad_image if the body is not a complete image. The operator runs in
    the task that downloaded the image, so only its output is shuffled. Failed rows also have a ``cause`` and, when
    available, the ``http_status`` or an error message in ``detail``.
    """
    results_df = download_and_process(
        _get_distinct_urls(df, url_col), downloader, operator
    ).withColumnRenamed("url", url_col)
    return fill_missing_download_status(
        lookup_join(df, results_df, [url_col], bulky=has_image_data(results_df)),
        url_col,
    )


def download_and_process(
    urls_df: DataFrame, downloader: Downloader, operator: ImageOperator
) -> DataFrame:
    """Download the URLs and apply an image ``operator``, setting the status to bad_image where decoding fails."""
    failure_cause = when(length("content") == 0, EMPTY_BODY)
    failure_cause = failure_cause.when(
        picture_format("content").isNull(), NOT_A_PICTURE
    )
    downloads_df = downloader(urls_df).withColumn(
        "body_fault", failure_cause.otherwise(BROKEN_PICTURE)
    )
    bad_image_values = {"status": BAD_IMAGE, "cause": col("body_fault")}
    return update_where(
        operator(downloads_df), is_ok() & ~col("decoded"), bad_image_values
    ).drop("decoded", "body_fault")


def fill_missing_download_status(df: DataFrame, url_col: str = IMAGE_URL) -> DataFrame:
    """Fill in the status and cause of rows that have no download result."""
    is_http_url = col(url_col).rlike("(?i)^https?://")
    cause = when(is_http_url, HTTP_ERROR).otherwise(BAD_LINK)
    not_found_values = {
        "status": NOT_FOUND,
        "cause": cause,
        "http_status": when(is_http_url, 404),
    }
    return update_where(df, col("status").isNull(), not_found_values)


def bundle_by_link(heads_df: DataFrame, size: int = HEADS_PER_BUNDLE) -> DataFrame:
    """Group head ``serials`` by ``url``, salting hot URLs into multiple rows of about ``size`` serials each.

    The serials are passed through the download, which avoids shuffling images to join them back to their heads.
    """
    urls_df = heads_df.filter(col(IMAGE_URL).isNotNull()).select(
        col(IMAGE_URL).alias("url"), SERIAL
    )
    hot_urls_df = (
        urls_df.groupBy("url")
        .agg(ceil(count("*") / size).alias("bundles"))
        .filter("bundles > 1")
    )
    salt = pmod(xxhash64(SERIAL), "bundles").alias("bundle")
    bundles = lookup_join(urls_df, hot_urls_df, ["url"]).groupBy("url", salt)
    return bundles.agg(sort_array(collect_set(SERIAL)).alias("serials")).drop("bundle")


def compute_download_digests(
    df: DataFrame, downloader: Downloader, url_col: str = IMAGE_URL
) -> DataFrame:
    """Return each distinct ``url`` with its ``status`` and, if a body was received, ``n_bytes`` and ``body_sha256``."""
    urls_df = _get_distinct_urls(df, url_col)
    digests_df = downloader(urls_df).select("url", "status", *digest_columns("content"))
    return urls_df.join(digests_df, "url", "left").fillna({"status": NOT_FOUND})


def _get_distinct_urls(df: DataFrame, url_col: str) -> DataFrame:
    return (
        df.filter(col(url_col).isNotNull()).select(col(url_col).alias("url")).distinct()
    )
