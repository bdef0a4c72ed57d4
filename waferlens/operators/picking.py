"""Select rows from an image table by key while avoiding a shuffle of the image data."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_get, broadcast, col, expr, shiftright, xxhash64

from waferlens.session import can_broadcast

# Column metadata key holding the number of buckets when the table is bucketed by that column.
BUCKETS = "buckets"
# Maximum number of 64-bit bitmap words to broadcast: about 250 MB in memory, enough for 250 million images.
MAX_MARKED_ROWS = 4_000_000

_WORD_COLUMN = "_word"
_BIT_COLUMN = "_bit"


def pick(
    df: DataFrame, keys_df: DataFrame, key: str, max_bitmap_words: int = MAX_MARKED_ROWS
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, joined with any other columns of ``keys_df``.

    Both sides should have few duplicates per key. The first applicable strategy is used, and all return the same rows:

    1. If the table is bucketed by the key, ``keys_df`` is repartitioned to match its buckets.
    2. If ``keys_df`` is small, it is broadcast.
    3. For plain Parquet, only the keys are joined, producing a bitmap of matching rows that is then broadcast.
       Any other columns in ``keys_df`` require a shuffle of the matching rows.
    4. Any other table is shuffled; prefer loading it into a `sources.picture_stores.BucketedImageStore` first.
    """
    # Use a semi join where possible to stop Spark from broadcasting the images instead of the keys.
    join_type = "left_semi" if keys_df.columns == [key] else "inner"
    if num_buckets := df.schema[key].metadata.get(BUCKETS):
        # A shuffle hash join also avoids sorting the images.
        return df.join(
            keys_df.repartition(num_buckets, key).hint("shuffle_hash"), key, join_type
        ).withMetadata(key, {})
    if (
        not can_broadcast(keys_df)
        and (matched_df := _select_by_row_index(df, keys_df, key, max_bitmap_words))
        is not None
    ):
        return matched_df if join_type == "left_semi" else matched_df.join(keys_df, key)
    return df.join(keys_df, key, join_type)


def _select_by_row_index(
    df: DataFrame, keys_df: DataFrame, key: str, max_bitmap_words: int
) -> DataFrame | None:
    """Select matching rows using a bitmap of file row indexes. Return None without indexes or with too many rows."""
    row_index = col("_metadata.row_index")
    try:
        indexed_df = df.withColumns(
            {
                _WORD_COLUMN: xxhash64("_metadata.file_path", shiftright(row_index, 6)),
                _BIT_COLUMN: row_index % 64,
            }
        )
    except AnalysisException:
        return None
    if df.count() // 64 + len(df.inputFiles()) > max_bitmap_words:
        return None
    matched_df = indexed_df.select(key, _WORD_COLUMN, _BIT_COLUMN).join(
        keys_df.select(key), key, "left_semi"
    )
    bitmap_df = matched_df.groupBy(_WORD_COLUMN).agg(
        expr(f"bit_or(shiftleft(1L, int({_BIT_COLUMN})))").alias("_marks")
    )
    return (
        indexed_df.join(broadcast(bitmap_df), _WORD_COLUMN)
        .filter(bit_get("_marks", _BIT_COLUMN) == 1)
        .select(*df.columns)
    )
