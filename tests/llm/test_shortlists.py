import pytest
from pyspark.sql.functions import desc, xxhash64

from waferlens.llm.shortlists import sample_by_hash, get_most_frequent_words


@pytest.mark.parametrize("size", [0, 7, 200_000])
def test_sample_by_hash_returns_distinct_rows_with_smallest_hashes(spark, size):
    ids = spark.range(size)
    expected = ids.orderBy(xxhash64("id")).limit(50).collect()
    assert sample_by_hash(ids.union(ids).repartition(5), "id", 50).collect() == expected


@pytest.mark.parametrize("size", [0, 7, 200_000])
def test_most_frequent_words_match_full_sort(spark, size):
    counts = spark.range(size).selectExpr(
        "string(id) AS word", "1000000 div (id + 1) AS n"
    )
    expected = counts.orderBy(desc("n"), "word").limit(3000).collect()
    assert get_most_frequent_words(counts, 3000).collect() == expected
