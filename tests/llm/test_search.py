import math
import random

import pytest

from tests.llm.sql import run_corpus_sql
from tests.llm.support import get_physical_plan, with_conflicting_columns, write_table
from tests.support.tables import assert_same_rows, make_df
from waferlens.llm import queries
from waferlens.llm.search import search_top_k

INT64_MAX = 2**63 - 1


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(
            (-max(-INT64_MAX, min(INT64_MAX, score)), vec_id)
            for score, vec_id in dot_products
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def vectors(spark, rows, element_type="bigint"):
    return make_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def test_matches_brute_force_with_many_tiles_deep_merge_tree_and_ties(spark):
    rng = random.Random(0)
    rows = [
        (n, [1, 1, 1] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(-50, 250)
    ]
    result = search_top_k(
        vectors(spark, rows[::2]),
        vectors(spark, rows),
        7,
        block_rows=140,
        shard_rows=20,
        fan_in=3,
    )
    assert_same_rows(result, brute_force_top_k(rows[::2], rows, 7))
    assert "Join" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


@pytest.mark.parametrize("size", [2**28, 2**62])
def test_large_integers_do_not_lose_precision(spark, size):
    rows = [(n, [size + n, 1 - size * (n % 2), n]) for n in range(6)]
    assert_same_rows(
        search_top_k(vectors(spark, rows), vectors(spark, rows), 9),
        brute_force_top_k(rows, rows, 9),
    )


def test_supports_floating_point_vectors_and_separate_query_table(spark):
    candidates = vectors(spark, [(1, [0.5, 0.25]), (2, [-1.0, 0.0])], "float")
    result = search_top_k(
        vectors(spark, [(1, [2, 1])]), candidates, 5, exclude_own_id=False
    )
    assert_same_rows(result, [(1, 1, 1, 1.25), (1, 2, 2, -2.0)])


def test_handles_edge_case_vectors(spark, tmp_path):
    valid_rows = [
        (0, [0.5, -0.001]),
        (-50, [1.0]),
        (1, []),
        (2, [0.25, 0.25, 9.0]),
        (3, [0.25, 0.25]),
    ]
    invalid_rows = [
        (50, None),
        (100, [None, 1.0]),
        (150, [math.nan, 1.0]),
        (4, [math.inf]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        vectors(spark, valid_rows + valid_rows[:1] + invalid_rows, "float")
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    result = queries.nearest_vectors(spark, write_table(df, tmp_path, "embeddings"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result, brute_force_top_k(quantized_rows[:2], quantized_rows, 5))


@pytest.mark.parametrize(
    "asked, candidates",
    [([], []), ([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_for_empty_input_or_only_self_match(spark, asked, candidates):
    assert (
        search_top_k(vectors(spark, asked), vectors(spark, candidates), 3).collect()
        == []
    )


def test_sample_vectors_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
