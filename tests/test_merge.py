from datetime import datetime
from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tests.support.tables import assert_same_rows, make_df
from waferlens.operators import merge

T0 = datetime(2024, 1, 1)
T1 = datetime(2025, 1, 1)
TARGET_SCHEMA = "drive string, place int, created int, reading double"
MERGE_KEYS = ["drive", "place"]

keys = st.tuples(st.sampled_from(["a", "A", "a "]), st.integers(0, 1))
payload_strategy = st.tuples(
    st.none() | st.integers(0, 9), st.sampled_from([None, nan, 1.0, 2.0, 3.0])
)


@settings(deadline=None, max_examples=10, database=None)
@given(
    st.dictionaries(keys, payload_strategy),
    st.lists(st.tuples(keys, payload_strategy), min_size=4, max_size=20),
)
def test_collapsed_upsert_matches_sequential_upserts(spark, existing, change_log):
    expected = dict(existing)
    for key, (created, reading) in change_log:
        first_created, old_reading = expected.get(key, (created, None))
        expected[key] = (
            first_created,
            old_reading if reading is None or reading is nan else reading,
        )
    target_df = make_df(
        spark, [(*key, *payload) for key, payload in existing.items()], TARGET_SCHEMA
    )
    feed_df = make_df(
        spark,
        [(*key, *payload, seq) for seq, (key, payload) in enumerate(change_log)],
        f"{TARGET_SCHEMA}, sent int",
    )
    changes_df = merge.collapse_changes(
        feed_df.union(feed_df), MERGE_KEYS, "sent", ["created"]
    )
    upserted_df = merge.upsert(target_df, changes_df, MERGE_KEYS, ["created"])
    for merged_df in (
        upserted_df,
        merge.upsert(upserted_df, changes_df, MERGE_KEYS, ["created"]),
    ):
        assert_same_rows(
            merged_df, [(*key, *payload) for key, payload in expected.items()]
        )


def test_partial_composite_key_match_is_an_insert(spark):
    target_df = make_df(spark, [("a", 0, 1, 1.0), ("b", 1, 1, 1.0)], TARGET_SCHEMA)
    changes_df = make_df(
        spark, [("a", 1), ("a", 0), ("a", 0)], "drive string, place int"
    )
    inserts_df, updates_df = merge.split_changes(
        merge.tag_changes(target_df, changes_df, MERGE_KEYS)
    )
    assert_same_rows(inserts_df, [("a", 1)])
    assert_same_rows(updates_df, [("a", 0), ("a", 0)])


def test_upsert_rejects_unknown_columns(spark):
    target_df = make_df(spark, [], TARGET_SCHEMA)
    with pytest.raises(ValueError, match="colour"):
        merge.upsert(target_df, target_df.withColumn("colour", lit("red")), MERGE_KEYS)


def test_update_where_evaluates_against_original_values(spark):
    target_df = make_df(spark, [("a", 0, 5, 1.0), ("b", 1, None, 2.0)], TARGET_SCHEMA)
    updated_df = merge.update_where(
        target_df, col("created") > 0, {"created": 0, "reading": col("created") * 2}
    )
    assert_same_rows(updated_df, [("a", 0, 0, 10.0), ("b", 1, None, 2.0)])
