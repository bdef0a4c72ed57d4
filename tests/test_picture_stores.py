"""Test that image bytes are not shuffled, broadcast or sorted, regardless of how many images are requested."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import awkward
from tests.support.plans import (
    NO_BROADCAST_OR_AQE_CONF,
    get_exchange_and_sort_columns,
    get_physical_plan,
)
from tests.support.tables import assert_same_rows, make_df, records
from waferlens import schemas
from waferlens.operators import links, pictures, selection
from waferlens.operators.picking import pick
from waferlens.plans.classification import batch_inference
from waferlens.plans.common import Workspace
from waferlens.plans.pictures import labelled_image_join
from waferlens.session import Scratch
from waferlens.sources.manifests import SortedManifest
from waferlens.sources.picture_stores import BucketedImageStore
from waferlens.sources.tables import read_table


@pytest.fixture(scope="module")
def stored_dir(spark, tmp_path_factory):
    data_dir = awkward.write_tables(tmp_path_factory.mktemp("stored"), awkward.TABLES)
    for table_name, key in (("image_files", "file_name"), ("url_bodies", "url")):
        BucketedImageStore(spark, f"{data_dir}/{table_name}.store", key, buckets=3).add(
            read_table(spark, data_dir, table_name)
        )
    return data_dir


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of each materialized DataFrame, with the columns it exchanges or sorts."""
    recorded_plans = []
    original_materialize = Scratch.materialize

    def record_and_materialize(scratch, df):
        recorded_plans.append(
            (get_physical_plan(df), get_exchange_and_sort_columns(df))
        )
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", record_and_materialize)
    return recorded_plans


def test_join_with_bucketed_archive_does_not_shuffle_image_bytes(
    spark, stored_dir, configure
):
    configure(NO_BROADCAST_OR_AQE_CONF)
    workspace = Workspace(spark, stored_dir)
    bundles_df = links.bundle_by_link(
        selection.get_latest_images(workspace.read("source_images"))
    )
    shuffled_columns = get_exchange_and_sort_columns(
        links.download_and_process(
            bundles_df, workspace.downloader(), pictures.verified
        )
    )
    assert "serials" in shuffled_columns and "content" not in shuffled_columns


def test_all_pick_strategies_return_requested_rows(spark, sample_dir, configure):
    configure(NO_BROADCAST_OR_AQE_CONF)
    files_df = read_table(spark, sample_dir, "image_files")
    requested_rows = records(sample_dir, "image_files")[::3]
    keys_df = make_df(
        spark,
        [("absent",), (None,), *((row.file_name,) for row in requested_rows)],
        "file_name string",
    )
    cases = [(files_df, 1000), (files_df, 1), (files_df.distinct(), 1000)]
    results = [
        pick(table_df, keys_df, "file_name", size_limit)
        for table_df, size_limit in cases
    ]
    assert [
        "content" in get_exchange_and_sort_columns(result_df) for result_df in results
    ] == [False, True, True]
    for result_df in results:
        assert_same_rows(
            result_df, [(row.file_name, row.content) for row in requested_rows]
        )


def test_store_appends_only_new_keys_and_recovers_from_failed_write(spark, tmp_path):
    store_path = str(tmp_path / "it's a store")
    store = BucketedImageStore(spark, store_path, buckets=2)
    first_batch = [("A", b"1"), ("B", b"")]
    second_batch = [("C", b"3")]
    with pytest.raises(FileNotFoundError):
        store.read()
    store.add(
        make_df(spark, [*first_batch, *first_batch, (None, b"0")], schemas.IMAGE_FILES)
    )
    snapshot_df = store.read()
    with pytest.raises(Exception, match="disk full"):
        store.add(
            make_df(spark, second_batch, schemas.IMAGE_FILES)
            .repartition(2)
            .filter(raise_error("disk full").isNull())
        )
    BucketedImageStore(spark, store_path, buckets=7).add(
        make_df(spark, [("A", b"changed"), *second_batch], schemas.IMAGE_FILES)
    )
    assert_same_rows(snapshot_df, first_batch)
    keys_df = make_df(spark, [(name,) for name in "ABCD"], "file_name string")
    assert_same_rows(
        pick(store.read(), keys_df, "file_name"), first_batch + second_batch
    )


def test_add_folder_ingests_new_files_incrementally(spark, tmp_path):
    store = BucketedImageStore(spark, str(tmp_path / "store"))
    image_dir = tmp_path / "pictures"
    image_dir.mkdir()
    for name in ("A.png", ".B.png"):
        (image_dir / name).write_text(name)
        store.add_folder(str(image_dir))
    assert_same_rows(store.read(), [("A.png", b"A.png"), (".B.png", b".B.png")])
