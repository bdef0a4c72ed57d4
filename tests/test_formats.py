"""Test image formats other than PNG. The files are encoded with Java ImageIO, and some are deliberately truncated."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import awkward, by_hand
from tests.support.by_hand import RUN_TIME
from tests.support.pictures import encode, logits, random_image, predict_from_logits
from tests.support.tables import assert_same_rows, make_df
from waferlens import schemas
from waferlens.functions.formats import picture_format
from waferlens.jobs.classify import ATTEMPTS_SCHEMA, RunCounts
from waferlens.operators import pictures
from waferlens.plans.classification import build_classify_job
from waferlens.plans.common import Workspace
from waferlens.session import Scratch
from waferlens.sources.downloads import ArchiveDownloader
from waferlens.sources.image_source import with_jvm_fallback, decode_in_jvm
from waferlens.sources.manifests import SortedManifest
from waferlens.sources.tables import read_table
from waferlens.streaming.batches import read_parquet_stream
from waferlens.streaming.pictures import IMAGE_SCORES_SCHEMA, start_image_scoring_stream

FORMATS = ("png", "jpeg", "tiff", "gif", "bmp")
# Smooth to limit JPEG compression loss, with few enough colours for a GIF palette and distinct red and blue channels.
GRADIENT_IMAGE = np.uint8(
    [[(200 - 3 * row, 90 + 2 * column, 20) for column in range(12)] for row in range(9)]
)


def convert_png(spark, png_bytes, format_name):
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(spark._jvm.java.io.ByteArrayInputStream(png_bytes)),
        format_name,
        output_stream,
    )
    return bytes(output_stream.toByteArray())


@pytest.fixture(scope="module")
def bodies(spark):
    valid_bodies = {
        name: convert_png(spark, encode(GRADIENT_IMAGE), name) for name in FORMATS
    }
    return valid_bodies | {
        f"cut {name}": body[:-12] for name, body in valid_bodies.items()
    }


@pytest.fixture
def workspace(spark, awkward_dir):
    return Workspace(spark, awkward_dir)


@pytest.fixture
def served(spark, bodies):
    """Return source rows and a downloader whose URLs all end in .png regardless of the actual format."""
    source_df = make_df(
        spark,
        [(name, awkward.link(name), RUN_TIME, None, None) for name in bodies],
        schemas.SOURCE_IMAGES,
    )
    responses = [(awkward.link(name), "sem01", body) for name, body in bodies.items()]
    return source_df, ArchiveDownloader(make_df(spark, responses, schemas.URL_BODIES))


def test_formats_are_detected_from_content_and_decoded_as_rgb(spark, bodies):
    invalid_bodies = {
        "page": awkward.ERROR_PAGE,
        "empty": b"",
        "null": None,
        "start": b"II*\0",
        "text": b"BM is text here",
    }
    files_df = make_df(
        spark,
        [*bodies.items(), *invalid_bodies.items(), ("jpeg", bodies["jpeg"])],
        schemas.IMAGE_FILES,
    )
    rows = with_jvm_fallback(pictures.decode, Scratch(spark))(
        files_df.withColumn("told", picture_format("content"))
    ).collect()
    assert len(rows) == len(bodies) + len(invalid_bodies) + 1
    for row in rows:
        assert row.decoded == (row.file_name in FORMATS), row.file_name
        assert row.told == {
            "start": "tiff",
            **{name: name.split()[-1] for name in bodies},
        }.get(row.file_name)
        if row.decoded:
            pixels = np.frombuffer(row.pixels, np.uint8).reshape(
                row.height, row.width, row.channels
            )
            np.testing.assert_allclose(
                pixels.astype(int), GRADIENT_IMAGE, atol=8 if row.told == "jpeg" else 0
            )


def test_jvm_png_decoding_matches_python_decoder(spark, data_dir):
    files_df = read_table(spark, data_dir, "image_files")
    assert_same_rows(
        decode_in_jvm(files_df, pictures.decode, Scratch(spark), files_per_read=200),
        pictures.decode(files_df),
    )


def test_small_images_are_packed_into_few_tasks(spark, configure):
    configure(
        {
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.files.maxPartitionBytes": "16m",
        }
    )
    num_cores = spark.sparkContext.defaultParallelism
    seeds = range(12 * num_cores)
    files_df = make_df(
        spark,
        [(str(seed), encode(random_image(seed))) for seed in seeds],
        schemas.IMAGE_FILES,
    )

    def decode_with_partition_id(df):
        return pictures.decode(df).withColumn("task", spark_partition_id())

    rows = decode_in_jvm(files_df, decode_with_partition_id, Scratch(spark)).collect()
    assert {row.file_name: row.pixels for row in rows} == {
        str(seed): random_image(seed).tobytes() for seed in seeds
    }
    assert len({row.task for row in rows}) <= num_cores + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"


def test_jvm_decoder_rejects_16_bit_greyscale_images(spark):
    grey = random_image(1, channels=1)
    png_16_bit = encode(grey.astype(int) * 256, depth=16)
    files = [
        ("flat", convert_png(spark, encode(grey), "tiff")),
        ("tiff", convert_png(spark, png_16_bit, "tiff")),
        ("png", png_16_bit),
    ]
    decoded_df = decode_in_jvm(
        make_df(spark, files, schemas.IMAGE_FILES), pictures.decode, Scratch(spark)
    )
    assert_same_rows(
        decoded_df.select("file_name", "pixels"),
        [("flat", grey.tobytes()), ("tiff", None), ("png", None)],
    )


def test_hourly_job_classifies_all_formats_and_logs_corrupt_images(
    workspace, awkward_dir, served
):
    source_df, downloader = served
    job = replace(
        build_classify_job(workspace),
        download=downloader,
        attempts=workspace.log("attempts", ATTEMPTS_SCHEMA),
    )
    assert job.run(source_df, RUN_TIME) == RunCounts(classified=5, failed=5)
    _, expected_prob, _ = predict_from_logits(
        logits(encode(GRADIENT_IMAGE), by_hand.checkpoint(awkward_dir))
    )
    stored_probs = dict(
        job.results.read().select("hd_num", "probability_deformation").collect()
    )
    assert all(
        stored_probs[name]
        == pytest.approx(expected_prob, abs=0.02 if name == "jpeg" else 1e-9)
        for name in FORMATS
    )
    metadata_df = (
        job.attempts.read()
        .filter("status = 'ok'")
        .select(schemas.SERIAL, "picture_format", "width", "height")
    )
    assert_same_rows(metadata_df, [(name, name, 12, 9) for name in FORMATS])
    assert (
        job.error_log.read()
        .filter("msg LIKE 'bad_image: head cut %(broken_picture 200)'")
        .count()
        == 5
    )


def test_scoring_stream_handles_all_formats(spark, workspace, bodies, tmp_path):
    input_dir = str(tmp_path / "inbox")
    scores_log = workspace.log("scores", IMAGE_SCORES_SCHEMA)
    make_df(
        spark,
        [(f"{name}.png", body) for name, body in bodies.items()],
        schemas.IMAGE_FILES,
    ).write.parquet(input_dir)
    stream_df = read_parquet_stream(spark, input_dir, schemas.IMAGE_FILES)
    start_image_scoring_stream(
        stream_df,
        workspace.head(),
        scores_log,
        workspace.log(),
        str(tmp_path / "progress"),
    ).awaitTermination()
    assert_same_rows(
        scores_log.read().select(schemas.SERIAL), [(name,) for name in FORMATS]
    )
    assert workspace.log().read().count() == 5
