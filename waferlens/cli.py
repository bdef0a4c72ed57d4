"""Run the jobs from the command line, with ``python -m waferlens`` or ``spark-submit``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from waferlens import schemas
from waferlens.jobs import classify, fitting, inference, measurements, training
from waferlens.jobs.database import DatabaseJob, SourceTable, error_table
from waferlens.jobs.failures import crashes_logged
from waferlens.jobs.repeating import every, repeat
from waferlens.operators.columns import as_text, normalize_column_names
from waferlens.operators.links import Downloader
from waferlens.operators.logistic import DEFAULT_PENALTY
from waferlens.operators.ordering import DEFAULT_BATCH_SIZE
from waferlens.operators.quality import missing_links
from waferlens.operators.selection import Scope
from waferlens.operators.store_audit import AUDIT_SCHEMA, audit_store
from waferlens.session import Scratch, build_session
from waferlens.sources import checkpoints, folders, manifests
from waferlens.sources.database import Database
from waferlens.sources.downloads import ArchiveDownloader, HostPolicy, HttpDownloader
from waferlens.sources.picture_stores import BucketedImageStore
from waferlens.sources.tables import (
    KeyedTable,
    Log,
    ParquetLog,
    ParquetTable,
    Partitioning,
    Versions,
)
from waferlens.streaming.batches import read_parquet_stream
from waferlens.streaming.classify import ClassifyStream
from waferlens.vision.models import Classifier, OnnxClassifier


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name. If it fails, the reason is added to the error log and raised."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("waferlens").setLevel(logging.INFO)
    commands = _Commands(build_session(f"waferlens {options.command}"), options)
    with crashes_logged(commands.spark, commands.error_log, options.command):
        options.run(commands)


class _Commands:
    """Turns the options into tables, a model and a downloader, and hands those to a job."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.database = None
        if options.database:
            properties = json.loads(Path(options.database).read_text())
            self.database = Database(spark, properties.pop("url"), properties)
        self.error_log = self._log(options.errors, schemas.ERROR_LOG)

    def classify(self) -> None:
        """Classify the heads that have no verdict yet."""
        spark, options = self.spark, self.options
        heads = (
            manifests.read_manifest(spark, options.heads, "heads", labelled=False)
            if options.heads
            else None
        )
        download = self._downloader()
        model = self._model()
        scope = Scope(heads, options.wafers)
        if self.database:
            columns = (
                options.serial_column,
                options.link_column,
                options.date_column,
                options.wafer_column,
            )
            tables = (
                SourceTable(options.source, *columns),
                options.results,
                options.errors,
            )
            run = partial(
                DatabaseJob(
                    self.database, *tables, download, model, options.missing_links
                ).run,
                scope=scope,
            )
        else:
            job = classify.ClassifyJob(
                self._results(), self.error_log, download, model, self._missing_links()
            )

            def run(run_time: datetime | None) -> None:
                job.run(self._source(), run_time, scope)

        self._once_or_repeatedly(run)

    def follow(self) -> None:
        """Classify heads as Parquet files of source rows land in a folder."""
        spark = self.spark
        options = self.options
        results = self._results()
        report = self._missing_links()
        job = ClassifyStream(
            spark,
            results,
            self.error_log,
            self._downloader(),
            self._model(),
            options.progress,
        )

        def run(_: datetime | None) -> None:
            job.drain(read_parquet_stream(spark, options.source, schemas.SOURCE_IMAGES))
            if report:
                report.replace(missing_links(self._source()))

        self._once_or_repeatedly(run)

    def score(self) -> None:
        """Score the pictures that a manifest lists."""
        spark, options = self.spark, self.options
        lines = manifests.read_manifest(spark, options.manifest, "test", labelled=False)
        files = self._pictures(lines)
        scores = ParquetTable(spark, options.scores, inference.MANIFEST_SCORES)
        inference.score_manifest(
            lines, files, self._model(), scores, self.error_log, options.batch_size
        )

    def train(self) -> None:
        """Train the given model, or else a new linear head, on labelled pictures."""
        spark, options = self.spark, self.options
        network = self._model() if options.model else None
        if isinstance(network, OnnxClassifier):
            raise ValueError("An ONNX model can only score")
        settings = training.Hyperparameters(
            options.learning_rates,
            options.batch_size,
            options.epochs,
            options.seed,
            options.shards,
        )
        with Scratch(spark) as scratch:
            examples = self._examples(scratch)
            folder = training.TrainingFolder(spark, options.output)
            network = network or training.untrained_head(examples)
            training.train(
                examples,
                network,
                folder,
                replace(settings, shared_model=options.shared_model),
            )

    def fit(self) -> None:
        """Fit a linear head to convergence, with the whole cluster working on every step."""
        with Scratch(self.spark) as scratch:
            if not fitting.fit(
                self._examples(scratch), self.options.output, self.options.penalty
            ):
                raise ValueError(
                    "The training list needs readable pictures of both labels"
                )

    def cross_validate(self) -> None:
        """Score every labelled picture with a head that was fitted on other lots."""
        spark, options = self.spark, self.options
        held_out = ParquetTable(
            spark, f"{options.output}/scores", fitting.HELD_OUT_SCORES_SCHEMA
        )
        figures = ParquetTable(
            spark, f"{options.output}/folds", fitting.FOLD_METRICS_SCHEMA
        )
        with Scratch(spark) as scratch:
            fitting.cross_validate(
                self._examples(scratch),
                held_out,
                figures,
                options.folds,
                options.penalty,
            )

    def load_pictures(self) -> None:
        """Add the new pictures of a folder or table to a bucketed store, which jobs read without a shuffle."""
        store = BucketedImageStore(
            self.spark, self.options.store, buckets=self.options.buckets
        )
        if self.options.picture_folder:
            store.add_folder(self.options.picture_folder)
        else:
            store.add(self._picture_table())

    def audit(self) -> None:
        """List a folder tree of pictures, and report stray, empty and unlisted files."""
        spark, options = self.spark, self.options
        files = [*options.manifests, *options.labelled]
        lines = [
            manifests.read_manifest(spark, file, file, file in options.labelled)
            for file in files
        ]
        lines = reduce(
            DataFrame.union, lines, spark.createDataFrame([], schemas.MANIFESTS)
        )
        with Scratch(spark) as scratch:
            audited = audit_store(
                folders.list_tree(spark, options.root, scratch), lines
            )
            ParquetTable(spark, options.report, AUDIT_SCHEMA).replace(audited)

    def merge(self) -> None:
        """Merge a feed into a measurements table."""
        feed = normalize_column_names(self.spark.read.parquet(self.options.feed))
        policy = measurements.POLICIES[self.options.policy]
        quarantine = self._log(self.options.quarantine, feed.schema)
        measurements.merge_feed(
            feed, self._measurements(feed, policy), quarantine, policy
        )

    def withdraw(self) -> None:
        """Clear the verdicts that meet a condition, so that their heads are pending again."""
        results = ParquetTable(
            self.spark, self.options.results, keys=schemas.RESULT_KEY
        )
        results.update_where(expr(self.options.where), classify.NULL_PREDICTION)

    def purge(self) -> None:
        """Delete the rows of a Parquet table that meet a condition."""
        ParquetTable(self.spark, self.options.table).delete_where(
            expr(self.options.where)
        )

    def _once_or_repeatedly(self, run: Callable[[datetime | None], object]) -> None:
        if self.options.every:
            repeat(
                self.spark,
                run,
                self.error_log,
                self.options.command,
                every(self.options.every),
            )
        else:
            run(self.options.run_time)

    def _source(self) -> DataFrame:
        return self.spark.read.schema(schemas.SOURCE_IMAGES).parquet(
            self.options.source
        )

    def _missing_links(self) -> ParquetTable | None:
        location = self.options.missing_links
        return (
            ParquetTable(self.spark, location, classify.MISSING_LINKS_SCHEMA)
            if location
            else None
        )

    def _log(self, name: str, schema: StructType | str) -> Log:
        return (
            error_table(self.database, name)
            if self.database
            else ParquetLog(self.spark, name, schema)
        )

    def _initial(self) -> DataFrame | None:
        return (
            normalize_column_names(self.spark.read.parquet(self.options.initial))
            if self.options.initial
            else None
        )

    def _results(self) -> ParquetTable:
        return self._keyed_table(
            self.options.results, schemas.RESULTS, schemas.RESULT_KEY, self._initial()
        )

    def _keyed_table(
        self,
        location: str,
        schema: str | None,
        keys: Sequence[str],
        initial: DataFrame | None,
    ) -> ParquetTable:
        partitioning = (
            Partitioning.usual(keys, self.options.buckets)
            if self.options.buckets
            else None
        )
        if (
            partitioning
            and initial is not None
            and not Versions(self.spark, location).complete()
        ):
            partitioning = partitioning.balanced(initial, keys)
        return ParquetTable(self.spark, location, schema, keys, initial, partitioning)

    def _measurements(
        self, feed: DataFrame, policy: measurements.MergePolicy
    ) -> KeyedTable:
        if self.database:
            return self.database.table(self.options.table, schemas.MEASUREMENT_KEY)
        initial = self._initial()
        if initial is None:
            initial = measurements.feed_changes(feed).where(lit(False))
        initial = as_text(initial) if policy.as_text else initial
        return self._keyed_table(
            self.options.table, None, schemas.MEASUREMENT_KEY, initial
        )

    def _downloader(self) -> Downloader:
        if self.options.archive:
            return ArchiveDownloader(
                self.spark.read.schema(schemas.URL_BODIES).parquet(self.options.archive)
            )
        hosts = HostPolicy(
            self.options.host_connections, rest_seconds=self.options.host_rest
        )
        return HttpDownloader(self.options.download_tasks, hosts=hosts)

    def _examples(self, scratch: Scratch) -> DataFrame:
        lines = manifests.read_manifest(
            self.spark, self.options.train, "train", labelled=True
        )
        lines = lines.unionByName(
            manifests.read_manifest(self.spark, self.options.val, "val", labelled=True)
        )
        return training.prepare_examples(
            lines, self._pictures(lines), self.error_log, scratch
        )

    def _pictures(self, lines: DataFrame) -> DataFrame:
        folder = self.options.picture_folder
        return (
            folders.read_manifest_images(lines, folder)
            if folder
            else self._picture_table()
        )

    def _picture_table(self) -> DataFrame:
        if self.options.picture_store:
            return BucketedImageStore(self.spark, self.options.picture_store).read()
        return self.spark.read.schema(schemas.IMAGE_FILES).parquet(
            self.options.picture_table
        )

    def _model(self) -> Classifier:
        spark, options = self.spark, self.options
        if options.checkpoint_name:
            registry = spark.read.schema(schemas.MODEL_CHECKPOINTS).parquet(
                options.model
            )
            return checkpoints.load_registered_head(registry, options.checkpoint_name)
        if options.model.endswith(".onnx"):
            return checkpoints.load_exported_model(options.model)
        return checkpoints.load_network(spark, options.model)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="waferlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable[[_Commands], None]) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run, database=None, run_time=None)
        added.add_argument("--errors", required=True, help="the error log")
        return added

    once = command(_Commands.classify)
    _add_classify_options(once)
    _add_database_option(once)
    once.add_argument(
        "--heads",
        help="CSV manifest of the heads to classify, however old their pictures",
    )
    once.add_argument(
        "--wafers",
        nargs="+",
        default=(),
        help="wafers to classify, however old their pictures",
    )
    columns = {
        "serial": schemas.SERIAL,
        "link": schemas.IMAGE_URL,
        "date": schemas.CAPTURE_TIME,
        "wafer": "wafercode",
    }
    for role, name in columns.items():
        once.add_argument(
            f"--{role}-column", default=name, help="its name in a database source"
        )
    once.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")

    follow = command(_Commands.follow)
    _add_classify_options(follow)
    follow.add_argument(
        "--progress", required=True, help="folder in which the stream keeps its state"
    )

    score = command(_Commands.score)
    _add_model_options(score, required=True)
    _add_image_options(score)
    score.add_argument(
        "--manifest", required=True, help="CSV with the header HEAD_SERIAL_NUM"
    )
    score.add_argument("--scores", required=True, help="the table of scores")

    train = command(_Commands.train)
    defaults = training.Hyperparameters()
    _add_model_options(train, required=False)
    _add_example_options(train)
    train.add_argument(
        "--output",
        required=True,
        help="folder for checkpoints and history; reuse it to resume",
    )
    train.add_argument(
        "--learning-rates", type=float, nargs="+", default=defaults.learning_rates
    )
    train.add_argument("--epochs", type=int, default=defaults.epochs)
    train.add_argument("--seed", type=int, default=defaults.seed)
    train.add_argument(
        "--shards",
        type=int,
        default=defaults.shards,
        help="tasks that train side by side",
    )
    train.add_argument(
        "--shared-model",
        action="store_true",
        help="one model takes every step, in place of shards",
    )
    for batched in (score, train):
        batched.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)

    fit = command(_Commands.fit)
    cross_validate = command(_Commands.cross_validate)
    for fitted, output in (
        (fit, "the checkpoint"),
        (cross_validate, "folder for the tables scores and folds"),
    ):
        _add_example_options(fitted)
        fitted.add_argument("--output", required=True, help=output)
        fitted.add_argument(
            "--penalty",
            type=float,
            default=DEFAULT_PENALTY,
            help="on the sum of squared weights",
        )
    cross_validate.add_argument("--folds", type=int, default=fitting.DEFAULT_FOLDS)

    load = command(_Commands.load_pictures)
    _add_image_options(load)
    load.add_argument("--store", required=True, help="the store to add to")
    load.add_argument(
        "--buckets",
        type=int,
        help="of a new store; allow one per 256 MB that it will come to hold",
    )

    audit = command(_Commands.audit)
    audit.add_argument("--root", required=True, help="the top folder of the tree")
    audit.add_argument(
        "--manifests",
        nargs="+",
        default=(),
        help="CSVs with the header HEAD_SERIAL_NUM",
    )
    audit.add_argument(
        "--labelled",
        nargs="+",
        default=(),
        help="CSVs with the header HEAD_SERIAL_NUM,Type",
    )
    audit.add_argument("--report", required=True, help="the table with a row per file")

    merge = command(_Commands.merge)
    _add_database_option(merge)
    merge.add_argument("--feed", required=True, help="Parquet of incoming rows")
    merge.add_argument("--table", required=True, help="the measurements table")
    merge.add_argument(
        "--initial", help="plain Parquet that a new Parquet table starts out as"
    )
    _add_buckets_option(merge)
    merge.add_argument(
        "--quarantine", required=True, help="the table for rows with a null key"
    )
    merge.add_argument("--policy", choices=measurements.POLICIES, default="warehouse")

    withdraw = command(_Commands.withdraw)
    purge = command(_Commands.purge)
    withdraw.add_argument("--results", required=True, help="the results table")
    purge.add_argument(
        "--table", required=True, help="a table of results or measurements"
    )
    for conditional in (withdraw, purge):
        conditional.add_argument(
            "--where", required=True, help="a condition in Spark SQL"
        )
    return parser


def _add_classify_options(parser: ArgumentParser) -> None:
    _add_model_options(parser, required=True)
    parser.add_argument("--source", required=True, help="the registered pictures")
    parser.add_argument("--results", required=True, help="the results table")
    parser.add_argument(
        "--initial",
        help="plain Parquet that a new Parquet table of results starts out as",
    )
    _add_buckets_option(parser)
    parser.add_argument("--missing-links", help="the report of heads without a link")
    parser.add_argument(
        "--every",
        type=pd.Timedelta,
        nargs="?",
        const="1 hour",
        help="repeat, by default hourly",
    )
    parser.add_argument(
        "--archive", help="Parquet of url and content to use in place of the network"
    )
    parser.add_argument(
        "--download-tasks", type=int, help="tasks that download at once"
    )
    parser.add_argument(
        "--host-connections",
        type=int,
        default=HostPolicy.connections,
        help="most per image server",
    )
    parser.add_argument(
        "--host-rest",
        type=float,
        default=0,
        help="seconds for which a silent server is not asked",
    )


def _add_buckets_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--buckets",
        type=int,
        help="partitions of a new Parquet table; allow one per gigabyte",
    )


def _add_database_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        help="JSON file with the JDBC url, user and password; tables are then names in that database",
    )


def _add_model_options(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--model",
        required=required,
        help="a saved checkpoint, an .onnx file, or a registry",
    )
    parser.add_argument(
        "--checkpoint-name", help="the row to use if --model is a table of linear heads"
    )


def _add_image_options(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--picture-folder", help="folder of <serial>.png files")
    where.add_argument("--picture-table", help="Parquet of file_name and content")
    where.add_argument("--picture-store", help="a store that load-pictures has filled")


def _add_example_options(parser: ArgumentParser) -> None:
    _add_image_options(parser)
    for split in schemas.LABELLED_SPLITS:
        parser.add_argument(
            f"--{split}", required=True, help="CSV with the header HEAD_SERIAL_NUM,Type"
        )
