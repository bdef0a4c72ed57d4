"""Turn raw documents into training tokens: toxicity and quality filtering, deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
Run as a job with ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, sha2, size, struct, xxhash64

from waferlens.llm import mixing, near_duplicates, quality, queries, toxicity
from waferlens.llm.corpus import read_corpus_table, temp_column_name
from waferlens.session import Scratch, build_session
from waferlens.sources.tables import Versions, writer_with_success_marker


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on all of the corpus labels.

    Texts are scored without truncation, and a score of exactly 0.5 counts as toxic. Null and empty texts are never
    flagged. Duplicate rows are kept or dropped together, other columns pass through regardless of name, and empty
    input yields empty output.
    """
    documents_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(documents_df, labels_df))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive, or outliers for their language and source.

    Texts are measured without truncation, and a value exactly at a threshold passes. A null language or source forms
    its own group. Duplicate rows are kept or dropped together, other columns pass through regardless of name, and empty
    input yields empty output.
    """
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and documents that share 80% of their five-word shingles, keeping the lowest id.

    Texts are compared without truncation, and null and empty texts never match another text. Other columns pass
    through regardless of name, and empty input yields empty output.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance sources, languages and topics. Topics are learned if there is no ``topic`` column.

    Nulls in these dimensions form their own class. Texts are weighted by their full word count, so null and empty texts
    have zero weight. Duplicate rows get the same sampling decision, other columns pass through regardless of name, and
    empty input yields empty output.
    """
    input_columns = [
        name for name in docs.columns if name in ("doc_id", "text", *mixing.DIMENSIONS)
    ]
    weighted_df = mixing.with_tokens_and_topic(
        docs.select(*input_columns, struct("*").alias("row"))
    )
    return (
        mixing.sample_mixture(weighted_df, queries.TOKEN_FRACTION)
        .filter("sampled")
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count ``n_tokens``, and the decoded text's ``decoded_sha256``.

    Texts are encoded without truncation, and null and empty texts have no tokens. Duplicate rows are kept, and empty
    input yields empty output. The three new columns overwrite any of the same name, and all other columns pass through.
    """
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name.lower() in ("packed_ids", "decoded")
    }
    encoded_df = queries.load_tokenizer(docs).round_trip(
        docs.withColumnsRenamed(temp_names)
    )
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    encoded_df = encoded_df.withColumns(summary_columns).drop(
        "text", "packed_ids", "decoded"
    )
    return encoded_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output. Only the final output is retained."""
    docs, (*filters, (_, last_stage)) = (
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with Scratch(spark) as intermediate_dir:
        for _, stage in filters:
            docs = intermediate_dir.materialize(stage(spark, docs, sf_dir))
        return Scratch(spark).materialize(last_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, str]:
    """Like ``run``, but checkpoint each stage's output under ``folder`` and return the paths keyed by stage name.

    An interrupted job resumes after its last completed stage. If an input file has changed, all stages are rerun.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_paths = {}
    checkpoint_root = f"{folder}/input-{_input_fingerprint(spark, sf_dir)}"
    for name, stage in STAGES:
        versions = Versions(spark, f"{checkpoint_root}/{name}")
        if not versions.complete():
            writer_with_success_marker(stage(spark, docs, sf_dir)).parquet(
                versions.next()
            )
        output_paths[name] = versions.complete()[-1]
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the results; name it again to resume a stopped job",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    for name, path in run_with_checkpoints(spark, args.tables, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the input files' paths, sizes and modification times."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("stamp")
    documents_df, labels_df = (
        read_corpus_table(spark, sf_dir, name).select(file_hash)
        for name in ("documents", "labels")
    )
    return (
        documents_df.union(labels_df).distinct().agg(F.hex(bit_xor("stamp"))).first()[0]
        or "empty"
    )


if __name__ == "__main__":
    main()
