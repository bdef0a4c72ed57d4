"""Queries that run each corpus operator on a full table in ``data_dir``, with equivalent SQL where expressible."""

from __future__ import annotations

import math
import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    get,
    inline_outer,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from waferlens.llm import (
    bpe,
    context_mixing,
    language,
    mixing,
    near_duplicates,
    quality,
    search,
    toxicity,
    warc,
)
from waferlens.llm.batches import use_small_batches
from waferlens.llm.corpus import in_fold, read_corpus_table
from waferlens.llm.decontamination import find_contamination
from waferlens.llm.licenses import scan_licenses
from waferlens.llm.unigrams import score_unigrams
from waferlens.llm.vectors import quantise
from waferlens.llm.whitening import WhiteningModel, fit_whitening, whiten
from waferlens.session import Scratch, eager_shuffle_cleanup

CAPTURE_TIME = datetime(2025, 3, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_FRACTION = 0.6


def load_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> bpe.LexiconTokenizer:
    """Load the standard tokenizer from ``tokenizer_dir`` (or ``$TOKENIZER_DIR``) and compile a lexicon for ``docs``."""
    spark = docs.sparkSession
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return bpe.LexiconTokenizer(
        spark,
        bpe.compile_lexicon(docs, tokenizer_file, Scratch(spark).path("lexicons")),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and return one row per record read back.

    A revisit record reports the payload size and digest of the response record it refers to.
    """
    scratch = Scratch(spark)
    seekable_dir = scratch.path("archives")
    with Scratch(spark) as staging:
        warc.write_archives(
            read_corpus_table(spark, data_dir, "pages"),
            staging.path("archives"),
            CAPTURE_TIME,
        )
        report = warc.normalise_archives(spark, staging.path("archives"), seekable_dir)
    if corrupt_archive := report.filter("error IS NOT NULL").first():
        raise RuntimeError(
            f"The archive {corrupt_archive.source} is damaged: {corrupt_archive.error}"
        )

    records = warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
    records = scratch.materialize(
        records.withColumn("payload_bytes", length("payload").cast("long")).drop(
            "payload"
        )
    )
    payloads = records.filter("record_type = 'response'").selectExpr(
        "record_id AS holder",
        "page_id AS holder_page",
        "payload_bytes",
        "payload_digest",
    )
    payload_refs = records.selectExpr(
        "page_id", "record_type", "coalesce(refers_to_record, record_id) AS holder"
    )
    refers_to = when(col("record_type") == "revisit", col("holder_page")).alias(
        "refers_to"
    )
    resolved = payload_refs.join(
        scratch.materialize(payloads.distinct()), "holder", "left"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    encoded = load_tokenizer(docs).round_trip(docs)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per licence statement in each document. A document with none gets a single row of nulls."""
    licenses = scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", inline_outer("licenses")
    )
    return licenses.withColumn("differences", array_join("differences", "; "))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents. ``rejected`` flags low-margin predictions."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_language(
        docs, language.learn_dictionaries(docs.filter(~held_out))
    )
    rejected = (col("language") == language.UNDETERMINED).alias("rejected")
    lang_pred = col("best_lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), lang_pred, "score", "margin", rejected
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a mix balanced by source, language and topic."""
    mixture = mixing.sample_mixture(
        mixing.with_tokens_and_topic(_read_documents(spark, data_dir)), TOKEN_FRACTION
    )
    return mixture.select(
        "doc_id", *mixing.DIMENSIONS, "n_tokens", "probability", "sampled"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, after quantising to steps of 1/256."""
    vectors = read_quantised_vectors(spark, data_dir)
    return search.search_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's whitened coordinates on the top four principal components of the distinct vectors.

    Vectors are quantised to steps of 1/256. ``deviation`` is the exact squared distance from the mean of the distinct
    vectors, multiplied by the square of their count ``n``; it is null on 64-bit overflow.
    """
    vectors = read_quantised_vectors(spark, data_dir).select("vec_id", "embedding")
    model = fit_whitening(vectors, components=4)
    whitened = whiten(
        vectors.withColumn(
            "deviation", _compute_exact_deviation(col("embedding"), model)
        ),
        model,
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    matches = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(2, 7)
    train_docs = docs.filter(~held_out)
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark), use_small_batches(
        spark
    ):
        model = context_mixing.fit_context_model(train_docs, store=scratch)
        text_bits = context_mixing.score_distinct_texts(docs, model, "key")
        model.frequent.destroy()
        scored = score_unigrams(
            docs.withColumn("key", context_mixing.text_key()), train_docs
        ).join(text_bits, "key")
    score = (col("bits") * -math.log10(2)).alias("score")
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.select(
        "doc_id", held_out.alias("held_out"), *baseline_cols, score, "bits_per_byte"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    failed_rules = array_join("failed_rules", ", ").alias("failed_rules")
    return quality.evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *metrics, "kept", failed_rules
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 80% Jaccard similarity over four-word shingles."""
    return near_duplicates.find_duplicate_clusters(
        _read_documents(spark, data_dir),
        near_duplicates.SimilarityConfig(shingle_words=4),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.fit_toxicity(_read_documents(spark, data_dir), labels)


def read_quantised_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table, quantised to integer steps of 1/256 so that sums and products are exact."""
    return read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise(col("embedding"), 256)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _compute_exact_deviation(vector: Column, model: WhiteningModel) -> Column:
    def squared_diff(element: Column, total: Column) -> Column:
        diff = (
            coalesce(element, lit(0)).cast("decimal(19, 0)") * model.count - total
        ).try_cast("long")
        return try_multiply(diff, diff)

    sums = lit([str(total) for total in model.sums]).cast("array<decimal(38, 0)>")
    return aggregate(
        zip_with(vector, sums, squared_diff),
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, x),
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

DOCUMENT_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

DOCUMENT_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""
