"""Cluster near-duplicate documents using MinHash LSH, star-shaped candidate generation and exact verification.

1. Documents with identical shingle sets collapse into one node, so a group of copies costs the same as one document.
2. Nodes whose signatures match in a band share a bucket. The bucket's centre is the node with the most collisions,
   which is usually the original. Each node is compared with the top-ranked centre among its buckets, giving at most one
   candidate pair per node instead of all pairs. Candidates are verified against the full word shingle sets.
3. Two nodes that do not match their centre may still match each other. Nodes in buckets that still span multiple
   clusters are therefore re-bucketed by their rarest shingles, at least one of which similar sets must share (prefix
   filtering, Xiao et al., 2008). This separates texts that only have boilerplate in common.
4. Nodes outside their bucket's largest cluster are iteratively chosen as centres until no bucket spans two clusters.

Bucket sizes are not capped. The only false negatives are pairs whose signatures match in no band: with the default
bands, about 3 in a million at a similarity of 0.8 and 7 in a billion at 0.85.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from waferlens.llm import minhash
from waferlens.llm.batches import map_texts, sanitize_text
from waferlens.llm.components import (
    connected_components,
    compose_root_mappings,
    relabel,
    resolve_roots,
)
from waferlens.llm.corpus import document_key, temp_column_name
from waferlens.session import Scratch

# Centres per bucket grow by this factor each iteration, up to the largest top-k Spark applies per task before a shuffle.
_CENTRE_GROWTH_FACTOR = 64
_MAX_CENTRES = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if the Jaccard similarity of their word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def holds(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Return whether two sets of the given sizes that share ``overlap`` shingles meet the similarity threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own
    id. Texts that are null or have no words never match. Rows with a null id are matched normally, but are kept only if
    every id in their cluster is null. Duplicate rows produce duplicate results, other columns are ignored, and empty
    input gives empty output.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return _compute_clusters(docs, config).select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row, the one with the smallest id, per cluster of ``find_duplicate_clusters``."""
    key_col = temp_column_name()
    representatives = _compute_clusters(docs, config).filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    retained_keys = representatives.groupBy(
        "root", when(col("root").isNull(), col("key"))
    ).agg(F.min("key").alias(key_col))
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(retained_keys.select(key_col), key_col, "left_semi").drop(
        key_col
    )


def _compute_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    keyed_docs = docs.select("doc_id", document_key().alias("key"), "text")
    fingerprint_fn = partial(
        minhash.fingerprints,
        size=config.shingle_words,
        bands=config.bands,
        band_rows=config.band_rows,
    )
    fingerprinted_docs = keyed_docs.withColumn(
        "print", map_texts(spark, lambda: fingerprint_fn, minhash.FINGERPRINT_SCHEMA)
    )

    with Scratch(spark) as scratch:
        fingerprints = scratch.materialize(
            fingerprinted_docs.select("doc_id", "key", "print.*")
        )
        by_digest = fingerprints.filter("n_shingles > 0").groupBy(
            "digest", col("n_shingles").alias("size")
        )
        shingle_sets = by_digest.agg(
            F.min("doc_id").alias("first_id"),
            F.min("key").alias("key"),
            first("buckets").alias("buckets"),
        )
        nodes = scratch.materialize(
            shingle_sets.withColumn("node", monotonically_increasing_id())
        )

        members = _get_colliding_bucket_members(nodes, scratch)
        colliding_nodes = nodes.select("node", "key").join(
            members.select("node").distinct(), "node", "left_semi"
        )
        # The number of colliding nodes grows with the corpus, so never broadcast them.
        texts = scratch.materialize(
            keyed_docs.join(colliding_nodes.hint("shuffle_hash"), "key").select(
                "node", "text"
            )
        )
        roots = _StarSearch(texts, config, scratch).roots(members)

        digest_roots = relabel(
            nodes.select("digest", "first_id", col("node").alias("root")), "root", roots
        )
        cluster_ids = scratch.materialize(
            digest_roots.groupBy("root").agg(F.min("first_id").alias("class_id"))
        )
        labelled_docs = fingerprints.join(digest_roots, "digest", "left").join(
            cluster_ids, "root", "left"
        )
        component_id = coalesce("class_id", "doc_id").alias("component_id")
        return Scratch(spark).materialize(
            labelled_docs.select("doc_id", "key", "n_shingles", "root", component_id)
        )


def _get_colliding_bucket_members(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets with more than one node, with each node's total ``collisions`` across bands."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = scratch.materialize(
        members.groupBy("bucket").count().filter("count > 1")
    )
    collisions = F.sum(col("count") - 1).over(Window.partitionBy("node"))
    return scratch.materialize(
        members.join(shared_buckets, "bucket")
        .withColumn("collisions", collisions)
        .drop("count")
    )


@dataclass(frozen=True)
class _StarSearch:
    """Finds near-duplicate pairs within buckets by comparing members against centre nodes.

    Each member row has a ``bucket``, a ``node``, the ``size`` of its shingle set, the ``root`` of its current cluster,
    and ``room``: an upper bound on its shingle overlap in any pair assigned to this bucket.
    """

    texts: DataFrame
    likeness: SimilarityConfig
    scratch: Scratch

    def roots(self, band_members: DataFrame) -> DataFrame:
        """Return the ``root`` of every non-root ``node``."""
        # Each node points to a single, higher-ranked centre, so the initial edges form a forest.
        initial_edges = self._confirmed(self._first_stars(band_members)).toDF(
            "node", "root"
        )
        roots = resolve_roots(initial_edges, self.scratch)
        members = band_members.selectExpr(
            "bucket", "node", "size", "node AS root", "size AS room"
        )
        members = self._by_rare_shingles(
            self._unsettled(relabel(members, "root", roots))
        )
        centres_per_bucket = 1
        while not (
            members := self.scratch.materialize(self._unsettled(members))
        ).isEmpty():
            centres_per_bucket = min(
                centres_per_bucket * _CENTRE_GROWTH_FACTOR, _MAX_CENTRES
            )
            merged_roots, members = self._turn(members, centres_per_bucket)
            roots = self.scratch.materialize(compose_root_mappings(roots, merged_roots))
        return roots

    def _first_stars(self, members: DataFrame) -> DataFrame:
        centres = members.groupBy("bucket").agg(
            F.max(struct("collisions", "node")).alias("centre")
        )
        by_node = members.join(self.scratch.materialize(centres), "bucket").groupBy(
            "node"
        )
        pairs = by_node.agg(F.max("centre")["node"].alias("centre")).filter(
            "node != centre"
        )
        return pairs.selectExpr("node", "centre", "node AS a", "centre AS b")

    def _turn(
        self, members: DataFrame, centres_per_bucket: int
    ) -> tuple[DataFrame, DataFrame]:
        """Compare centres with the other clusters in their buckets. Return the merged roots and remaining members."""
        rank = row_number().over(Window.partitionBy("bucket").orderBy("size", "node"))
        selected = (
            members.filter("root != main_root")
            .withColumn("place", rank)
            .filter(col("place") <= centres_per_bucket)
        )
        centres = selected.select(
            "bucket", struct("node", "size", "root", "room").alias("centre")
        )
        centres = self.scratch.materialize(centres)

        can_match = self.likeness.holds(
            least("room", "centre.room"), col("size"), col("centre.size")
        )
        pairs = members.join(centres, "bucket").filter(
            (col("root") != col("centre.root")) & can_match
        )
        candidates = pairs.selectExpr(
            "node", "centre.node AS centre", "root AS a", "centre.root AS b"
        ).distinct()
        merged_roots = connected_components(self._confirmed(candidates), self.scratch)

        remaining = members.join(
            centres.select("bucket", "centre.node"), ["bucket", "node"], "left_anti"
        )
        return merged_roots, self.scratch.materialize(
            relabel(remaining.drop("main_root"), "root", merged_roots)
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Return the cluster pair (``a``, ``b``) of each candidate whose ``node`` and ``centre`` meet the threshold."""
        config = self.likeness

        def is_near_duplicate(text: pa.Scalar, other_text: pa.Scalar) -> bool:
            left, right = (
                minhash.shingle_set(scalar.as_py(), config.shingle_words)
                for scalar in (text, other_text)
            )
            return config.holds(len(left & right), len(left), len(right))

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pairs in batches:
                is_match = pa.array(
                    map(is_near_duplicate, pairs["node_text"], pairs["centre_text"]),
                    pa.bool_(),
                )
                yield pairs.select(["a", "b"]).filter(is_match)

        candidates = self.scratch.materialize(candidates)
        for join_key in ("node", "centre"):
            texts = self.texts.select(
                col("node").alias(join_key),
                sanitize_text().cast("binary").alias(f"{join_key}_text"),
            )
            # Force a sort-merge join: similar texts compress so well that file size is an unsafe basis for broadcasting.
            candidates = candidates.join(texts.hint("merge"), join_key)
        return candidates.mapInArrow(verify_pairs, "a bigint, b bigint")

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members that could still match a node in another cluster, with their bucket's ``main_root``."""
        clusters = members.groupBy("bucket", "root").agg(
            count("*").alias("n"), F.min("size").alias("size")
        )
        buckets = clusters.groupBy("bucket").agg(
            count("*").alias("classes"),
            max_by("root", "n").alias("main_root"),
            F.min("size").alias("least_size"),
        )
        multi_cluster_buckets = self.scratch.materialize(
            buckets.filter("classes > 1").drop("classes")
        )
        can_match = self.likeness.holds(col("room"), col("size"), col("least_size"))
        return (
            members.join(multi_cluster_buckets, "bucket")
            .filter(can_match)
            .drop("least_size")
        )

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Re-bucket members by prefix filtering, assigning each pair to the bucket of its rarest shared shingle."""
        size = self.likeness.shingle_words

        def hash_shingles(texts: pa.Array) -> pa.Array:
            hashes, offsets = minhash.compute_shingle_hashes(texts, size)
            return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

        nodes = (
            members.select("node", "size", "root").distinct().join(self.texts, "node")
        )
        hashed = nodes.withColumn(
            "hashes",
            map_texts(members.sparkSession, lambda: hash_shingles, "array<bigint>"),
        )
        hashed = self.scratch.materialize(hashed.drop("text"))
        shingles = hashed.select(
            "node", "size", "root", explode("hashes").alias("bucket")
        )
        # Drop shingles that occur in only one cluster, since they cannot produce new merges.
        shingle_stats = shingles.groupBy("bucket").agg(
            count("*").alias("n"), (F.min("root") < F.max("root")).alias("mixed")
        )
        shared_shingles = self.scratch.materialize(
            shingle_stats.filter("mixed").drop("mixed")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("n"), "bucket")
        ranked = shingles.join(shared_shingles, "bucket").withColumn(
            "room", row_number().over(frequency_window).cast("long")
        )
        can_match = self.likeness.holds(col("room"), col("size"), col("room"))
        return self.scratch.materialize(ranked.filter(can_match).drop("n"))
