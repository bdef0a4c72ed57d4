import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.sql import run_corpus_sql
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows, make_df
from waferlens.llm import minhash, queries
from waferlens.llm.components import connected_components
from waferlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from waferlens.session import Scratch


def make_shingles(text, size):
    tokens = words(text, lower=True)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts, size):
    shingles = [make_shingles(text, size) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_chains_boilerplate_and_borderline_pairs_match_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    texts = [make_numbered_words("chain", 9 * n, 9 * n + 100) for n in range(25)]
    texts += [
        f"{make_numbered_words('footer', 0, 80)} {make_numbered_words(f'own{n}_', 0, rng.randint(6, 40))}"
        for n in range(120)
    ]
    texts += [text.replace("_7 ", "_x ") for text in texts[-40:]]
    texts += [
        make_numbered_words(f"edge{n}_", 0, length)
        for n in range(20)
        for length in (53, 43 - n % 2)
    ]
    texts += [
        "A b",
        "a  B\n",
        "a b c",
        "É",
        "é",
        None,
        None,
        "",
        " ",
        *[generate_text(1, 70)] * 100,
    ]
    rng.shuffle(texts)
    assert_same_rows(
        find_duplicate_clusters(
            documents(spark, texts), SimilarityConfig(shingle_words=4)
        ),
        brute_force_clusters(texts, 4),
    )


def test_finds_similar_pairs_among_members_dissimilar_to_bucket_center(spark):
    # Sets drawn from a small vocabulary collide in most LSH buckets and have no rare shingles, yet few are similar.
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample(make_numbered_words("w", 0, 40).split(), 31))
        for _ in range(120)
    ]
    expected = brute_force_clusters(texts, 1)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 118
    assert_same_rows(
        find_duplicate_clusters(
            documents(spark, texts), SimilarityConfig(1, bands=12, band_rows=1)
        ),
        expected,
    )


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_minhash_signatures_approximate_jaccard_similarity(size):
    texts = [
        make_numbered_words(f"p{n}_", 0, stop)
        for n in range(100)
        for stop in (size, size * 4 // 5)
    ]
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_hashes(pa.array(texts), 1), bins=160
    )
    assert signatures.all() and np.mean(
        signatures[0::2] == signatures[1::2]
    ) == pytest.approx(0.8, abs=0.02)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 199)), (500, 500)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), Scratch(spark)
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_handles_edge_case_rows(spark):
    duplicates = [
        (None, generate_text(102, 80)),
        (200, generate_text(100, 59_000)),
        (None, generate_text(101, 79)),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + duplicates)
    )
    expected = [
        (doc_id, len(make_shingles(text, 5)), doc_id, True)
        for doc_id, text, *_ in make_edge_case_rows() + duplicates[2:]
    ]
    expected += [
        (None, 76, 102, False),
        (200, len(make_shingles(duplicates[1][1], 5)), 100, False),
    ]
    assert_same_rows(find_duplicate_clusters(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in set(make_edge_case_rows())],
    )


def test_handles_empty_input(no_docs):
    assert (
        find_duplicate_clusters(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.DOCUMENT_CLASSES_SQL)
    assert_same_rows(queries.document_classes(spark, sample_dir), expected)
