import math
import random
import re
import string
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id, xxhash64

from tests.llm.support import documents, fold, make_edge_case_rows, generate_text, words
from tests.support.tables import assert_same_rows, records
from waferlens.llm import bit_predictors, context_mixing, mixer, queries
from waferlens.llm.bit_predictors import ContextPredictor
from waferlens.llm.unigrams import score_unigrams

SMALL_PREDICTORS = (ContextPredictor(1), ContextPredictor(3), ContextPredictor(None))
TRAINING_TEXTS = [generate_text(n, 300) for n in range(60)]
BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.fit_context_model(
        documents(spark, TRAINING_TEXTS).repartition(5)
    )


def collect_bits(spark, texts, model):
    return [
        row.bits
        for row in context_mixing.score_bits(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def context(data, position, predictor):
    history = data[max(position - (predictor.order or 8), 0) : position]
    return (
        history.rjust(predictor.order, b"\0")
        if predictor.order
        else re.split(rb"[\0- ]", history)[-1]
    )


@cache
def followers(predictor):
    counts = defaultdict(Counter)
    for data in map(str.encode, TRAINING_TEXTS):
        for position, byte in enumerate([*data, 0xFF]):
            counts[context(data, position, predictor)][byte] += 1
    return counts


@cache
def odds_of_one(predictor, before, byte, left_out=0):
    """Return the quantized log-odds that each bit is 1 given the byte's preceding bits, and the context's count."""
    byte_counts = followers(predictor)[before] - Counter({byte: left_out})
    log_odds = []
    for bit in range(8):
        one_prefix = byte >> (7 - bit) | 1
        n_ones, n_zeros = (
            sum(byte_counts[b] for b in byte_counts if b >> (7 - bit) == prefix)
            for prefix in (one_prefix, one_prefix - 1)
        )
        log_odds.append(
            max(
                -127,
                min(
                    round(
                        math.log((n_ones + 0.1) / (n_zeros + 0.1))
                        / bit_predictors.LOG_ODDS_QUANTIZATION_STEP
                    ),
                    127,
                ),
            )
        )
    return log_odds, byte_counts.total()


@cache
def odds_of_recalled(expected, byte):
    prefix_matches = [
        expected is not None and expected >> (8 - bit) == byte >> (8 - bit)
        for bit in range(8)
    ]
    signs = [
        2 * (expected >> (7 - bit) & 1) - 1 if prefix_matches[bit] else 0
        for bit in range(8)
    ]
    return [sign * bit_predictors.MATCH_LOG_ODDS_STEPS for sign in signs]


def reference_mixer_inputs(model, text, left_out=0):
    """For each byte, yield the gate, each predictor's per-bit log-odds of a 1, and the byte itself."""
    data, last_byte_by_context = text.encode(), {}
    for position, byte in enumerate([*data, 0xFF]):
        count_predictions = [
            odds_of_one(predictor, context(data, position, predictor), byte, left_out)
            for predictor in model.predictors
        ]
        match_contexts = [
            context(data, position, match_model) for match_model in model.recalls
        ]
        match_log_odds = [
            odds_of_recalled(last_byte_by_context.get(ctx), byte)
            for ctx in match_contexts
        ]
        last_byte_by_context.update(dict.fromkeys(match_contexts, byte))
        word_offset = len(context(data, position, ContextPredictor(None)))
        gate = 2 * ((word_offset >= 2) + (word_offset >= 5)) + (
            count_predictions[-1][1] >= 16
        )
        yield gate, [
            log_odds for log_odds, _ in count_predictions
        ] + match_log_odds, byte


def block_to_arrays(block):
    """Return the mixer inputs and the target bits as arrays indexed by byte and bit."""
    inputs = (
        np.array([log_odds for log_odds, _ in block]).swapaxes(1, 2)
        * bit_predictors.LOG_ODDS_QUANTIZATION_STEP
    )
    return inputs, np.unpackbits(np.uint8([byte for _, byte in block])[:, None], axis=1)


def reference_code_length(model, text):
    """Return the code length in bits using the textbook coder, which predicts P(bit = 1) before observing the bit."""
    weights = model.weights.astype(float)
    corrections = np.zeros((6, 3))
    pending = defaultdict(list)

    def score_and_update(gate):
        inputs, targets = block_to_arrays(pending.pop(gate))
        logits = (inputs * weights[gate].repeat(4, axis=0)).sum(axis=2)
        clipped_logits = np.stack(
            [logits.clip(-knot, knot) for knot in mixer._MAP_KNOTS], axis=2
        )
        probs = 1 / (
            1 + np.exp(-np.clip(logits + clipped_logits @ corrections[gate], -16, 16))
        )
        error = targets - probs
        weights[gate] += mixer._WEIGHT_RATE * (error[..., None] * inputs).sum(
            axis=0
        ).reshape(2, 4, -1).sum(axis=1)
        corrections[gate] += mixer._MAP_RATE * (error[..., None] * clipped_logits).sum(
            axis=(0, 1)
        )
        return -np.log2(np.where(targets, probs, 1 - probs)).sum()

    bits = 0.0
    for gate, log_odds, byte in reference_mixer_inputs(model, text):
        pending[gate].append((log_odds, byte))
        if len(pending[gate]) == mixer._BLOCK_BYTES:
            bits += score_and_update(gate)
    return bits + sum(map(score_and_update, list(pending)))


def reference_unigram_scores(rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(text, lower=True), None]]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def test_batched_code_length_matches_reference(spark, model):
    texts = [
        generate_text(100, 250),
        "",
        generate_text(101, 120, "de"),
        "a" * 700,
        "😀\x00",
    ]
    assert collect_bits(spark, texts, model) == pytest.approx(
        [reference_code_length(model, text) for text in texts], rel=1e-5
    )


def test_megabyte_text_is_coded_as_one_sequence(spark, model):
    text = generate_text(106, 155_000) + generate_text(107, 8000, "de")
    assert len(text.encode()) > 1_000_000
    assert collect_bits(spark, [text], model) == pytest.approx(
        [reference_code_length(model, text)], rel=1e-5
    )


def test_distributed_counts_match_local_counts(model):
    stored_counts = [
        sorted(zip(*np.divmod(np.frombuffer(row.followers, int), 256)))
        for row in model.counts.collect()
    ]
    expected_counts = [
        byte_counts
        for predictor in model.predictors
        for byte_counts in followers(predictor).values()
        if byte_counts
    ]
    assert sorted(stored_counts) == sorted(
        sorted((n, byte) for byte, n in byte_counts.items())
        for byte_counts in expected_counts
    )


def test_unseen_contexts_have_no_counts_in_large_model(spark):
    # Synthetic random letters: about a million contexts, none containing a digit.
    rng = random.Random(0)
    training_texts = [
        "".join(rng.choices(string.ascii_letters, k=50_000)) for _ in range(20)
    ]
    large_model = context_mixing.fit_context_model(
        documents(spark, training_texts), context_mixing.DEFAULT_PREDICTORS[2:3]
    )
    digits = "".join(rng.choices(string.digits, k=60))
    prefix_bits, total_bits = collect_bits(spark, [digits[:10], digits], large_model)
    assert total_bits - prefix_bits == pytest.approx(8 * 50, abs=0.01)


@pytest.mark.parametrize("broadcast_pairs", [0, 20_000])
def test_scores_are_independent_of_broadcast_size_and_partitioning(
    spark, model, configure, broadcast_pairs
):
    texts = [generate_text(n, 200) for n in range(50, 70)]
    expected = collect_bits(spark, texts, model)
    configure({"spark.sql.shuffle.partitions": "3"})
    join_model = context_mixing.fit_context_model(
        documents(spark, TRAINING_TEXTS), broadcast_pairs=broadcast_pairs
    )
    n_broadcast_pairs, n_total_pairs = (
        len(fitted.frequent.value.pairs) for fitted in (join_model, model)
    )
    assert 0.9 * broadcast_pairs <= n_broadcast_pairs <= broadcast_pairs < n_total_pairs
    assert collect_bits(spark, texts, join_model) == pytest.approx(expected)


def test_large_block_is_predicted_in_chunks_with_same_scores(spark, model, configure):
    texts = [f"{i} {generate_text(i % 3, 2000)}" for i in range(3)]
    texts = [text * (900_000 // len(text)) for text in texts]
    expected = collect_bits(spark, texts, model)
    multi_text_chunks = spark.sparkContext.accumulator(0)

    class SpyPredictor(ContextPredictor):
        def pairs(self, ngrams):
            # Only a text's first byte has no history, so n-grams below 256 count the texts held in this chunk.
            multi_text_chunks.add(int(np.count_nonzero(ngrams < 256) > 1))
            return super().pairs(ngrams)

    configure({"spark.sql.shuffle.partitions": "1"})
    spy_model = replace(
        model,
        predictors=tuple(
            SpyPredictor(predictor.order) for predictor in model.predictors
        ),
    )
    assert collect_bits(spark, texts, spy_model) == expected
    assert multi_text_chunks.value == 0


def test_rare_count_lookup_returns_one_row_per_shard(spark, model):
    empty_counts = bit_predictors.BroadcastCounts(
        np.zeros(0, np.uint64), np.zeros(0, np.int64)
    )
    join_model = replace(
        model,
        rare_priority=1 << 30,
        frequent=spark.sparkContext.broadcast(empty_counts),
    )
    blocks_df = context_mixing._deduplicate_texts(
        documents(spark, TRAINING_TEXTS[:1]), "key"
    )
    stored_counts = {
        row.context: np.frombuffer(row.followers, int).tolist()
        for row in model.counts.collect()
    }
    ngrams, _ = bit_predictors.encode_ngrams(pa.array(TRAINING_TEXTS[:1]))
    expected_contexts = {
        int(pair) >> 8
        for predictor in model.predictors
        for pair in predictor.pairs(ngrams)
    }
    # The shard count grows with the model size, even when there are few blocks.
    for rare_pairs, n_shards in [(0, 8), (20 * context_mixing._PAIRS_PER_SHARD, 21)]:
        lookup_df = context_mixing._lookup_rare_counts(
            blocks_df, replace(join_model, rare_pairs=rare_pairs), lambda _: [ngrams]
        )
        rows = lookup_df.select("contexts", "sizes", "followers").collect()
        contexts, sizes, packed_counts = (
            np.frombuffer(b"".join(buffers), int) for buffers in zip(*rows)
        )
        assert len(rows) == n_shards and sorted(contexts) == sorted(expected_contexts)
        assert [
            counts.tolist() for counts in np.split(packed_counts, sizes.cumsum()[:-1])
        ] == [stored_counts[ctx] for ctx in contexts]


def test_mixer_updates_are_vectorized_across_texts_in_chunk(model, monkeypatch):
    texts = pa.array([generate_text(seed, 6000) for seed in range(20)])
    empty_counts = bit_predictors.PairCounts(
        np.zeros(0, np.uint64), np.zeros(0, np.int64)
    )
    steps = []
    original_update = mixer._learn_from
    monkeypatch.setattr(
        mixer, "_learn_from", lambda *args: steps.append(1) or original_update(*args)
    )

    def predict(ngrams):
        return bit_predictors.Predictions(
            ngrams, model.predictors, model.frequent.value, empty_counts
        )

    def score_and_count_steps(batch):
        steps.clear()
        return mixer.ContextMixer(predict, model.recalls, model.weights).bits(
            batch
        ), len(steps)

    per_text_bits, per_text_steps = zip(
        *(score_and_count_steps(texts[i : i + 1]) for i in range(len(texts)))
    )
    bits, n_steps = score_and_count_steps(texts)
    assert np.array_equal(bits, np.concatenate(per_text_bits)) and n_steps == max(
        per_text_steps
    )


def test_deduplicate_ngrams_handles_hash_collisions():
    # Synthetic random n-grams. Their most recent bytes are identical, which forces many hash collisions.
    rng = np.random.default_rng(0)
    ngrams = rng.permutation(rng.integers(0, 1 << 40, 100_000, np.uint64).repeat(4))
    deduplicated, inverse_indices = bit_predictors.deduplicate_ngrams(ngrams)
    assert (
        np.array_equal(deduplicated[inverse_indices], ngrams)
        and 101_000 < len(deduplicated) < 120_000
    )


@pytest.mark.parametrize("least_blocks", [0, 8, 11, 17])
def test_blocks_are_evenly_distributed_across_partitions(spark, least_blocks):
    blocks_df = context_mixing._partition_into_blocks(
        spark.range(8000), xxhash64("id"), least_blocks
    )
    blocks_per_partition = (
        blocks_df.groupBy(spark_partition_id()).agg(count_distinct("block")).collect()
    )
    assert [n_blocks for _, n_blocks in blocks_per_partition] == [
        max(1, math.ceil(least_blocks / 8))
    ] * 8


def test_ngram_counts_are_complete_with_bounded_row_size(spark, configure):
    # Synthetic random letters, so almost every n-gram in the text is unique.
    text = "".join(random.Random(0).choices(string.ascii_letters, k=300_000))
    configure({"spark.sql.shuffle.partitions": "2"})
    rows = context_mixing._count_ngrams(documents(spark, [text, text])).collect()
    ngrams = np.frombuffer(b"".join(row.situations for row in rows), np.uint64)
    assert len(np.unique(ngrams)) == len(ngrams)
    assert sum(np.frombuffer(row.counts, np.int64).sum() for row in rows) == 2 * (
        len(text) + 1
    )
    assert max(len(row.situations) + len(row.counts) for row in rows) <= 256 << 10


def test_duplicates_are_scored_once_and_skewed_group_is_split_across_blocks(
    spark, model
):
    texts = [generate_text(0 if n % 3 == 0 else n // 3, 30) for n in range(600)]
    docs = documents(spark, texts).repartition(6)
    blocks_per_text = Counter(
        row.text for row in context_mixing._deduplicate_texts(docs, "key").collect()
    )
    assert 1 < blocks_per_text.pop(texts[0]) <= 6 and set(blocks_per_text.values()) == {
        1
    }
    scored_df = context_mixing.score_bits(docs, model).select("doc_id", "bits")
    assert_same_rows(
        scored_df,
        enumerate(reference_code_length(model, text) for text in texts),
        tolerance=1e-5,
    )


def test_weights_minimize_leave_one_out_training_loss(model):
    samples_by_gate = defaultdict(list)
    for gate, log_odds, byte in (
        sample
        for text in TRAINING_TEXTS
        for sample in reference_mixer_inputs(model, text, left_out=1)
    ):
        samples_by_gate[gate].append((log_odds[:4], byte))
    for gate, nibble in np.ndindex(6, 2):
        if samples_by_gate[gate]:
            inputs, targets = (
                array[:, 4 * nibble : 4 * nibble + 4]
                for array in block_to_arrays(samples_by_gate[gate])
            )
            inputs = inputs.reshape(-1, 4)
            weights = model.weights[gate, nibble, :4]
            probs = 1 / (1 + np.exp(-inputs @ weights))
            prior_strength = context_mixing._PRIOR_STRENGTH
            gradient = (targets.ravel() - probs) @ inputs - prior_strength * (
                weights - 0.3
            )
            hessian = (
                inputs.T * probs * (1 - probs)
            ) @ inputs + prior_strength * np.eye(4)
            assert np.abs(np.linalg.solve(hessian, gradient)).max() < 0.005


def test_pair_log_odds_are_conditioned_on_preceding_bits():
    pairs = np.uint64([0b1010, 0b1011, 0b1100, 0b0000]) << 4
    predictions, _ = bit_predictors.PairCounts(
        pairs, np.array([300, 100, 200, 50])
    ).predict(pairs[:1])
    log_odds = predictions.view(np.int8)[:4] * bit_predictors.LOG_ODDS_QUANTIZATION_STEP
    assert log_odds == pytest.approx(
        np.log([600 / 50, 400 / 200, 400 / 0.1, 300 / 100]), abs=0.05
    )


def test_in_domain_text_compresses_well_and_mixer_adapts_out_of_domain(spark, model):
    texts = [
        generate_text(102, 300),
        generate_text(103, 20_000, "fr"),
        generate_text(103, 20, "fr"),
    ]
    scored_df = context_mixing.score_bits(documents(spark, texts), model).orderBy(
        "doc_id"
    )
    in_domain, long_out_of_domain, short_out_of_domain = (
        row.bits_per_byte for row in scored_df.collect()
    )
    assert in_domain < 2.5 < long_out_of_domain < 0.8 * short_out_of_domain


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(104, 120_000)
    base_bits, extended_bits = collect_bits(
        spark, [text, text + generate_text(105, 100, "fr")], model
    )
    assert 1.5 < base_bits / len(text) < 2.5 and extended_bits > base_bits + 2000


def test_untrained_model_costs_eight_bits_per_byte(odd_docs, no_docs):
    untrained_model = context_mixing.fit_context_model(no_docs, SMALL_PREDICTORS)
    bits = [
        row.bits
        for row in context_mixing.score_bits(odd_docs, untrained_model).collect()
    ]
    assert bits == [
        8 * (len((text or "").encode()) + 1) for _, text, *_ in make_edge_case_rows()
    ]
    assert context_mixing.score_bits(no_docs, untrained_model).collect() == []


def test_training_handles_edge_case_rows(odd_docs):
    scored_rows = context_mixing.score_bits(
        odd_docs, context_mixing.fit_context_model(odd_docs, SMALL_PREDICTORS)
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 < row.bits < math.inf for row in scored_rows
    )


@pytest.mark.parametrize("broadcast_words", [0, 20, 1 << 18])
def test_unigram_scores_are_independent_of_broadcast_size(odd_docs, broadcast_words):
    rows = [row[:2] for row in make_edge_case_rows()]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2
    ]
    scored_df = score_unigrams(
        odd_docs, odd_docs.filter("doc_id % 2 = 1"), broadcast_words
    )
    assert_same_rows(
        scored_df.select(BASELINE_COLUMNS),
        reference_unigram_scores(rows, training_texts),
    )


def test_words_differing_only_in_length_or_last_byte_are_counted_separately(spark):
    # Synthetic words whose lengths straddle the limits for packing into one integer and into two.
    similar_words = [
        "a" * length + suffix
        for length in range(20)
        for suffix in ("b", "c", "\0", "\0\0", "é", "\x0f")
    ]
    training_texts = [
        " ".join([word] * count)
        for count, word in enumerate(similar_words)
        if count % 5
    ]
    scored_df = score_unigrams(
        documents(spark, similar_words), documents(spark, training_texts)
    )
    assert_same_rows(
        scored_df.select(BASELINE_COLUMNS),
        reference_unigram_scores(enumerate(similar_words), training_texts),
    )


def test_unigram_scoring_handles_empty_input(spark, no_docs):
    assert_same_rows(
        score_unigrams(documents(spark, ["a b"]), no_docs).select(BASELINE_COLUMNS),
        [(0, 3, 0, 0, 0.0)],
    )
    assert score_unigrams(no_docs, no_docs).collect() == []


def test_document_likelihoods_on_sample_data(spark, sample_dir):
    rows = [(doc.doc_id, doc.text) for doc in records(sample_dir, "documents")]
    scored_rows = queries.document_likelihoods(spark, sample_dir).collect()
    expected = reference_unigram_scores(
        rows, [text for doc_id, text in rows if fold(doc_id, 7) != 2]
    )
    assert_same_rows(
        [[row[name] for name in BASELINE_COLUMNS] for row in scored_rows], expected
    )
    assert all(
        row.held_out == (fold(row.doc_id, 7) == 2) and row.score < 0
        for row in scored_rows
    )
    assert np.median([row.bits_per_byte for row in scored_rows if row.held_out]) < 2.5
