"""Score texts in bits per byte with a context-mixing model of the corpus.

Spark counts the successor bytes of each context across all training texts. The counts grow with the corpus, so they
stay in a table and only a bounded number of the most frequent contexts is broadcast. Texts are partitioned into blocks.
Each block deduplicates its non-broadcast contexts and sends one lookup request per shard of the table; the shards
return the counts, and the block is then scored. This avoids hot keys, and scores do not depend on which contexts were
broadcast. See ``bit_predictors`` and ``mixer`` for the per-task logic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from waferlens.llm.batches import (
    CHUNK_BYTES,
    get_bytes_and_offsets,
    chunks,
    lengths_to_offsets,
    release_memory,
    use_small_batches,
    sum_over_batches,
    sanitize_text,
)
from waferlens.llm.bit_predictors import (
    NUM_GATES,
    LOG_ODDS_QUANTIZATION_STEP,
    SuccessorTable,
    BroadcastCounts,
    Predictions,
    ContextPredictor,
    MatchPredictor,
    sum_by_key,
    count_situations,
    iter_context_histories,
    run_offsets,
    hash_keys,
    iter_slices,
)
from waferlens.llm.corpus import temp_column_name
from waferlens.llm.mixer import ContextMixer
from waferlens.session import (
    Scratch,
    ship_package,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
)

# The last corpus-based predictor is also an input to the gate.
DEFAULT_PREDICTORS = (
    ContextPredictor(1),
    ContextPredictor(3),
    ContextPredictor(5),
    ContextPredictor(None),
    MatchPredictor(2),
)

# Parallel arrays of keys and their counts.
_KeyCounts = tuple[np.ndarray, np.ndarray]

# Lists of 64-bit integers are packed into binary columns because Spark would copy an array element by element.
# The ``situations`` column holds byte n-grams, one per integer.
_NGRAM_COUNTS_SCHEMA = "situations binary, counts binary"
_CONTEXT_COUNTS_SCHEMA = "context bigint, followers binary, priority int"
_LOOKUP_REQUEST_SCHEMA = "shard int, block int, contexts binary"
_LOOKUP_RESPONSE_SCHEMA = "block int, contexts binary, sizes binary, followers binary"
_BLOCK_BYTES = 6 << 20
# Scoring needs memory of about 30 times the size of the texts that share predictions, so blocks are scored in chunks.
_CHUNK_BYTES = 3 << 19
_MAX_HOT_TEXTS = 10_000
# Each task pre-aggregates counts in a buffer of this many entries before flushing them to the shuffle.
_COUNT_BUFFER_SIZE = 3 << 19
# Maximum n-grams per row (256 kB). The JVM allocates much larger values in dedicated (humongous) heap regions.
_MAX_LIST_LENGTH = 1 << 14
_LISTS_PER_BLOCK = 8
_PAIRS_PER_SHARD = 1 << 19
# Spark and NumPy must assign a context to the same shard, so the hash is simply the context modulo this prime.
_SHARD_PRIME = 2_654_435_761
# Initial trust radius and convergence tolerance. Step size is the change in the mixed log-odds relative to their
# initial magnitude. The radius decays to prevent oscillation. After the final step, the error of Newton's method is
# about the square of the step size.
_FIRST_REACH, _LAST_STEP = 0.5, 0.02
# Strength of the L2 regularization towards uniform weights; it only matters for gates with very few training bytes.
_PRIOR_STRENGTH = 10.0


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: the predictors, their context counts, and the mixer's initial weights.

    ``counts`` has one row per ``context``. Each entry in ``followers`` is packed as ``count * 256 + successor_byte``.
    Rows with a ``priority`` above ``rare_priority`` are also in the ``frequent`` broadcast; the remaining rows hold
    ``rare_pairs`` (context, successor) pairs in total.
    """

    predictors: tuple[ContextPredictor, ...]
    recalls: tuple[MatchPredictor, ...]
    counts: DataFrame
    rare_priority: int
    rare_pairs: int
    frequent: Broadcast[BroadcastCounts]
    weights: np.ndarray


def fit_context_model(
    docs: DataFrame,
    predictors: Sequence[ContextPredictor | MatchPredictor] = DEFAULT_PREDICTORS,
    broadcast_pairs: int = 3 << 20,
    store: Scratch | None = None,
) -> ContextModel:
    """Count the contexts in ``text`` and fit the mixer's initial weights.

    Null text is treated as empty, and duplicate rows are counted each time. All contexts are materialized as a table
    in ``store``; ``broadcast_pairs`` limits the broadcast size and does not affect scores.

    The weights minimize the leave-one-out code length of the training texts: each byte is predicted without its own
    count, as the mixer would otherwise overfit to contexts seen only once. A ``MatchPredictor`` starts at weight 0 and
    is learned online within each text. With an empty corpus, the counts give every bit a probability of 0.5.
    """
    spark = docs.sparkSession
    context_predictors, match_predictors = (
        tuple(p for p in predictors if isinstance(p, cls))
        for cls in (ContextPredictor, MatchPredictor)
    )
    if not context_predictors or len(set(predictors)) < len(predictors):
        raise ValueError(
            "The predictors must differ, and at least one must draw on the corpus"
        )
    ship_package(spark)
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark), use_small_batches(
        spark
    ):
        ngram_counts = scratch.materialize(_count_ngrams(docs))
        context_counts = (store or Scratch(spark)).materialize(
            _count_contexts(ngram_counts, context_predictors)
        )
        rare_priority, rare_pairs = _find_broadcast_cutoff(
            context_counts, broadcast_pairs
        )
        frequent = context_counts.filter(col("priority") > rare_priority).select(
            "context", "followers"
        )
        frequent = spark.sparkContext.broadcast(
            BroadcastCounts(*_expand_pair_counts(frequent.toArrow()))
        )
        release_memory()
        uniform_weights = np.full(
            (NUM_GATES, 2, len(context_predictors)), 1.2 / len(context_predictors)
        )
        model = ContextModel(
            context_predictors,
            match_predictors,
            context_counts,
            rare_priority,
            rare_pairs,
            frequent,
            uniform_weights,
        )
        weights = _fit_weights(
            scratch.materialize(_predict_leave_one_out(ngram_counts, model)),
            uniform_weights,
        )
    return replace(
        model,
        weights=np.pad(weights, [(0, 0), (0, 0), (0, len(match_predictors))]).astype(
            np.float32
        ),
    )


def score_bits(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``bits``, the code length of the full ``text`` and its end-of-text marker, and ``bits_per_byte``.

    ``2 ** -bits`` is a probability distribution over all texts. Each text is scored whole by a single task, which needs
    about 60 bytes of memory per byte of its longest text. Null text is treated as empty, so only the marker is scored.
    Duplicate rows are preserved and empty input gives empty output. Output columns overwrite existing columns of the
    same name; all other columns pass through.
    """
    key_col = temp_column_name()
    keyed_docs = docs.drop("bits", "bits_per_byte").withColumn(key_col, text_key())
    return keyed_docs.join(
        score_distinct_texts(docs, model, key_col), key_col, "left"
    ).drop(key_col)


def text_key() -> Column:
    """Return a compact, non-null join key for ``text``, built from two independent hashes and the length."""
    return concat_ws(
        ":", xxhash64("text"), crc32(col("text").cast("binary")), octet_length("text")
    )


def score_distinct_texts(
    docs: DataFrame, model: ContextModel, key_col: str
) -> DataFrame:
    """Return the ``score_bits`` columns with one row per distinct ``text_key``, which is stored in ``key_col``."""
    spark = docs.sparkSession
    predictors = model.predictors
    match_predictors = model.recalls
    frequent = model.frequent
    weights = model.weights

    def iter_ngrams(block: pa.Table) -> Iterator[np.ndarray]:
        return iter_context_histories(block["text"].chunks)

    def score_block(block: pa.Table, rare_counts: SuccessorTable) -> pa.Table:
        mixer = ContextMixer(
            partial(
                Predictions,
                predictors=predictors,
                frequent=frequent.value,
                rare=rare_counts,
            ),
            match_predictors,
            weights,
        )
        lengths = pc.binary_length(block["text"]).to_numpy()
        bits = np.empty(len(block))
        for row_indices, texts in _iter_chunks(block):
            bits[row_indices] = mixer.bits(texts)
        return pa.table(
            {
                key_col: block[key_col],
                "bits": bits,
                "bits_per_byte": bits / (lengths + 1),
            }
        )

    schema = f"{key_col} string, bits double, bits_per_byte double"
    scores = _map_blocks_with_rare_counts(
        _deduplicate_texts(docs, key_col), model, iter_ngrams, score_block, schema
    )
    with eager_shuffle_cleanup(spark), use_small_batches(spark):
        return Scratch(spark).materialize(scores.dropDuplicates([key_col]))


def _iter_chunks(block: pa.Table) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the row indices and texts of each chunk, grouping texts of similar length."""
    row_offset = 0
    for texts in block["text"].chunks:
        length_order = np.argsort(pc.binary_length(texts).to_numpy())
        # The sorted copy is only needed to find the chunk boundaries and is freed before scoring.
        chunk_indices = [
            length_order[chunk]
            for chunk in chunks(texts.take(length_order), _CHUNK_BYTES)
        ]
        release_memory()
        yield from (
            (row_offset + indices, texts.take(indices)) for indices in chunk_indices
        )
        row_offset += len(texts)


def _deduplicate_texts(docs: DataFrame, key_col: str) -> DataFrame:
    """Partition texts by ``block`` and deduplicate within each block. Hot keys are salted across blocks."""
    keyed_texts = docs.select(
        text_key().alias(key_col),
        sanitize_text().alias("text"),
        octet_length("text").alias("length"),
    )
    max_hot_keys = min(4 * get_shuffle_partitions(docs.sparkSession), _MAX_HOT_TEXTS)
    row_size = coalesce("length", lit(0)) + 64
    top_keys = expr(f"approx_top_k(`{key_col}`, {max_hot_keys}, {16 * max_hot_keys})")
    n_rows, n_bytes, top_key_counts = keyed_texts.agg(
        F.count("*"), F.sum(row_size), top_keys
    ).first()
    is_hot = col(key_col).isin(
        [key for key, count in top_key_counts if count > n_rows / max_hot_keys]
    )
    row_hash = xxhash64(key_col, when(is_hot, spark_partition_id()))
    return _partition_into_blocks(
        keyed_texts.drop("length"), row_hash, (n_bytes or 0) // _BLOCK_BYTES + 1
    ).dropDuplicates(["block", key_col])


def _count_ngrams(docs: DataFrame) -> DataFrame:
    """Count byte n-grams into packed ``situations`` and ``counts`` lists of bounded length.

    An n-gram may appear in several rows. Each task sends a few packed lists to each shuffle partition, which is much
    cheaper for Spark than one row per n-gram.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)

    def shard_counts(
        ngrams: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Co-locate n-grams with the same last five bytes, since they share most of their contexts.
        shards = (hash_keys(ngrams >> 24, 32) % n_partitions).astype(
            np.min_scalar_type(n_partitions)
        )
        order = np.argsort(shards, kind="stable")
        for indices in (order[chunk] for chunk in iter_slices(len(order))):
            offsets = np.union1d(
                run_offsets(shards[indices]), _list_offsets(len(indices))
            )
            packed_counts = _pack_counts(ngrams[indices], counts[indices], offsets)
            yield packed_counts.append_column(
                "shard", pa.array(shards[indices[offsets[:-1]]], pa.int32())
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunks(batch["text"], CHUNK_BYTES)
        )
        return chain.from_iterable(
            starmap(shard_counts, _aggregate_counts(map(count_situations, texts)))
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in _iter_count_slices(*_unpack_counts(batch))
        )
        for ngrams, counts in (
            part
            for totals in _aggregate_counts(parts)
            for part in _iter_count_slices(*totals)
        ):
            yield _pack_counts(ngrams, counts, _list_offsets(len(counts)))

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, f"{_NGRAM_COUNTS_SCHEMA}, shard int"
    )
    return partial_counts.repartitionById(n_partitions, "shard").mapInArrow(
        merge_counts, _NGRAM_COUNTS_SCHEMA
    )


def _count_contexts(
    ngram_counts: DataFrame, predictors: Sequence[ContextPredictor]
) -> DataFrame:
    """Build ``ContextModel.counts``. ``priority`` is the log of the mean count per successor; a hash breaks ties."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in _iter_count_slices(*_unpack_counts(batch))
        )
        pair_counts = (
            (predictor.pairs(ngrams), counts)
            for ngrams, counts in parts
            for predictor in predictors
        )
        for pairs, counts in (
            part
            for totals in _aggregate_counts(pair_counts)
            for part in _iter_count_slices(*totals)
        ):
            yield pa.record_batch({"pair": pairs.view(np.int64), "n": counts})

    def build_context_batch(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        offsets = run_offsets(pairs >> 8)
        context = pairs[offsets[:-1]] >> 8
        total = np.add.reduceat(counts, offsets[:-1])
        successors = _packed(counts << 8 | pairs.view(np.int64) & 0xFF, offsets)
        priority = (
            256 * np.log2((total + hash_keys(context, 10) / 1024) / np.diff(offsets))
        ).astype(np.int32)
        return pa.record_batch(
            {
                "context": context.view(np.int64),
                "followers": successors,
                "priority": priority,
            }
        )

    def group_by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            pairs, counts = sum_by_key(
                np.append(pairs, _as_uint64(batch["pair"])),
                np.append(counts, batch["n"]),
            )
            # Carry over the last context, since it may continue in the next batch.
            is_last_context = pairs >> 8 == _as_uint64(batch["pair"])[-1] >> 8
            yield build_context_batch(pairs[~is_last_context], counts[~is_last_context])
            pairs = pairs[is_last_context]
            counts = counts[is_last_context]
        yield build_context_batch(pairs, counts)

    pairs_by_context = ngram_counts.mapInArrow(
        count_pairs, "pair bigint, n bigint"
    ).repartition(shiftright("pair", 8))
    return pairs_by_context.sortWithinPartitions("pair").mapInArrow(
        group_by_context, _CONTEXT_COUNTS_SCHEMA
    )


def _aggregate_counts(parts: Iterable[_KeyCounts]) -> Iterator[_KeyCounts]:
    """Partially aggregate counts by key in bounded memory. A key may appear in several output batches."""
    buffer, buffer_size = [], 0

    def drain_buffer() -> _KeyCounts:
        keys, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return sum_by_key(keys, counts)

    for part in parts:
        buffer.append(part)
        buffer_size += len(part[0])
        del part
        if buffer_size >= _COUNT_BUFFER_SIZE:
            buffer.append(drain_buffer())
            buffer_size = len(buffer[0][0])
            if buffer_size >= 0.8 * _COUNT_BUFFER_SIZE:
                yield buffer.pop()
                buffer_size = 0
    if buffer:
        yield drain_buffer()
    release_memory()


def _iter_count_slices(keys: np.ndarray, counts: np.ndarray) -> Iterator[_KeyCounts]:
    return ((keys[chunk], counts[chunk]) for chunk in iter_slices(len(keys)))


def _list_offsets(length: int) -> list[int]:
    return [*range(0, length, _MAX_LIST_LENGTH), length]


def _pack_counts(
    ngrams: np.ndarray, counts: np.ndarray, offsets: Sequence[int]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"situations": _packed(ngrams, offsets), "counts": _packed(counts, offsets)}
    )


def _unpack_counts(batch: pa.RecordBatch | pa.Table) -> _KeyCounts:
    return _unpack_values(batch["situations"]), _unpack_values(batch["counts"]).view(
        np.int64
    )


def _packed(values: np.ndarray, offsets: Sequence[int]) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(8 * np.array(offsets, np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_values(packed_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _unpack_with_offsets(packed_lists)[0]


def _unpack_with_offsets(
    packed_lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of the packed lists and each list's offset into them."""
    data, offsets = get_bytes_and_offsets(
        packed_lists.combine_chunks()
        if isinstance(packed_lists, pa.ChunkedArray)
        else packed_lists
    )
    return data.view(np.uint64), offsets // 8


def _find_broadcast_cutoff(
    context_counts: DataFrame, broadcast_pairs: int
) -> tuple[int, int]:
    """Return the highest priority that does not fit in the broadcast, and the number of pairs at or below it.

    The collected histogram is small: there are at most 256 priorities per doubling of a count.
    """
    bytes_by_priority = sorted(
        context_counts.groupBy("priority")
        .agg(F.sum(octet_length("followers")))
        .collect(),
        reverse=True,
    )
    for index, (priority, n_bytes) in enumerate(bytes_by_priority):
        broadcast_pairs -= n_bytes // 8
        if broadcast_pairs < 0:
            return priority, sum(size for _, size in bytes_by_priority[index:]) // 8
    return -1, 0


def _partition_into_blocks(
    df: DataFrame, row_hash: Column, min_blocks: int
) -> DataFrame:
    """Assign each row a ``block`` and repartition so that every partition gets the same number of blocks.

    Hash partitioning would give some partitions several times as many. Blocks are compute-heavy for their size, so
    their partitions are never coalesced. The block count is stored in the column's metadata.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_blocks = n_partitions * max(1, -(-min_blocks // n_partitions))
    blocks = df.withColumn("block", pmod(row_hash, n_blocks).cast("int")).withMetadata(
        "block", {"number": n_blocks}
    )
    return blocks.repartitionById(n_partitions, "block")


def _map_blocks_with_rare_counts(
    blocks: DataFrame,
    model: ContextModel,
    iter_ngrams: Callable[[pa.Table], Iterator[np.ndarray]],
    process_block: Callable[[pa.Table, SuccessorTable], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``process_block`` with each block and the counts for the non-broadcast contexts of its n-grams."""

    def process_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
        offsets = lengths_to_offsets(_unpack_values(responses["sizes"]))
        rare_counts = SuccessorTable(
            _unpack_values(responses["contexts"]),
            offsets,
            _unpack_values(responses["followers"]),
        )
        release_memory()
        result = process_block(block, rare_counts)
        release_memory()
        return result

    responses = _lookup_rare_counts(blocks, model, iter_ngrams).repartitionById(
        get_shuffle_partitions(blocks.sparkSession), "block"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_cogroup, schema)
    )


def _lookup_rare_counts(
    blocks: DataFrame,
    model: ContextModel,
    iter_ngrams: Callable[[pa.Table], Iterator[np.ndarray]],
) -> DataFrame:
    """Look up the non-broadcast counts that each block needs, returning one row per block and requested shard.

    One row per context would be much more expensive for Spark. The number of shards is chosen so that each holds a
    bounded share of the counts and serves about as many lookups as a single block requests.
    """
    predictors = model.predictors
    frequent = model.frequent
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    n_shards = max(
        blocks.schema["block"].metadata["number"],
        model.rare_pairs // _PAIRS_PER_SHARD + 1,
    )

    def build_requests(block: pa.Table) -> pa.Table:
        context_arrays = []
        for ngrams in (
            batch[chunk]
            for batch in iter_ngrams(block)
            for chunk in iter_slices(len(batch))
        ):
            context_arrays.extend(
                _drop_consecutive_duplicates(predictor.pairs(ngrams) >> 8)
                for predictor in predictors
            )
        contexts = _drop_consecutive_duplicates(np.sort(np.concatenate(context_arrays)))
        contexts = contexts[~frequent.value.knows_context(contexts << 8)]
        shards = (contexts % _SHARD_PRIME % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        offsets = run_offsets(shards[order])
        shard_ids = shards[order[offsets[:-1]]].astype(np.int32)
        packed_contexts = _packed(contexts[order], offsets)
        release_memory()
        return pa.table(
            {
                "shard": shard_ids,
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "contexts": packed_contexts,
            }
        )

    rare_counts = model.counts.filter(col("priority") <= model.rare_priority).drop(
        "priority"
    )
    rare_counts = rare_counts.withColumn(
        "shard", (col("context") % _SHARD_PRIME % n_shards).cast("int")
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, _LOOKUP_REQUEST_SCHEMA
    )
    requests, rare_counts = (
        df.repartitionById(n_partitions, "shard").groupBy("shard")
        for df in (requests, rare_counts)
    )
    return requests.cogroup(rare_counts).applyInArrow(
        _lookup_in_shard, _LOOKUP_RESPONSE_SCHEMA
    )


def _lookup_in_shard(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each request's ``contexts``, adding their ``followers`` and, in ``sizes``, the number per context."""
    contexts, offsets = _unpack_with_offsets(questions["contexts"])
    matches = shard["followers"].take(
        pc.index_in(contexts.view(np.int64), shard["context"])
    )
    successors, successor_offsets = _unpack_with_offsets(matches.fill_null(b""))
    packed_columns = {
        "sizes": _packed(np.diff(successor_offsets), offsets),
        "followers": _packed(successors, successor_offsets[offsets]),
    }
    return pa.table(
        {"block": questions["block"], "contexts": questions["contexts"]}
        | packed_columns
    )


def _predict_leave_one_out(ngram_counts: DataFrame, model: ContextModel) -> DataFrame:
    """Return the ``counts`` and leave-one-out ``log_odds`` of the n-grams, packed into rows of a single ``gate``."""
    predictors = model.predictors
    frequent = model.frequent

    def iter_ngrams(block: pa.Table) -> Iterator[np.ndarray]:
        yield _unpack_counts(block)[0]

    def predict_block(block: pa.Table, rare_counts: SuccessorTable) -> pa.Table:
        ngrams, counts = sum_by_key(*_unpack_counts(block))
        predictions = Predictions(
            ngrams, predictors, frequent.value, rare_counts, left_out=1
        )
        packed_rows = [
            {
                "gate": gate,
                "log_odds": predictions.log_odds[indices].T.tobytes(),
                "counts": counts[indices].tobytes(),
            }
            for gate in range(NUM_GATES)
            for indices in np.array_split(
                np.flatnonzero(predictions.gate == gate), len(ngrams) // 8192 + 1
            )
            if len(indices)
        ]
        return pa.Table.from_pylist(packed_rows)

    blocks = _partition_into_blocks(
        ngram_counts,
        xxhash64("situations", "counts"),
        ngram_counts.count() // _LISTS_PER_BLOCK,
    )
    return _map_blocks_with_rare_counts(
        blocks,
        model,
        iter_ngrams,
        predict_block,
        "gate bigint, log_odds binary, counts binary",
    )


def _fit_weights(bundles: DataFrame, prior: np.ndarray) -> np.ndarray:
    """Fit weights per gate and nibble with Newton's method. N-grams are weighted by count to cover all training bits."""
    weights = prior
    n_predictors = prior.shape[-1]
    trust_radius = _FIRST_REACH
    step_size = np.inf
    while min(np.max(step_size), trust_radius) > _LAST_STEP:
        derivatives = sum_over_batches(
            bundles,
            partial(_compute_hessian_and_gradient, weights=weights),
            prior.size * (n_predictors + 1),
        )
        derivatives = derivatives.reshape(*prior.shape, n_predictors + 1)
        gradient = (
            derivatives[..., -1:] - _PRIOR_STRENGTH * (weights - prior)[..., None]
        )
        hessian = derivatives[..., :-1] + _PRIOR_STRENGTH * np.eye(n_predictors)
        step = np.linalg.solve(hessian, gradient)[..., 0]
        step_sq_norm, prior_sq_norm = (
            np.einsum("...i,...ij,...j", vector, hessian, vector)
            for vector in (step, prior)
        )
        step_size = np.sqrt(step_sq_norm / prior_sq_norm)
        weights = weights + step / np.maximum(1, step_size / trust_radius)[..., None]
        trust_radius = 0.9 * trust_radius
    # Round so that the scores do not depend on floating-point summation order.
    return weights.round(5)


def _compute_hessian_and_gradient(
    bundles: pa.RecordBatch, weights: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood's negated Hessian per gate and nibble, with its gradient as the last column."""
    n_predictors = weights.shape[-1]
    derivatives = np.zeros((*weights.shape, n_predictors + 1))
    for gate, log_odds, counts in zip(
        bundles["gate"].to_pylist(), bundles["log_odds"], bundles["counts"]
    ):
        sample_weights = (
            np.frombuffer(counts.as_buffer(), np.int64).repeat(4).astype(float)
        )
        nibble_log_odds = np.frombuffer(log_odds.as_buffer(), np.uint32).reshape(
            n_predictors, -1, 2
        )
        for nibble in range(2):
            inputs = (
                nibble_log_odds[..., nibble].copy().view(np.int8)
                * LOG_ODDS_QUANTIZATION_STEP
            )
            error = 1 / (1 + np.exp(weights[gate, nibble] @ inputs))
            derivatives[gate, nibble, :, :-1] += (
                inputs * (sample_weights * error * (1 - error)) @ inputs.T
            )
            derivatives[gate, nibble, :, -1] += inputs @ (sample_weights * error)
    return derivatives.ravel()


def _expand_pair_counts(contexts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    successors = _unpack_values(contexts["followers"])
    lengths = pc.binary_length(contexts["followers"]).to_numpy() // 8
    return np.repeat(
        _as_uint64(contexts["context"]) << 8, lengths
    ) | successors & 0xFF, (successors >> 8).view(np.int64)


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    return values[run_offsets(values)[:-1]]
