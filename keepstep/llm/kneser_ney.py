"""Sharded training and scoring of an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Training partitions n-grams into cells by their last context word. This co-locates all the counts needed
for a probability, except the discounts and unigram counts, which are aggregated across cells.

Scoring uses an additive form of the model. An n-gram's weight is its log-probability gain over backing
off, plus the log of its own backoff factor as the context of the next word. A text's log-probability
is then the sum of its n-gram weights, so scoring reduces to one join and a sum.
The most frequent n-grams (the head) would be hot keys in that join, so every task reads them directly.
The rest (the tail) are prefiltered with a Bloom filter and joined within their shard.

A second weight gives the leave-one-out estimate (Ney, Essen and Kneser, 1995): the probability of a
training token with that occurrence removed from the counts. Evaluation therefore needs no held-out set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from keepstep.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    find_run_starts,
    pack_by_partition,
    mix64,
    rebatch_by_bytes,
    unpack,
    with_constants,
)
from keepstep.llm.documents import NULL_ID_SENTINEL, ORDERED_ID, TEXT_BYTES
from keepstep.llm.storage import get_shuffle_partitions, materialize
from keepstep.llm.words import extend, tokenize_and_hash
from keepstep.operators.frames import aggregate, with_columns, struct_of, union_all
from keepstep.sources.scratch import ScratchFolder, scratch_path, scratch_scope

BEGIN, END = np.uint64(1), np.uint64(2)

# Weights are quantized to integer multiples of this unit (in nats), so sums do not depend on summation order.
_LOG_WEIGHT_UNIT = 2.0**-20
# Minimum training count for an n-gram to be replicated to every task.
_FREQUENCY_THRESHOLD = 3
_MAX_BLOOM_WORDS = 2**21
# Maximum number of rows the head is split into. A single row would be copied in full at every step.
_HEAD_PARTS = 16
_FALLBACK_DISCOUNTS = np.array([0.5, 1.0, 1.5])
_SLICE_BYTES = 2 * 2**20
# Target bytes of training text per count cell, model shard and wave.
_CELL_BYTES = 2 * 2**20
_SHARD_BYTES = 6 * 2**20
_WAVE_BYTES = 32 * 2**20
_MAX_WAVES = 4
# Number of partial sums a task buffers before aggregating them.
_MAX_BUFFERED_SUMS = 2**19

_NGRAM_SCHEMA = "cell long, grams binary, counts binary"
_COUNT_SCHEMA = "cell long, vocabulary binary, grams binary, counts binary, continuations binary, spectrum binary"
_WORD_SCHEMA = "shard long, words binary, continuations binary, cell long"
_UNIGRAM_SCHEMA = "cell long, unigrams binary, is_owner binary, shard long, spectrum binary, total long"
_CELL_SCHEMA = (
    "vocabulary binary, grams binary, counts binary, unigrams binary, is_owner binary"
)
_WEIGHT_SCHEMA = (
    "shard long, keys binary, weights binary, left_out binary, frequencies binary"
)
_MODEL_SCHEMA = (
    "shard long, keys binary, weights binary, head_keys binary, head_weights binary"
)
_HEAD_SCHEMA = "shard long, head_keys binary, head_weights binary, sieve binary"
_PAYLOAD_COLUMNS = ("keys", "doc_ids", "weights", "n_tokens")
_MESSAGE_SCHEMA = "shard long, lane long, " + ", ".join(
    f"{name} binary" for name in _PAYLOAD_COLUMNS
)
_SUM_AGGREGATES = {name: f"sum({name})" for name in ("weight", "left_out", "n_tokens")}
_TOTAL_COLUMNS = ("doc_id", *_SUM_AGGREGATES)


@dataclass(frozen=True)
class ModelHead:
    """The part of a wave's shards that is replicated to every task. Its size limit does not affect scores."""

    keys: np.ndarray
    weights: np.ndarray
    # Log-probability of an unseen word: the base weight of each token, before n-gram weights are added.
    unseen: int
    # One Bloom filter per shard, built from its tail keys.
    sieve: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """N-gram counts and global totals. Counts are stored because they are far more compact than weights."""

    order: int
    shards: int
    waves: int
    counts: DataFrame
    spectra: np.ndarray
    unigram_total: int


def train(
    texts: DataFrame, order: int = 3, shards: int = 16, waves: int | None = None
) -> NgramModel:
    """Train a model on the `text` column. The shard count is at least `shards` and grows with the input size.

    Large shuffles run in sequential passes (`waves`), each over a subset of the n-grams, to limit peak
    disk usage. Neither `shards` nor `waves` affects scores.
    """
    if order < 2:
        raise ValueError("the order has to be 2 or more")
    spark = texts.sparkSession
    texts = texts.selectExpr(f"{TEXT_BYTES} AS text")
    total_bytes = texts.selectExpr("sum(octet_length(text) + 1L)").first()[0] or 1
    shards, cells = (
        max(shards, ceil(total_bytes / target_bytes))
        for target_bytes in (_SHARD_BYTES, _CELL_BYTES)
    )
    waves = min(waves or min(_MAX_WAVES, ceil(total_bytes / _WAVE_BYTES)), shards)
    # Counting shuffles about half as much data as scoring.
    counting_waves = _split_into_waves(cells, waves // 2 + 1)
    model_path = scratch_path(spark)
    with scratch_scope(spark):
        folders = [ScratchFolder(spark, scratch_path(spark)) for _ in counting_waves]
        counts_by_wave = []
        for wave, folder in zip(counting_waves, folders):
            ngrams = texts.mapInArrow(
                partial(_count, order, cells, wave), _NGRAM_SCHEMA
            ).groupBy("cell")
            merged = ngrams.applyInArrow(
                lambda rows: _merge_counts(order, rows), _COUNT_SCHEMA
            )
            counts_by_wave.append(materialize(merged, folder / "counts"))
        counts = union_all(*counts_by_wave)
        words = counts.select("cell", "vocabulary", "continuations").mapInArrow(
            partial(_partition_words, shards), _WORD_SCHEMA
        )
        unigrams = materialize(
            words.groupBy("shard").applyInArrow(_aggregate_word_counts, _UNIGRAM_SCHEMA)
        )
        unigram_stats = (
            unigrams.where("total IS NOT NULL").select("spectrum", "total").toArrow()
        )
        higher_order_spectra = (
            _unpack_longs(counts.select("spectrum").toArrow()["spectrum"])
            .reshape(-1, order - 1, 6)
            .sum(axis=0)
        )
        for wave, folder, wave_counts in zip(counting_waves, folders, counts_by_wave):
            wave_unigrams = unigrams.where(
                f"cell >= {wave.start} AND cell < {wave.stop}"
            ).groupBy("cell")
            cogrouped = wave_counts.groupBy("cell").cogroup(wave_unigrams)
            model_counts = materialize(
                cogrouped.applyInArrow(_with_unigrams, _CELL_SCHEMA),
                model_path,
                "append",
            )
            # Safe to delete: these counts have been written to the model.
            folder.discard()
    spectra = np.vstack(
        [
            _unpack_longs(unigram_stats["spectrum"]).reshape(-1, 6).sum(axis=0),
            higher_order_spectra,
        ]
    )
    return NgramModel(
        order,
        shards,
        waves,
        model_counts,
        spectra,
        sum(unigram_stats["total"].to_pylist()),
    )


def score(documents: DataFrame, model: NgramModel, head_size: int = 2**19) -> DataFrame:
    """Return n_tokens (the words plus an END token) and their natural log-probability for each doc_id.

    `left_out_log_probability` is the leave-one-out estimate, so it is meaningful only for texts in the
    training set.

    Each model shard has several replicas (lanes), so join parallelism scales with the session's shuffle partitions.
    At most `head_size` n-grams are replicated to all tasks at a time. Rows with the same id, including null, are summed.
    """
    spark = documents.sparkSession
    texts = documents.selectExpr(f"{ORDERED_ID} AS doc_id", f"{TEXT_BYTES} AS text")
    path = scratch_path(spark)
    for wave in _split_into_waves(model.shards, model.waves):
        with scratch_scope(spark):
            head, tail, unseen = _compute_wave_weights(model, wave, head_size)
            partial_scores = materialize(
                _score_wave(_with_head(texts, head), model, wave, tail, unseen),
                path,
                "append",
            )
    return aggregate(partial_scores, ["doc_id"], **_SUM_AGGREGATES).selectExpr(
        f"nullif(doc_id, {NULL_ID_SENTINEL}) AS doc_id",
        "n_tokens",
        f"weight * {_LOG_WEIGHT_UNIT}D AS log_probability",
        f"left_out * {_LOG_WEIGHT_UNIT}D AS left_out_log_probability",
    )


def tokenize(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text into `order` BEGIN tokens, its unnormalized words, and an END token.

    From the third consecutive occurrence of a word onward, each repetition gets a distinct token. Otherwise
    a frequent word repeated many times would score as more fluent than prose.
    """
    words, word_offsets = tokenize_and_hash(data, offsets)
    is_run_start = np.zeros(len(words) + 1, bool)
    is_run_start[find_run_starts(words)] = is_run_start[word_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    words += np.maximum(concat_ranges(0, np.diff(run_starts)) - 1, 0).view(np.uint64)
    lengths = np.diff(word_offsets)
    offsets = lengths_to_offsets(lengths + order + 1)
    tokens = np.full(offsets[-1], BEGIN)
    tokens[concat_ranges(offsets[:-1] + order, lengths)] = words
    tokens[offsets[1:] - 1] = END
    return tokens, offsets


def _split_into_waves(count: int, waves: int) -> list[range]:
    return [
        range(count * wave // waves, count * (wave + 1) // waves)
        for wave in range(waves)
    ]


def _indices_in_wave(wave: range, partition_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero((partition_ids >= wave.start) & (partition_ids < wave.stop))


def _compute_wave_weights(
    model: NgramModel, wave: range, head_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the head and tail of the wave's shards, and the weight of an unseen word."""
    discounts = [
        np.append(0, _estimate_discounts(spectrum)) for spectrum in model.spectra
    ]
    total = model.unigram_total
    discount_mass = discounts[0][[0, 1, 2, 3, 3, 3]] @ model.spectra[0]
    uniform = 1 / (model.spectra[0].sum() + 1)
    estimate = partial(
        _estimate_weights,
        model.order,
        model.shards,
        discounts,
        total,
        discount_mass,
        uniform,
        wave,
    )
    n_bloom_words = (
        min(
            int(model.spectra.sum()) // (4 * model.shards),
            _MAX_BLOOM_WORDS // len(wave),
        )
        + 1
    )
    weights = model.counts.mapInArrow(estimate, _WEIGHT_SCHEMA).groupBy("shard")
    split_shards = materialize(
        weights.applyInArrow(
            lambda rows: _split_head(head_size // len(wave), rows), _MODEL_SCHEMA
        )
    )
    head = split_shards.drop("weights").mapInArrow(
        partial(_with_bloom_filter, n_bloom_words), _HEAD_SCHEMA
    )
    unseen = int(
        _quantize_log_weights(discount_mass / total * uniform if total else 1.0)
    )
    return head, split_shards.select("shard", "keys", "weights"), unseen


def _score_wave(
    texts: DataFrame, model: NgramModel, wave: range, tail: DataFrame, unseen: int
) -> DataFrame:
    """Sum each document's n-gram weights over the wave's shards. A document may produce more than one row."""
    buckets = get_shuffle_partitions(texts.sparkSession)
    lanes = max(1, buckets // (4 * len(wave)))
    return (
        texts.mapInArrow(
            partial(_score_head, model.order, model.shards, lanes, wave, unseen),
            _MESSAGE_SCHEMA,
        )
        .unionByName(
            tail.selectExpr("*", f"explode(sequence(0L, {lanes - 1}L)) AS lane"),
            allowMissingColumns=True,
        )
        .selectExpr("*", "doc_ids IS NOT NULL AS is_request")
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", "is_request")
        .mapInArrow(partial(_score_tail, buckets), "bucket long, sums binary")
        .repartition(buckets, "bucket")
        .mapInArrow(
            _aggregate_document_scores,
            ", ".join(f"{name} long" for name in _TOTAL_COLUMNS),
        )
    )


def _with_head(texts: DataFrame, head: DataFrame) -> DataFrame:
    """Return all texts with a null `head`, plus a copy of each partition's first row for every part of the head.

    Each task reads the parts from storage. A subquery or broadcast would collect them to the driver and
    hold several copies there.
    """
    partitioned_head = with_columns(head, part=f"shard % {_HEAD_PARTS}")
    parts = aggregate(
        partitioned_head, ["part"], head=f"collect_list({struct_of(*head.columns)})"
    )
    stored_parts = materialize(
        union_all(parts, texts.sparkSession.range(1, numPartitions=1))
        .select("head")
        .coalesce(1)
    )
    flagged_texts = texts.withColumn(
        "is_first", monotonically_increasing_id() % 2**33 == 0
    )
    return flagged_texts.join(
        stored_parts.coalesce(1).hint("shuffle_replicate_nl"),
        expr("is_first OR head IS NULL"),
    )


def _read_head_batches(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """Consume batches until all parts of the head have been read, and concatenate them."""
    head_batches = []
    for batch in batches:
        head_batches.append(batch)
        if batch["is_first"].false_count:
            break
    return pa.concat_batches(head_batches) if head_batches else None


def _unpack_head(rows: pa.RecordBatch, wave: range, unseen: int) -> ModelHead:
    bloom_words, offsets = unpack(rows["sieve"], np.uint64)
    bloom_filters = np.zeros((len(wave), np.diff(offsets).max(initial=1)), np.uint64)
    bloom_filters[rows["shard"].to_numpy() - wave.start] = bloom_words.reshape(
        -1, bloom_filters.shape[1]
    )
    return ModelHead(
        unpack(rows["head_keys"], np.uint64)[0],
        unpack(rows["head_weights"], (np.int32, 2))[0],
        unseen,
        bloom_filters,
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return reduce(extend, ngrams.T, np.zeros(len(ngrams), np.uint64))


def _unpack_longs(column: pa.ChunkedArray) -> np.ndarray:
    return unpack(column, np.int64)[0]


def _compress_array(values: np.ndarray) -> pa.Array:
    """Compress an array into one binary value. Byte shuffling helps small or sorted numbers compress well."""
    byte_planes = (
        np.ascontiguousarray(values)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T
    )
    return pa.array([zstandard.compress(byte_planes.tobytes(), 1)], pa.binary())


def _decompress_array(cell: pa.Array, dtype: DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(cell[0].as_py()), np.uint8
    ).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(list(byte_planes), axis=1).view(dtype).ravel()


def _deduplicate_ngrams(
    ngrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their hash keys, and the inverse indices that reconstruct the input."""
    inverse, keys = pd.factorize(_hash_ngrams(ngrams))
    source_indices = np.empty(len(keys), np.int64)
    source_indices[inverse] = np.arange(len(ngrams))
    return ngrams.take(source_indices, axis=0), keys, inverse


def _count_ngrams_by_order(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return (n-grams, keys, counts, suffix indices into the next lower order) for each order, starting at 1.

    All but the highest order use continuation counts: the number of distinct preceding words.
    """
    levels, keys = [], _hash_ngrams(ngrams)
    while ngrams.shape[1]:
        suffixes, suffix_keys, suffix_indices = _deduplicate_ngrams(ngrams[:, 1:])
        levels.insert(0, (ngrams, keys, counts, suffix_indices))
        ngrams = suffixes
        keys = suffix_keys
        counts = np.bincount(suffix_indices)
    return levels


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the frequency spectrum: the number of n-grams with a count of 0, 1, 2, 3, 4 and 5 or more."""
    return np.bincount(np.minimum(counts, 5), minlength=6)


def _estimate_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 1, 2 and 3+. Fall back to defaults if sparse data gives invalid estimates."""
    if not spectrum[1:5].all():
        return _FALLBACK_DISCOUNTS
    count = np.arange(1, 4)
    estimates = (
        count
        - (count + 1)
        * spectrum[1]
        / (spectrum[1] + 2 * spectrum[2])
        * spectrum[2:5]
        / spectrum[1:4]
    )
    return estimates if (estimates > 0).all() else _FALLBACK_DISCOUNTS


def _quantize_log_weights(factors: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log(factors) / _LOG_WEIGHT_UNIT).astype(np.int32)


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 48) * np.uint64(shards) >> 16).view(np.int64)


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate join keys to six bytes for the shuffle, which is enough to distinguish them within a shard."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _unpack_truncated_keys(column: pa.Array) -> np.ndarray:
    return (
        np.pad(unpack(column, (np.uint8, 6))[0], ((0, 0), (0, 2))).view("<u8").ravel()
    )


def _bloom_positions(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and the mask of its four bits, using only the truncated key."""
    bitmasks = reduce(
        np.bitwise_or,
        (np.uint64(1) << (keys >> shift & 63) for shift in (0, 6, 12, 18)),
    )
    return ((keys >> 24 & 2**24 - 1) * np.uint64(n_words) >> 24).view(
        np.int64
    ), bitmasks


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _count(
    order: int, cells: int, wave: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_bytes(batches, _SLICE_BYTES):
        tokens, offsets = tokenize(*unpack(rows["text"]), order)
        context_ends = concat_ranges(offsets[:-1] + order - 1, np.diff(offsets) - order)
        context_ends = context_ends[
            _indices_in_wave(wave, _assign_shards(tokens[context_ends], cells))
        ]
        context_ends = context_ends[np.argsort(tokens[context_ends])]
        ngrams, _, inverse = _deduplicate_ngrams(
            tokens[context_ends[:, None] + np.arange(2 - order, 2)]
        )
        counts = np.bincount(inverse).astype(np.uint32)
        yield pack_by_partition(
            "cell", _assign_shards(ngrams[:, -2], cells), grams=ngrams, counts=counts
        )


def _merge_counts(order: int, rows: pa.Table) -> pa.Table:
    """Merge a cell's partial counts and dictionary-encode its distinct n-grams against its sorted vocabulary."""
    ngrams, _, inverse = _deduplicate_ngrams(
        unpack(rows["grams"], (np.uint64, order))[0]
    )
    counts = np.bincount(inverse, unpack(rows["counts"], np.uint32)[0]).astype(np.int64)
    (words, _, word_counts, _), *higher_orders = _count_ngrams_by_order(ngrams, counts)
    word_ids, vocabulary = pd.factorize(ngrams.T.ravel(), sort=True)
    word_ids = word_ids.astype(np.uint32).reshape(order, -1)
    sort_indices = np.lexsort(word_ids[:-1])
    continuations = np.zeros(len(vocabulary), np.int64)
    continuations[np.searchsorted(vocabulary, words[:, 0])] = word_counts
    columns = {
        "vocabulary": vocabulary,
        "grams": word_ids[:, sort_indices],
        "counts": counts[sort_indices],
        "continuations": continuations,
    }
    spectrum = pack(
        np.stack(
            [_count_of_counts(level_counts) for _, _, level_counts, _ in higher_orders]
        )
    )
    compressed = {name: _compress_array(values) for name, values in columns.items()}
    return pa.table({"cell": rows["cell"][:1], **compressed, "spectrum": spectrum})


def _partition_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cell in _iter_rows(batches):
        counts = _decompress_array(cell["continuations"], np.int64)
        words = _decompress_array(cell["vocabulary"], np.uint64)[counts > 0]
        partitioned = pack_by_partition(
            "shard",
            _assign_shards(words, shards),
            words=words,
            continuations=counts[counts > 0],
        )
        yield with_constants(partitioned, cell=cell["cell"][0])


def _aggregate_word_counts(rows: pa.Table) -> pa.Table:
    """Return the global counts of each cell's words, marking one of the cells that contain a word as its owner."""
    words, offsets = unpack(rows["words"], np.uint64)
    word_ids, _ = pd.factorize(words)
    counts = np.bincount(word_ids, _unpack_longs(rows["continuations"])).astype(
        np.int64
    )
    null_padding = [None] * (rows.num_rows - 1)
    columns = {
        "cell": rows["cell"],
        "unigrams": pack(counts[word_ids], offsets),
        "is_owner": pack(~pd.Index(word_ids).duplicated(), offsets),
        "shard": rows["shard"],
        "spectrum": [_count_of_counts(counts).tobytes(), *null_padding],
        "total": [int(counts.sum()), *null_padding],
    }
    return pa.table(columns)


def _with_unigrams(cell: pa.Table, answers: pa.Table) -> pa.Table:
    # Word hashes are range-partitioned into shards, so sorting by shard matches the cell's vocabulary order.
    answers = answers.sort_by("shard")
    return (
        cell.select(["vocabulary", "grams", "counts"])
        .append_column("unigrams", _compress_array(_unpack_longs(answers["unigrams"])))
        .append_column("is_owner", _compress_array(unpack(answers["is_owner"])[0]))
    )


def _interpolate(
    counts: np.ndarray,
    totals: np.ndarray,
    discount_mass: np.ndarray,
    discounts: np.ndarray,
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Return two rows of probabilities, full-count and leave-one-out. `lower_probs` holds both for the next lower order."""
    discount = discounts[np.minimum(counts, 3)]
    loo_discount = discounts[np.minimum(counts - 1, 3)]
    # The lower-order continuation count drops only if the left-out n-gram is a singleton.
    loo_lower_probs = np.where(counts > 1, lower_probs[0], lower_probs[1])
    loo_probs = (
        counts
        - 1
        - loo_discount
        + (discount_mass - discount + loo_discount) * loo_lower_probs
    ) / np.maximum(totals - 1, 1)
    return np.stack(
        [
            (counts - discount + discount_mass * lower_probs[0]) / totals,
            np.where(totals > 1, loo_probs, loo_lower_probs),
        ]
    )


def _estimate_weights(
    order: int,
    shards: int,
    discounts: list[np.ndarray],
    unigram_total: int,
    unigram_freed: float,
    uniform: float,
    wave: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the weights of each cell's n-grams and contexts, and partition them into shards by hash key."""

    def partition_weights(
        keys: np.ndarray, factors: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        wave_indices = _indices_in_wave(wave, _assign_shards(keys, shards))
        keys, (weights, loo_weights) = keys[wave_indices], _quantize_log_weights(
            factors.take(wave_indices, axis=1)
        )
        columns = {
            "weights": weights,
            "left_out": loo_weights,
            "frequencies": counts[wave_indices].clip(max=255).astype(np.uint8),
        }
        return pack_by_partition(
            "shard", _assign_shards(keys, shards), keys=keys, **columns
        )

    for cell in _iter_rows(batches):
        ngrams = (
            _decompress_array(cell["vocabulary"], np.uint64)[
                _decompress_array(cell["grams"], np.uint32)
            ]
            .reshape(order, -1)
            .T
        )
        (words, keys, _, _), *higher_orders = _count_ngrams_by_order(
            ngrams, _decompress_array(cell["counts"], np.int64)
        )
        ranks = words[:, 0].argsort().argsort()
        counts, is_owner = (
            _decompress_array(cell["unigrams"], np.int64)[ranks],
            _decompress_array(cell["is_owner"], bool)[ranks],
        )
        probs = _interpolate(
            counts, unigram_total, unigram_freed, discounts[0], np.full(2, uniform)
        )
        yield partition_weights(
            keys[is_owner],
            probs[:, is_owner] / (unigram_freed / unigram_total * uniform),
            counts[is_owner],
        )
        for (ngrams, keys, counts, suffix_indices), level_discounts in zip(
            higher_orders, discounts[1:]
        ):
            context_ids, context_keys = pd.factorize(_hash_ngrams(ngrams[:, :-1]))
            totals = np.bincount(context_ids, counts)
            discount_mass = np.bincount(
                context_ids, level_discounts[np.minimum(counts, 3)]
            )
            backoff = np.stack([discount_mass / totals, np.ones(len(totals))])
            can_drop_singleton = (totals > 1) & (
                np.bincount(context_ids, counts == 1) > 0
            )
            np.divide(
                discount_mass - level_discounts[1],
                totals - 1,
                out=backoff[1],
                where=can_drop_singleton,
            )
            lower_probs = probs.take(suffix_indices, axis=1)
            probs = _interpolate(
                counts,
                totals[context_ids],
                discount_mass[context_ids],
                level_discounts,
                lower_probs,
            )
            yield partition_weights(
                keys, probs / (backoff.take(context_ids, axis=1) * lower_probs), counts
            )
            yield partition_weights(context_keys, backoff, totals)


def _split_head(head_size: int, rows: pa.Table) -> pa.Table:
    keys = unpack(rows["keys"], np.uint64)[0]
    by_truncated_key = np.argsort(keys << 16 | keys >> 48)
    run_starts = find_run_starts(keys[by_truncated_key])
    keys = keys[by_truncated_key[run_starts]]
    weights = np.stack(
        [
            unpack(rows[name], np.int32)[0][by_truncated_key]
            for name in ("weights", "left_out")
        ]
    )
    weights = np.add.reduceat(weights, run_starts, axis=1, dtype=np.int32)
    frequencies = np.maximum.reduceat(
        unpack(rows["frequencies"])[0][by_truncated_key], run_starts
    )
    in_head = frequencies >= _FREQUENCY_THRESHOLD
    in_head[np.argsort(~frequencies, kind="stable")[head_size:]] = False
    columns = {
        "shard": rows["shard"][:1],
        "keys": _compress_array(
            np.diff(keys[~in_head] & 2**48 - 1, prepend=np.uint64(0))
        ),
        "weights": _compress_array(weights[:, ~in_head]),
        "head_keys": pack(keys[in_head]),
        "head_weights": pack(weights[:, in_head].T),
    }
    return pa.table(columns)


def _with_bloom_filter(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's head, replacing its tail keys with a Bloom filter."""
    for shard in _iter_rows(batches):
        bloom_filter = np.zeros(n_words, np.uint64)
        np.bitwise_or.at(
            bloom_filter,
            *_bloom_positions(
                _decompress_array(shard["keys"], np.uint64).cumsum(), n_words
            ),
        )
        yield shard.drop_columns("keys").append_column("sieve", pack(bloom_filter))


def _score_head(
    order: int,
    shards: int,
    lanes: int,
    wave: range,
    unseen: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch of texts, emit one message of head weight sums and one lookup request per shard in the wave."""
    first_batch = _read_head_batches(batches)
    if first_batch is None:
        return
    head = _unpack_head(
        pa.RecordBatch.from_struct_array(first_batch["head"].flatten()), wave, unseen
    )
    first_batch, partition_id = (
        first_batch.filter(first_batch["head"].is_null()),
        TaskContext.get().partitionId(),
    )
    texts = (
        batch.select(["doc_id", "text"]) for batch in chain([first_batch], batches)
    )
    index = pd.Index(head.keys)
    weights = np.pad(head.weights, ((0, 1), (0, 0)))
    for batch_number, rows in enumerate(
        rebatch_by_bytes(texts, _SLICE_BYTES), partition_id
    ):
        tokens, offsets = tokenize(*unpack(rows["text"]), order)
        n_tokens, doc_ids = np.diff(offsets) - order, rows["doc_id"].to_numpy()
        # Also look up the last BEGIN token, since it is the first word's context.
        positions = concat_ranges(offsets[:-1] + order - 1, n_tokens + 1)
        position_offsets = lengths_to_offsets(n_tokens + 1)
        keys = np.empty((len(positions), order), np.uint64)
        ngram_hashes = np.zeros(len(tokens), np.uint64)
        for length in range(order):
            ngram_hashes = extend(np.roll(ngram_hashes, 1), tokens)
            keys[:, length] = ngram_hashes[positions]
        wave_indices = _indices_in_wave(wave, _assign_shards(keys, shards))
        keys, row_indices = (
            keys.take(wave_indices),
            offsets_to_row_indices(position_offsets)[wave_indices // order],
        )

        head_indices = index.get_indexer(keys)
        wave_token_counts = n_tokens * (wave.start == 0)
        sums = np.stack(
            [
                np.bincount(row_indices, column, len(doc_ids))
                for column in weights.take(head_indices, axis=0).T
            ]
        )
        sums = sums.astype(np.int64) + wave_token_counts * head.unseen
        totals = {
            "doc_ids": pack(doc_ids),
            "weights": pack(sums),
            "n_tokens": pack(wave_token_counts),
        }

        keys, row_indices = keys[head_indices < 0], row_indices[head_indices < 0]
        shard_ids, (word_indices, bitmasks) = _assign_shards(
            keys, shards
        ), _bloom_positions(keys, head.sieve.shape[1])
        bloom_hits = (
            head.sieve[shard_ids - wave.start, word_indices] & bitmasks == bitmasks
        )
        requests = pack_by_partition(
            "shard",
            shard_ids[bloom_hits],
            keys=_truncate_keys(keys[bloom_hits]),
            doc_ids=doc_ids[row_indices[bloom_hits]],
        )
        for message in (
            pa.record_batch(
                {"shard": [wave[batch_number // lanes % len(wave)]], **totals}
            ),
            requests,
        ):
            null_columns = dict.fromkeys(
                set(_PAYLOAD_COLUMNS) - set(message.schema.names),
                pa.scalar(None, pa.binary()),
            )
            yield with_constants(
                message, lane=batch_number % lanes, **null_columns
            ).select(["shard", "lane", *_PAYLOAD_COLUMNS])


def _score_tail(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's per-document sums, packed by bucket to avoid shuffling one row per document and shard."""
    for sums in _sum_by_document(_lookup_tail_weights(batches)):
        partitioned = pack_by_partition(
            "bucket", mix64(sums[0].view(np.uint64)) % buckets, sums=sums.T
        )
        compressed = [
            _compress_array(
                _unpack_longs(row["sums"]).reshape(-1, len(_TOTAL_COLUMNS)).T
            )
            for row in _iter_rows([partitioned])
        ]
        yield pa.record_batch(
            {"bucket": partitioned["bucket"], "sums": pa.concat_arrays(compressed)}
        )


def _aggregate_document_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_sums = (
        _decompress_array(row["sums"], np.int64).reshape(len(_TOTAL_COLUMNS), -1)
        for row in _iter_rows(batches)
    )
    for sums in _sum_by_document(partial_sums):
        yield pa.record_batch(dict(zip(_TOTAL_COLUMNS, sums)))


def _sum_by_document(
    partial_sums: Iterator[np.ndarray], limit: int = _MAX_BUFFERED_SUMS
) -> Iterator[np.ndarray]:
    """Sum arrays by doc_id (their first row). The buffer is flushed to bound memory, so a doc_id may be emitted again."""

    def merge_sums(buffer: list[np.ndarray]) -> np.ndarray:
        sums = np.hstack(buffer)
        sums = sums.take(np.argsort(sums[0]), axis=1)
        run_starts = find_run_starts(sums[0])
        return np.vstack(
            [sums[0, run_starts], np.add.reduceat(sums[1:], run_starts, axis=1)]
        )

    buffer, n_buffered = [], 0
    for chunk in partial_sums:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= limit:
            buffer = [merge_sums(buffer)]
            n_buffered = buffer[0].shape[1]
            if n_buffered > limit // 2:
                yield buffer.pop()
                n_buffered = 0
    if n_buffered:
        yield merge_sums(buffer)


def _lookup_tail_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Hash join requests to tail weights. Each model shard (the build side) arrives before the requests that probe it."""
    index = pd.Index([], np.uint64)
    weights = np.zeros((2, 1), np.int32)
    for message in _iter_rows(batches):
        if not message["is_request"][0].as_py():
            index = pd.Index(_decompress_array(message["keys"], np.uint64).cumsum())
            weights = np.pad(
                _decompress_array(message["weights"], np.int32).reshape(2, -1),
                ((0, 0), (0, 1)),
            )
            continue
        doc_ids = _unpack_longs(message["doc_ids"])
        if message["n_tokens"][0].is_valid:
            sums = _unpack_longs(message["weights"]).reshape(2, -1)
            n_tokens = _unpack_longs(message["n_tokens"])
        else:
            tail_indices = index.get_indexer(_unpack_truncated_keys(message["keys"]))
            run_starts = find_run_starts(doc_ids)
            sums = np.add.reduceat(
                weights.take(tail_indices, axis=1), run_starts, axis=1, dtype=np.int64
            )
            doc_ids = doc_ids[run_starts]
            n_tokens = np.zeros(len(run_starts), np.int64)
        yield np.vstack([doc_ids, sums, n_tokens])
