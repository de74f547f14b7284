"""Language-model scoring by cross-entropy difference (Moore and Lewis, 2010).

A target model is fitted on selected documents and a background model on the full corpus. They differ only in their
training data: both are bigram models with the same smoothing and a shared vocabulary, in which words that occur fewer
than twice in the target map to a single out-of-vocabulary (OOV) token. Background counts are scaled to the target's
size, which gives the expected counts for a sample of that size:

    P(w)     = (count(w) + 1) / (tokens + vocabulary size)
    P(w | v) = (count(v w) + prior * P(w)) / (count(v) + prior)

Scoring is leave-one-out: a document's own bigrams are excluded from the second formula, so it gains no advantage from
being in the training data.

The vocabulary grows with the corpus, so only frequent words are broadcast. Rare words are joined to their documents on
the word hash. Bigrams are shuffled to buckets and counted there, and their loss contributions are gathered by document.
The most common bigrams, which would skew the buckets, are instead pre-aggregated and broadcast. Scores do not depend on
which words or bigrams are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm import arrays, blocks
from wearcast.llm.documents import select_id_and_bytes
from wearcast.llm.frames import fits_broadcast, materialise

MIN_OCCURRENCES = 2
MAX_COMMON_PAIRS = 2**20
# This byte never occurs in valid UTF-8, so the end-of-text token cannot collide with a real word.
_END_TOKEN = b" \xff"
_PAIRS_PER_BUCKET = 600_000
_COMMON_PAIR_SAMPLE_THRESHOLD = 20
# Losses are summed in fixed point with this resolution, so scores do not depend on summation order.
_LOSS_UNIT = 2.0**-20
_COUNTS_SCHEMA = "key long, target long, background long"
_ATTACHED_VOCAB_TYPE = (
    "array<struct<entry: long, key: long, target: long, background: long>>"
)


def cross_entropy_difference(
    docs_df: DataFrame,
    target_ids_df: DataFrame,
    min_share: float = 1e-6,
    prior: float = 1000.0,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Score each document's similarity to the documents in ``target_ids_df``, relative to the full corpus.

    Returns ``doc_id``, ``n_tokens`` (ASCII-lowercased words plus an end-of-text token), ``target_loss`` and
    ``background_loss`` in bits per token, and ``score``, which is ``target_loss - background_loss``. Lower scores are
    more similar to the target.

    A text with no words has null losses and score. If the target is empty, both models are uniform and scores are 0.
    Rows with the same ID are aggregated into one result. Rows with a null ID are excluded from fitting and scoring.

    Args:
        target_ids_df: a DataFrame with ``doc_id``. To use external texts as the target, add them to ``docs_df`` first.
        min_share: the minimum relative corpus frequency for a word to be broadcast, which limits the broadcast to
            ``1 / min_share`` words. It does not affect the scores.
        prior: the smoothing weight of the unigram probability in each context, in tokens.
        sample_fraction: the fraction of documents sampled to find common bigrams.
    """
    if min_share <= 0 or prior <= 0:
        raise ValueError("min_share and prior must be positive")
    spark = docs_df.sparkSession
    df = _with_target_flag(
        select_id_and_bytes(docs_df).where("doc_id IS NOT NULL"), target_ids_df
    )
    models, df = _fit_unigram_models(df, min_share, prior)
    common_bigrams_bc = spark.sparkContext.broadcast(
        _count_common_pairs(df, df.sample(sample_fraction, 0), models)
    )

    def map_partition(batches, writer):
        for chunk in arrays.iter_text_chunks(batches):
            yield from _score_chunk(chunk, models, *common_bigrams_bc.value, writer)

    def reduce_blocks(input_blocks, writer):
        columns = blocks.unpack(input_blocks)
        return [
            (
                _score_bucket(*columns, models, writer)
                if writer.is_final
                else writer.forward_by_key(*columns)
            )
        ]

    bits = blocks.compute_bucket_bits(spark, models.n_tokens[1], _PAIRS_PER_BUCKET)
    metrics = ["n_tokens", "target_loss", "background_loss"]
    partials_df = blocks.scatter_gather(df, bits, map_partition, reduce_blocks, metrics)
    sums_df = partials_df.select(
        "doc_id",
        *(
            F.expr(f"aggregate({name}, 0L, (a, b) -> a + b) AS {name}")
            for name in metrics
        ),
    )
    per_token_scale = F.when(F.col("n_tokens") > 1, _LOSS_UNIT / F.col("n_tokens"))
    losses_df = sums_df.withColumns(
        {name: F.col(name) * per_token_scale for name in metrics[1:]}
    )
    return losses_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


@dataclass(frozen=True)
class _BigramModels:
    """Target and background models, excluding bigram counts.

    Count and loss arrays have one row per model, target first. The vocabulary has ``size`` entries: ID 0 is the OOV
    token, followed by the ``frequent`` words and then the rare words joined to each row in the ``attached`` column.
    """

    frequent: Broadcast
    size: int
    n_tokens: np.ndarray
    prior: float

    def word_counts(
        self, vocab_ids: np.ndarray, attached_counts: np.ndarray
    ) -> np.ndarray:
        """Look up the broadcast counts for ``vocab_ids``, falling back to ``attached_counts`` for rare words."""
        counts = self.frequent.value[1]
        return np.where(
            vocab_ids < counts.shape[1],
            counts.take(vocab_ids, axis=1, mode="clip"),
            attached_counts,
        )

    def pairs(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, bigram ID and count of each text's distinct bigrams, in ascending order.

        The first word of a text uses the end-of-text token as its context.
        """
        words = _tokenise(chunk)
        frequent = self.frequent.value[0]
        attached = _read_attached_vocab(chunk)
        hashes = words.hashes.view(np.int64)
        local_ids = frequent.get_indexer(hashes) + 1
        unmatched_idx = np.flatnonzero(local_ids == 0)
        attached_idx = pd.Index(attached[1]).get_indexer(hashes[unmatched_idx])
        local_ids[unmatched_idx] = np.where(
            attached_idx < 0, 0, len(frequent) + 1 + attached_idx
        )

        # Chunk-local IDs leave room for the text index in the composite key, regardless of vocabulary size.
        vocab_ids = np.append(np.arange(len(frequent) + 1), attached[0])
        shape = (chunk.num_rows, len(vocab_ids), len(vocab_ids))
        keys, counts = np.unique(
            np.ravel_multi_index(
                (words.text_no, np.roll(local_ids, 1), local_ids), shape
            ),
            return_counts=True,
        )
        text_idx, left, right = np.unravel_index(keys, shape)
        return (
            text_idx,
            np.ravel_multi_index(
                (vocab_ids[left], vocab_ids[right]), (self.size, self.size)
            ),
            counts,
        )

    def context_losses(
        self, context_counts: np.ndarray, doc_counts: np.ndarray
    ) -> np.ndarray:
        """Return the loss from the denominator of P(w | v), for contexts that occur ``doc_counts`` times in a text."""
        return (
            _to_fixed_point(
                np.log2(self._scales() * (context_counts - doc_counts) + self.prior)
            )
            * doc_counts[1]
        )

    def pair_losses(
        self, word_counts: np.ndarray, totals: np.ndarray, doc_counts: np.ndarray
    ) -> np.ndarray:
        """Return the loss from the numerator of P(w | v).

        Each bigram occurs ``totals`` times in the corpus and ``doc_counts`` times in the text being scored.
        """
        scales = self._scales()
        unigram_probs = (scales * word_counts + 1) / (self.n_tokens[0] + self.size)
        return (
            _to_fixed_point(
                -np.log2(scales * (totals - doc_counts) + self.prior * unigram_probs)
            )
            * doc_counts[1]
        )

    def _scales(self) -> np.ndarray:
        return self.n_tokens[0] / np.maximum(self.n_tokens[:, None], 1)


def _with_target_flag(df: DataFrame, target_ids_df: DataFrame) -> DataFrame:
    """Add a 0/1 ``in_target`` flag. The result is read three times, so it is materialised if the join shuffles."""
    ids_df = materialise(
        target_ids_df.select(
            F.col("doc_id").cast("long"), F.lit(1).alias("in_target")
        ).distinct()
    )
    if fits_broadcast(ids_df):
        return df.join(F.broadcast(ids_df), "doc_id", "left").fillna({"in_target": 0})
    return materialise(df.join(ids_df, "doc_id", "left").fillna({"in_target": 0}))


def _tokenise(chunk: pa.RecordBatch) -> arrays.WordBatch:
    return arrays.WordBatch(
        [text.lower() + _END_TOKEN for text in chunk["text"].to_pylist()]
    )


def _to_fixed_point(loss_bits: np.ndarray) -> np.ndarray:
    return np.rint(loss_bits / _LOSS_UNIT).astype(np.int64)


def _stack_model_counts(counts: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    return np.stack([counts * in_target, counts])


def _sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack([np.bincount(groups, row, n_groups) for row in values]).astype(
        np.int64
    )


def _sum_partial_counts(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("key").agg(
        F.sum("target").alias("target"), F.sum("background").alias("background")
    )


def _collect_counts(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys, *model_counts = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("key").columns
    )
    return keys, np.stack(model_counts)


def _count_words(df: DataFrame) -> DataFrame:
    """Return the target and background counts of each word, with the word hash as ``key``."""

    def count_partition(batches):
        for chunk in arrays.iter_text_chunks(batches):
            words = _tokenise(chunk)
            word_idx, hashes = pd.factorize(words.hashes.view(np.int64))
            counts = _stack_model_counts(
                np.ones_like(word_idx), chunk["in_target"].to_numpy()[words.text_no]
            )
            yield pa.record_batch(
                [hashes, *_sum_by(word_idx, counts, len(hashes))],
                ["key", "target", "background"],
            )

    return materialise(
        _sum_partial_counts(df.mapInArrow(count_partition, _COUNTS_SCHEMA))
    )


def _fit_unigram_models(
    df: DataFrame, min_share: float, prior: float
) -> tuple[_BigramModels, DataFrame]:
    """Return the fitted models, and ``df`` with each row's non-broadcast vocabulary words in ``attached``."""
    words_df = _count_words(df)
    in_vocab = F.col("target") >= MIN_OCCURRENCES
    count_cols = ["target", "background"]
    sums_df = words_df.agg(
        *map(F.sum, count_cols),
        *(F.sum(F.when(~in_vocab, F.col(name))) for name in count_cols),
    )
    n_tokens, n_oov = np.reshape([total or 0 for total in sums_df.first()], (2, 2))

    is_frequent = F.col("background") >= float(min_share * n_tokens[1])
    hashes, counts = _collect_counts(words_df.where(is_frequent))
    order = np.argsort(-counts[1], kind="stable")
    order = order[counts[0, order] >= MIN_OCCURRENCES]
    frequent_vocab = pd.Index(hashes[order]), np.column_stack([n_oov, counts[:, order]])
    rare_words_df, vocab_size = _assign_vocab_ids(
        words_df.where(in_vocab & ~is_frequent), len(order) + 1
    )
    models = _BigramModels(
        df.sparkSession.sparkContext.broadcast(frequent_vocab),
        vocab_size,
        n_tokens,
        prior,
    )
    if vocab_size == len(order) + 1:
        return models, df.withColumn("attached", F.array().cast(_ATTACHED_VOCAB_TYPE))
    return models, _attach_vocab(df, rare_words_df, hashes)


def _assign_vocab_ids(words_df: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Add consecutive ``entry`` IDs starting at ``start_id``. Return the DataFrame and the next unused ID."""
    n_buckets = int(words_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = words_df.withColumn(
        "lot", F.pmod("key", F.lit(n_buckets)).cast("int")
    )
    bucket_sizes = dict(bucketed_df.groupBy("lot").count().collect())
    offsets = np.cumsum(
        [start_id, *(bucket_sizes.get(bucket, 0) for bucket in range(n_buckets))]
    )
    row_idx = F.row_number().over(Window.partitionBy("lot").orderBy("key")) - 1
    return bucketed_df.withColumn("entry", F.lit(offsets)[F.col("lot")] + row_idx).drop(
        "lot"
    ), int(offsets[-1])


def _attach_vocab(
    df: DataFrame, words_df: DataFrame, frequent_hashes: np.ndarray
) -> DataFrame:
    """Add each row's matching ``words_df`` entries as ``attached``. Frequent words skip the join to avoid hot keys."""
    frequent_bc = df.sparkSession.sparkContext.broadcast(pd.Index(frequent_hashes))

    def emit_rare_words(batches):
        for chunk in arrays.iter_text_chunks(batches):
            tokens = _tokenise(chunk)
            hashes = tokens.hashes.view(np.int64)
            is_rare = frequent_bc.value.get_indexer(hashes) < 0
            yield pa.record_batch(
                [chunk["owner"].take(tokens.text_no[is_rare]), hashes[is_rare]],
                ["owner", "key"],
            )

    keyed_df = df.withColumn("owner", F.xxhash64("doc_id", "text"))
    matched_df = (
        keyed_df.select("owner", "text")
        .mapInArrow(emit_rare_words, "owner long, key long")
        .join(words_df, "key")
    )
    row_vocab_df = matched_df.groupBy("owner").agg(
        F.expr("collect_set(struct(entry, key, target, background)) AS attached")
    )
    joined_df = keyed_df.join(row_vocab_df, "owner", "left").drop("owner")
    return materialise(
        joined_df.withColumn(
            "attached", F.coalesce("attached", F.array().cast(_ATTACHED_VOCAB_TYPE))
        )
    )


def _read_attached_vocab(chunk: pa.RecordBatch) -> np.ndarray:
    """Return the vocabulary ID, hash and per-model counts of each distinct word attached to ``chunk``, sorted by ID."""
    columns = np.stack(
        [column.to_numpy() for column in chunk["attached"].flatten().flatten()]
    )
    return columns[:, np.unique(columns[0], return_index=True)[1]]


def _look_up_attached_counts(attached: np.ndarray, vocab_ids: np.ndarray) -> np.ndarray:
    """Return per-model counts for ``vocab_ids``. Broadcast words get 0, which compresses away in shuffle blocks."""
    return np.pad(attached[2:], ((0, 0), (1, 0))).take(
        np.searchsorted(attached[0], vocab_ids, side="right"), axis=1
    )


def _count_common_pairs(
    df: DataFrame, sample_df: DataFrame, models: _BigramModels
) -> tuple[pd.Index, np.ndarray]:
    """Return bigrams with a high document frequency in ``sample_df``, and their exact counts in ``df``.

    At most ``MAX_COMMON_PAIRS`` bigrams are returned.
    """

    def emit_bigrams(batches):
        for chunk in arrays.iter_text_chunks(batches):
            yield pa.record_batch([models.pairs(chunk)[1]], ["key"])

    doc_freq_df = materialise(
        sample_df.mapInArrow(emit_bigrams, "key long").groupBy("key").count()
    )
    min_count = max(
        _COMMON_PAIR_SAMPLE_THRESHOLD,
        (doc_freq_df.agg(F.sum("count")).first()[0] or 0) / MAX_COMMON_PAIRS,
    )
    keys = (
        doc_freq_df.where(F.col("count") >= min_count)
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )
    if not len(keys):
        return pd.Index(keys), np.zeros((2, 0), np.int64)
    keys_bc = df.sparkSession.sparkContext.broadcast(pd.Index(keys))

    def count_partition(batches):
        totals = np.zeros((2, len(keys_bc.value)), np.int64)
        for chunk in arrays.iter_text_chunks(batches):
            text_idx, bigrams, counts = models.pairs(chunk)
            common_idx = keys_bc.value.get_indexer(bigrams)
            doc_counts = _stack_model_counts(
                counts, chunk["in_target"].to_numpy()[text_idx]
            )
            totals += _sum_by(
                common_idx[common_idx >= 0],
                doc_counts[:, common_idx >= 0],
                len(keys_bc.value),
            )
        yield pa.record_batch(
            [keys_bc.value.to_numpy(), *totals], ["key", "target", "background"]
        )

    bigrams, counts = _collect_counts(
        _sum_partial_counts(df.mapInArrow(count_partition, _COUNTS_SCHEMA))
    )
    return pd.Index(bigrams), counts


def _score_chunk(
    chunk: pa.RecordBatch,
    models: _BigramModels,
    common_bigrams: pd.Index,
    common_counts: np.ndarray,
    writer: blocks.ShuffleWriter,
) -> Iterator[pa.RecordBatch]:
    """Emit per-document losses for contexts and broadcast bigrams, and shuffle the other bigrams to their buckets."""
    doc_ids = chunk["doc_id"].to_numpy()
    n_texts = chunk.num_rows
    text_idx, bigrams, counts = models.pairs(chunk)
    in_target = chunk["in_target"].to_numpy()[text_idx]
    doc_counts = _stack_model_counts(counts, in_target)

    attached = _read_attached_vocab(chunk)
    context_ids, word_ids = np.divmod(bigrams, models.size)
    starts = arrays.run_starts(text_idx * models.size + context_ids)
    context_counts = models.word_counts(
        context_ids[starts], _look_up_attached_counts(attached, context_ids[starts])
    )
    context_losses = models.context_losses(
        context_counts, np.add.reduceat(doc_counts, starts, axis=1)
    )
    common_idx = common_bigrams.get_indexer(bigrams)
    attached_counts = _look_up_attached_counts(attached, word_ids)
    is_common = common_idx >= 0
    word_counts = models.word_counts(word_ids[is_common], attached_counts[:, is_common])
    bigram_losses = models.pair_losses(
        word_counts, common_counts[:, common_idx[is_common]], doc_counts[:, is_common]
    )
    losses = _sum_by(text_idx[starts], context_losses, n_texts) + _sum_by(
        text_idx[is_common], bigram_losses, n_texts
    )

    yield writer.reply(doc_ids, _sum_by(text_idx, doc_counts[1:], n_texts)[0], *losses)
    columns = (bigrams, doc_ids[text_idx], counts, in_target, *attached_counts)
    yield writer.forward_by_key(*(column[~is_common] for column in columns))


def _score_bucket(
    bigrams: np.ndarray,
    doc_ids: np.ndarray,
    counts: np.ndarray,
    in_target: np.ndarray,
    attached_target: np.ndarray,
    attached_background: np.ndarray,
    models: _BigramModels,
    writer: blocks.ShuffleWriter,
) -> pa.RecordBatch:
    """Aggregate corpus-wide counts for a bucket's bigrams and emit each document's partial loss."""
    doc_counts = _stack_model_counts(counts, in_target)
    bigram_idx, unique_bigrams = pd.factorize(bigrams)
    word_counts = models.word_counts(
        bigrams % models.size, np.stack([attached_target, attached_background])
    )
    losses = models.pair_losses(
        word_counts,
        _sum_by(bigram_idx, doc_counts, len(unique_bigrams))[:, bigram_idx],
        doc_counts,
    )
    doc_idx, unique_doc_ids = pd.factorize(doc_ids, sort=True)
    return writer.reply(
        unique_doc_ids,
        np.zeros_like(unique_doc_ids),
        *_sum_by(doc_idx, losses, len(unique_doc_ids)),
    )
