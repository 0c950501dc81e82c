"""Document scoring with a context-mixing model and a unigram baseline.

Both models use the same tokenization: split on ASCII whitespace, lowercase A-Z and append an end token.
Both are trained on the full corpus, using exact counts of words and byte 5-grams. The size of the data
broadcast from those counts is bounded by parameters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from mastlake.llm.arrays import splitmix64
from mastlake.llm.context_mixing import (
    Mixer,
    compute_bit_counts,
    compute_code_lengths,
    extract_ngrams,
    train_mixer,
    init_mixer,
)
from mastlake.llm.texts import count_in_texts, map_texts
from mastlake.operators.joins import broadcast_if_small
from mastlake.sources.scratch import materialize

# The predictors' count table uses eight bytes per slot.
TABLE_SLOTS = 1 << 22
MAX_FREQUENT_WORDS = 200_000

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_NGRAMS_PER_SHARD = 1 << 16
_NGRAM_BATCH_SIZE = 1 << 14
_CELLS_PER_PAGE = 1 << 12
_MAX_TABLE_COPIES = 512
# Bounds the frequent-token candidates: at most N tokens can each account for 1/N or more of the corpus.
_MAX_CANDIDATES = 10_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model state: materialized token counts, their totals and the context-mixing model."""

    token_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    table: Broadcast
    mixer: Mixer


def fit_language_model(
    documents_df: DataFrame, table_slots: int = TABLE_SLOTS
) -> LanguageModel:
    """Fit both models on the `text` column. Empty input gives uniform token and byte probabilities."""
    token_counts_df = materialize(
        count_in_texts(documents_df, _extract_tokens, "token binary")
    )
    total_tokens, distinct_tokens = token_counts_df.agg(
        F.sum("count"), count("*")
    ).first()
    ngram_counts_df = materialize(
        count_in_texts(documents_df, _extract_normalized_ngrams, "gram long")
    )
    table_bc = documents_df.sparkSession.sparkContext.broadcast(
        _build_count_table(ngram_counts_df, table_slots)
    )
    return LanguageModel(
        token_counts_df,
        total_tokens or 0,
        distinct_tokens,
        table_bc,
        _train_averaged_mixer(ngram_counts_df, table_bc),
    )


def score_documents(
    documents_df: DataFrame,
    model: LanguageModel,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, unigram_score, score, n_bytes and bits_per_byte for each row.

    Scores are log10 probabilities; the unigram model uses additive smoothing of 0.5. Bytes are counted
    over the space-joined words plus one end byte, so an empty text has one byte. Counts for the top
    `frequent_words` tokens are broadcast. The remaining tokens are looked up with a join, which
    therefore has no hot keys.
    """
    candidates_df = model.token_counts.filter(
        col("count") >= model.train_tokens / _MAX_CANDIDATES
    )
    top_tokens = (
        candidates_df.orderBy(desc("count"), "token")
        .limit(frequent_words)
        .toArrow()
        .to_pydict()
    )
    frequent_counts_bc = documents_df.sparkSession.sparkContext.broadcast(
        dict(zip(top_tokens["token"], top_tokens["count"]))
    )
    table_bc, mixer = model.table, model.mixer

    def score_batch(texts: list[bytes]) -> list:
        normalized, *unigram_stats = zip(
            *(_lookup_frequent_words(text, frequent_counts_bc.value) for text in texts)
        )
        return [
            [len(text) + 1 for text in normalized],
            compute_code_lengths(normalized, table_bc.value, mixer),
            *unigram_stats,
        ]

    score_schema = "n_bytes long, bits double, n_tokens long, n_frequent long, frequent_sum double, rare array<binary>"
    scored_df = materialize(
        map_texts(
            documents_df.select("doc_id", "text"), score_batch, score_schema
        ).withColumn("row", monotonically_increasing_id())
    )
    # Cast to decimal so that the sum is deterministic regardless of row order.
    log_count = log10(col("count") + 0.5).cast("decimal(18, 15)")
    rare_stats_df = (
        scored_df.select("row", explode("rare").alias("token"))
        .join(broadcast_if_small(model.token_counts, at_most=1 << 20), "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log_count).cast("double").alias("rare_sum"),
        )
    )
    num_known = col("n_frequent") + coalesce("n_rare", lit(0))
    unigram_score = (
        col("frequent_sum")
        + coalesce("rare_sum", lit(0.0))
        + (col("n_tokens") - num_known) * math.log10(0.5)
        - col("n_tokens")
        * math.log10(model.train_tokens + 0.5 * (model.distinct_tokens + 1))
    )
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        num_known.alias("n_known"),
        unigram_score.alias("unigram_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_tokens(texts: list[bytes]) -> pa.Array:
    return pa.array(
        b" ".join(texts).lower().split() + [_END_TOKEN] * len(texts), pa.binary()
    )


def _extract_normalized_ngrams(texts: list[bytes]) -> pa.Array:
    return pa.array(
        extract_ngrams([b" ".join(text.lower().split()) for text in texts]).view(
            np.int64
        )
    )


def _lookup_frequent_words(
    text: bytes, frequent_counts: dict[bytes, int]
) -> tuple[bytes, int, int, float, list[bytes]]:
    """Return (normalized text, token count, frequent token count, sum of their log counts, rare tokens)."""
    tokens = [*text.lower().split(), _END_TOKEN]
    counts = np.fromiter(
        map(frequent_counts.get, tokens, repeat(0)), np.int64, len(tokens)
    )
    rare_tokens = list(compress(tokens, (counts == 0).tolist()))
    return (
        b" ".join(tokens[:-1]),
        len(tokens),
        len(tokens) - len(rare_tokens),
        np.log10(counts[counts > 0] + 0.5).sum(),
        rare_tokens,
    )


def _build_count_table(ngram_counts_df: DataFrame, num_slots: int) -> np.ndarray:
    """Count the zero and one bits per slot. Each task builds a partial table, and Spark sums them by page."""
    num_pages = math.ceil(2 * num_slots / _CELLS_PER_PAGE)

    def build_partial_table(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((num_pages, _CELLS_PER_PAGE), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _NGRAM_BATCH_SIZE):
                np.add.at(
                    cells.ravel(),
                    *compute_bit_counts(
                        *_ngram_counts_to_numpy(batch.slice(start, _NGRAM_BATCH_SIZE)),
                        num_slots,
                    ),
                )
        for page in np.flatnonzero(cells.any(axis=1)):
            yield pa.record_batch({"page": [page], "cells": [cells[page].tobytes()]})

    def sum_pages(partial_pages: pa.Table) -> pa.Table:
        cells = sum(
            np.frombuffer(page_cells.as_py(), np.int64)
            for page_cells in partial_pages["cells"]
        )
        return pa.table(
            {
                "page": partial_pages["page"][:1],
                "cells": [cells.astype(np.float32).tobytes()],
            }
        )

    schema = "page long, cells binary"
    num_partitions = min(
        ngram_counts_df.sparkSession.sparkContext.defaultParallelism, _MAX_TABLE_COPIES
    )
    pages_df = (
        ngram_counts_df.coalesce(num_partitions)
        .mapInArrow(build_partial_table, schema)
        .groupBy("page")
        .applyInArrow(sum_pages, schema)
    )
    table = np.zeros((num_pages, _CELLS_PER_PAGE), np.float32)
    for page, cells in pages_df.collect():
        table[page] = np.frombuffer(cells, np.float32)
    return table.reshape(-1, 2)[:num_slots]


def _train_averaged_mixer(ngram_counts_df: DataFrame, table_bc: Broadcast) -> Mixer:
    """Train a mixer online on each hash shard of the n-grams, in deterministic hash order, and average the parameters."""
    initial_mixer = init_mixer()
    if not (num_shards := math.ceil(ngram_counts_df.count() / _NGRAMS_PER_SHARD)):
        return initial_mixer

    def train_shard(shard: pa.Table) -> pa.Table:
        shuffled = shard.take(np.argsort(splitmix64(_ngram_counts_to_numpy(shard)[0])))
        params = np.concatenate(
            [
                array.ravel()
                for array in train_mixer(
                    *_ngram_counts_to_numpy(shuffled), table_bc.value
                )
            ]
        )
        return pa.table({"place": np.arange(len(params)), "value": params})

    avg_params_df = (
        ngram_counts_df.groupBy(pmod(xxhash64("gram"), lit(num_shards)))
        .applyInArrow(train_shard, "place long, value float")
        .groupBy("place")
        .agg(avg(col("value").cast("decimal(12, 8)")).cast("float").alias("value"))
    )
    weights, corrections = np.split(
        avg_params_df.toArrow().sort_by("place")["value"].to_numpy(),
        [initial_mixer.weights.size],
    )
    return Mixer(weights.reshape(initial_mixer.weights.shape), corrections)


def _ngram_counts_to_numpy(
    ngram_counts: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        ngram_counts["gram"].to_numpy().view(np.uint64),
        ngram_counts["count"].to_numpy(),
    )
