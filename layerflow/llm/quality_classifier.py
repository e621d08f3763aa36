"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import column
from layerflow.llm import arrays
from layerflow.llm.rows import labelled_sample
from layerflow.llm.workers import (
    Batches,
    as_bytes,
    map_batches,
    apply_text_kernel,
    slice_by_text_bytes,
)
from layerflow.storage import checkpointed

# Classes: lowercase (including non-ASCII), uppercase and digits. Any other byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[[*ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_CLASSES[list(ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(digits.encode())] = ord("0")


class SparseRows(NamedTuple):
    """Feature vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _hash_words_and_shapes(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_ids = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    data, offsets = arrays.flatten_bytes(
        arrays.wrap_texts(encoded.dictionary, b" ", b" ")
    )
    shapes = (
        _BYTE_CLASSES[data[offsets[:-1] + 1]] * 256
        + _BYTE_CLASSES[data[offsets[1:] - 2]]
    )
    is_word = np.diff(offsets) > 2
    is_repeat = (np.diff(word_ids, prepend=-1) == 0) & is_word[word_ids]
    return hashes[word_ids], arrays.mix64(shapes[word_ids] * 2 + is_repeat)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word n-grams and word-shape n-grams into 2^bits feature buckets.

    A word's shape is the class of its first and last byte and whether it repeats the previous word.
    Shapes generalise to unseen words and languages. Each value is the square root of the bucket's
    relative frequency, so every vector has unit L2 norm. An extra bucket holds the intercept.
    """

    longest: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        return 2**self.bits + 1

    def __call__(self, texts: pa.BinaryArray) -> SparseRows:
        words = arrays.words_and_end(texts, lower=False)
        row_ids = arrays.segment_ids(np.diff(words.offsets))
        row_shift = self.bits + 1
        keys = [np.arange(len(texts)) << row_shift | 2**self.bits]
        for tokens in _hash_words_and_shapes(words.values):
            ngrams = tokens
            for lag in range(self.longest):
                if lag:
                    ngrams = arrays.mix64(ngrams[:-1]) + tokens[lag:]
                ngram_keys = row_ids[lag:] << row_shift | arrays.top_bits(
                    ngrams, self.bits
                )
                keys.append(ngram_keys[row_ids[lag:] == row_ids[: len(ngrams)]])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << row_shift)
        totals = np.add.reduceat(counts, offsets[:-1]) - 1
        values = np.sqrt(counts / np.repeat(totals, np.diff(offsets)))
        values[offsets[1:] - 1] = 1.0
        return SparseRows(offsets, keys & (2**row_shift - 1), values)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``.

    The state has two rows: the adjusted gradient sum and the sum of squared gradients, per bucket.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the state in place, one example at a time."""
        for (start, end), label in zip(pairwise(examples.offsets), labels):
            buckets = examples.buckets[start:end]
            values = examples.values[start:end]
            grad_sums, squared_sums = active_state = state.take(buckets, axis=1)
            weights = self.weights(active_state)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_squared_sums = squared_sums + gradient**2
            sigma = (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.alpha
            state[0][buckets], state[1][buckets] = (
                grad_sums + gradient - sigma * weights,
                new_squared_sums,
            )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model with one weight per bucket (2 MiB by default, regardless of corpus size)."""

    features: HashedNgrams
    weights: np.ndarray

    def _scores(self, texts: pa.BinaryArray) -> pa.Array:
        offsets, buckets, values = self.features(texts)
        return pa.array(
            _sigmoid(np.add.reduceat(self.weights[buckets] * values, offsets[:-1]))
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 based only on the full text, without a shuffle.

        Null text is scored as empty text, which contains only the end-of-text token.
        """
        return apply_text_kernel(lambda: self._scores, "double", text)


def _train_shard(
    features: HashedNgrams,
    optimizer: FtrlOptimizer,
    start: np.ndarray,
    batches: Batches,
) -> Batches:
    state = start.copy()
    for batch in batches:
        texts = as_bytes(batch["text"])
        labels = batch["label"].to_numpy()
        for chunk in slice_by_text_bytes(texts):
            optimizer.learn(state, features(texts[chunk]), labels[chunk])
    yield pa.record_batch({"state": [state.tobytes()]})


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    shards: int = 4,
    passes: int = 3,
    features: HashedNgrams = HashedNgrams(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityClassifier:
    """Fit a classifier on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    In each pass, ``shards`` tasks run FTRL on their partitions from the same initial state, and the
    resulting states are averaged. Examples are partitioned and ordered by text hash, so training is
    deterministic. Rows with a null id or label are skipped, ids are deduplicated, and other columns
    are ignored. With no training examples, every text scores 0.5.
    """
    ids = column(id_column).alias("id")
    label = column(label_column).cast("double")
    examples = labelled_sample(
        docs.select(ids, column(text_column).alias("text")),
        labels.filter(label.isin(0, 1)).select(ids, label.alias("label")),
        max_examples,
    )
    text_hash = F.xxhash64("text")
    partitioned = examples.repartitionById(
        shards, F.pmod(text_hash, F.lit(shards)).cast("int")
    )
    shuffled = checkpointed(partitioned.sortWithinPartitions(text_hash, "label"))
    state = np.zeros((2, features.size), np.float32)
    for _ in range(passes):
        train_fn = partial(_train_shard, features, optimizer, state)
        shard_results = map_batches(shuffled, train_fn, "state binary").collect()
        states = [
            np.frombuffer(row.state, state.dtype).reshape(state.shape)
            for row in shard_results
        ]
        state = np.mean(states or [state], axis=0)
    return QualityClassifier(features, optimizer.weights(state.astype(np.float64)))
