"""Text likelihoods for language identification: naive Bayes on hashed letter trigrams."""

from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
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

UNDETERMINED = "und"
"""The ISO 639 code for text that matches no known language."""

_HASH_BITS = 16
_NOISE = 0.01
"""Smoothing weight: the fraction of each language's trigrams modelled as uniform noise."""

# Lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to zero.
_LETTER_LOOKUP = np.arange(256, dtype=np.uint32) * (np.arange(256) >= 0x80)
_LETTER_LOOKUP[list(ascii_letters.encode())] = list(ascii_letters.lower().encode())


def _hash_trigrams(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text offsets."""
    data, offsets = arrays.flatten_bytes(arrays.wrap_texts(texts, b" ", b" "))
    letters = _LETTER_LOOKUP.take(data)
    positions = np.flatnonzero(letters[1:-1] != 0)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]).take(positions)
    buckets = trigrams * np.uint32(arrays.GOLDEN_RATIO_64 >> np.uint64(32)) >> (
        32 - _HASH_BITS
    )
    return buckets.astype(np.intp), np.searchsorted(positions, offsets)


def _count_trigrams(batches: Batches) -> Batches:
    for batch in batches:
        labels = batch["label"].dictionary_encode()
        for label_index, label in enumerate(labels.dictionary):
            texts = as_bytes(batch["text"]).filter(
                labels.indices.to_numpy() == label_index
            )
            bucket_chunks = (
                _hash_trigrams(texts[chunk])[0] for chunk in slice_by_text_bytes(texts)
            )
            counts = sum(
                np.bincount(buckets, minlength=2**_HASH_BITS)
                for buckets in bucket_chunks
            )
            nonzero_buckets = np.flatnonzero(counts)
            columns = [
                pa.repeat(label, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, ["label", "bucket", "count"])


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram log-likelihood ratios against a uniform baseline (256 KiB per language)."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        label_column: str = "lang",
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 20_000,
    ) -> "LanguageProfiles":
        """Train on at most ``max_examples`` documents with a non-null id and label."""
        ids = column(id_column).alias("id")
        label = F.nullif(column(label_column).cast("string"), F.lit(UNDETERMINED))
        texts = docs.select(ids, column(text_column).alias("text"))
        examples = labelled_sample(
            texts, docs.select(ids, label.alias("label")), max_examples
        )
        partial_counts = map_batches(
            examples, _count_trigrams, "label string, bucket long, count long"
        )
        labels, buckets, sums = (
            partial_counts.groupBy("label", "bucket").sum("count").toArrow().columns
        )
        languages, language_indices = np.unique(labels.to_numpy(), return_inverse=True)
        counts = np.zeros((len(languages), 2**_HASH_BITS))
        counts[language_indices, buckets.to_numpy()] = sums.to_numpy()
        ratios = (1 - _NOISE) * 2**_HASH_BITS * counts / counts.sum(
            axis=1, keepdims=True
        ) + _NOISE
        return cls(tuple(languages), np.log(ratios).astype(np.float32))

    @property
    def classes(self) -> list[str]:
        return [*self.languages, UNDETERMINED]

    def _evidence(self, texts: pa.BinaryArray) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        letter_counts = np.diff(offsets)
        sums = np.zeros((len(texts), len(self.classes)))
        nonempty_rows = np.flatnonzero(letter_counts)
        for language_index, log_ratios in enumerate(self.log_ratios):
            sums[nonempty_rows, language_index] = np.add.reduceat(
                log_ratios.take(buckets), offsets[nonempty_rows]
            )
        # Each letter appears in three trigrams, so divide by 3 to count it only once.
        list_offsets = np.arange(len(texts) + 1) * len(self.classes)
        return arrays.make_struct_array(
            letters=letter_counts,
            log_ratios=arrays.make_list_array(list_offsets, sums.ravel() / 3),
        )

    def evidence(self, text: Column) -> Column:
        """Return a struct of the full text's ``letters`` count and per-class ``log_ratios``."""
        result_type = "struct<letters: long, log_ratios: array<double>>"
        return apply_text_kernel(
            lambda: self._evidence, result_type, text, slice_bytes=2**18
        )
