"""Near-duplicate detection by SimHash (Charikar, 2002) over word shingles."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import column
from layerflow.llm.components import find_component_roots
from layerflow.llm.hamming_join import find_hamming_edges
from layerflow.llm.rows import pack_rows, row_key
from layerflow.llm.workers import apply_text_kernel
from layerflow.operators.skew import join_lookup
from layerflow.storage import materialize


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as an unsigned, 16-digit lowercase hex string."""
    return F.format_string("%016x", fingerprint)


@dataclass(frozen=True)
class SimHash:
    """Groups documents whose fingerprints are within a Hamming distance of ``max_distance``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of all the text's
    shingles, including duplicates. Words are split on ASCII whitespace, with A-Z lowercased.
    A text shorter than ``shingle_words`` is a single shingle; a null or blank text has
    fingerprint zero and is matched like any other. Empty input gives an empty result, and
    other columns do not affect matching, regardless of their names.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    bit_partitions: int = 3
    id_column: str = "doc_id"
    text_column: str = "text"

    def _fingerprint(self, text: bytes) -> int:
        words = text.lower().split()
        shifted = [
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits = np.packbits(votes > len(hashes) // 2)
        return int.from_bytes(majority_bits.tobytes(), "little", signed=True)

    def _fingerprints(self, texts: pa.BinaryArray) -> pa.Array:
        return pa.array(map(self._fingerprint, texts.to_pylist()), pa.int64())

    def fingerprint(self, text: Column) -> Column:
        """Return the text's SimHash fingerprint as a signed 64-bit integer."""
        return apply_text_kernel(lambda: self._fingerprints, "long", text)

    @property
    def _key(self) -> Column:
        return row_key(self.id_column, column(self.text_column))

    def _rooted(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``code`` (fingerprint) and ``root`` (its group's minimum code).

        Exact duplicates, however many, collapse to a single code at the first shuffle.
        """
        code = self.fingerprint(column(self.text_column)).alias("code")
        codes_df = materialize(docs.select(self._key, code), "fingerprints")
        roots_df = find_component_roots(
            find_hamming_edges(codes_df, self.max_distance, self.bit_partitions)
        )
        joined_df = join_lookup(
            codes_df, roots_df.withColumnRenamed("node", "code"), ["code"], "left"
        )
        return joined_df.withColumn("root", F.coalesce("root", "code"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

        Duplicate rows are preserved. Null ids are matched but skipped when taking the minimum.
        """
        members_df = materialize(
            self._rooted(docs).select("key.id", "code", "root"), "groups"
        )
        stats_df = members_df.groupBy("root").agg(
            F.min("id").alias("least"), F.count("*").alias("size")
        )
        min_ids_df = materialize(stats_df.filter("size > 1").drop("size"), "leaders")
        return join_lookup(members_df, min_ids_df, ["root"], "left").select(
            F.col("id").alias(self.id_column),
            F.col("code").alias("fingerprint"),
            F.coalesce("least", "id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing the smallest id and preserving all columns.

        Null ids sort first.
        """
        min_keys_df = self._rooted(docs).groupBy("root").agg(F.min("key").alias("key"))
        # dropDuplicates and the join use the same key, so the texts are shuffled only once.
        packed_df = pack_rows(docs, self._key).dropDuplicates(["key"])
        return packed_df.join(min_keys_df, "key").select("row.*")
