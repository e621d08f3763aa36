"""Tests for closed syncmers against a direct implementation of their definition."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from layerflow import ConfigError
from layerflow.llm.arrays import GOLDEN_RATIO_64
from layerflow.llm.syncmers import Syncmers
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)


def closed_syncmers(text, k=20, s=5):
    data = (text or "").encode()
    smer_hashes = [
        int.from_bytes(data[i : i + s]) * int(GOLDEN_RATIO_64) % 2**64 >> 32
        for i in range(len(data))
    ]
    windows = [(i, smer_hashes[i : i + k - s + 1]) for i in range(len(data) - k + 1)]
    return [
        (i, data[i : i + k]) for i, window in windows if min(window) in window[:: k - s]
    ] or [(0, data)]


@pytest.mark.parametrize(("k", "s"), [(20, 5), (9, 8)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, k, s):
    anchors_df = documents(spark, EDGE_CASE_DOCUMENTS).select(
        "text", Syncmers(k, s).anchors(F.col("text"))
    )
    kmer_hash_pairs = set()
    for text, anchors in anchors_df.collect():
        expected = closed_syncmers(text, k, s)
        assert [anchor.position for anchor in anchors] == [
            position for position, _ in expected
        ]
        assert all(b.position - a.position <= k - s for a, b in pairwise(anchors))
        if len(expected) > 1:
            kmer_hash_pairs |= {
                (kmer, anchor.hash) for (_, kmer), anchor in zip(expected, anchors)
            }
    assert (
        len(kmer_hash_pairs)
        == len(dict(kmer_hash_pairs))
        == len({kmer_hash for _, kmer_hash in kmer_hash_pairs})
    )


def test_similarity_is_jaccard_index_of_anchors(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(1, 99),
        generate_text(1, 200),
        "ab " * 100,
    ]
    pairs_df = documents(
        spark, [(a, b) for a in texts for b in texts], "a string, b string"
    )
    comparison_df = pairs_df.select(
        "a", "b", Syncmers().fingerprint(F.col("a"), other=F.col("b"))
    )
    for a, b, result in comparison_df.collect():
        kmers_a, kmers_b = (
            Counter(kmer for _, kmer in closed_syncmers(text)) for text in (a, b)
        )
        assert result.other.likeness == pytest.approx(
            (kmers_a & kmers_b).total() / (kmers_a | kmers_b).total()
        )
        assert (result.fingerprint == result.other.fingerprint) == (
            (a or "") == (b or "")
        )


def test_locates_moved_passage_in_both_texts(spark):
    passage = generate_text(1, 80)
    prefix_a = generate_text(2, 10, "xy z")
    prefix_b = generate_text(3, 40, "qq w")
    texts = prefix_a + passage, prefix_b + passage + "!"
    pair_df = documents(spark, [texts], "a string, b string")
    (result,) = pair_df.select(
        Syncmers().fingerprint(F.col("a"), moved=F.col("b"))
    ).first()
    ((start_a, start_b, length),) = result.moved.passages
    assert start_a - len(prefix_a) == start_b - len(prefix_b)
    assert len(passage) - 30 <= length <= len(passage)


def test_empty_input_yields_no_fingerprints(spark):
    assert (
        documents(spark, []).select(Syncmers().fingerprint(F.col("text"))).collect()
        == []
    )


def test_rejects_invalid_kmer_and_smer_lengths():
    with pytest.raises(ConfigError):
        Syncmers(k=8, s=8)
