"""Tests for PPM and its unigram baseline against sequential reference implementations."""

from collections import Counter, defaultdict
from math import log10

import pyarrow as pa
import pytest

from layerflow.llm import unit_scores
from layerflow.llm.arrays import words_and_end
from layerflow.llm.ppm import BOUNDARY, PpmModel
from layerflow.llm.unigram import UnigramModel
from layerflow.operators.skew import BROADCAST_LIMIT
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words
from tests.support import sort_nulls_first, rows

TRAINING_DOCS = [
    *((n, generate_text(n, 80, "ta ne ri so é")) for n in range(20)),
    (1, None),
    (2, "One two"),
]


def count_ngrams(text, order):
    data = (
        BOUNDARY * order
        + b"".join(word + b" " for word in split_words(text))
        + BOUNDARY
    )
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def build_reference_trie(docs, order):
    trie = defaultdict(Counter)
    for _, text in docs:
        for (context, symbol), count in count_ngrams(text, order).items():
            for start in range(order + 1):
                trie[context[start:]][symbol] += count
    return trie


def probability(trie, context, symbol):
    prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {s: n for s, n in trie[context[start:]].items() if s not in excluded}
        if counts:
            prob *= counts.get(symbol, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
        if symbol in counts:
            return prob
        excluded |= counts.keys()
    return prob / (256 - len(excluded))


def log10p(trie, text, order):
    return sum(
        n * log10(probability(trie, *ngram))
        for ngram, n in count_ngrams(text, order).items()
    )


def compute_baseline_scores(training_docs, docs):
    counts = Counter(
        token for _, text in training_docs for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            log10((n + 1) / smoothed_total) for n in token_counts
        )


def approx_rows(expected):
    return [
        (*exact_fields, pytest.approx(score))
        for *exact_fields, score in sort_nulls_first(expected)
    ]


def test_reference_probabilities_sum_to_one():
    trie = build_reference_trie(TRAINING_DOCS, 2)
    for context in (b"ta", b"?a", b"??"):
        assert sum(
            probability(trie, context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "common", "limit"), [(6, 200, 2**20), (1, 0, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, setting, order, common, limit
):
    setting(BROADCAST_LIMIT, limit)
    model = PpmModel.train(documents(spark, TRAINING_DOCS), order=order)
    trie = build_reference_trie(TRAINING_DOCS, order)
    scored_df = model.score(documents(spark, EDGE_CASE_DOCUMENTS), common_grams=common)
    expected = [
        (doc_id, log10p(trie, text, order)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert rows(scored_df, "doc_id", "log10p") == approx_rows(expected)


def test_unigram_baseline_uses_laplace_smoothing(spark):
    model = UnigramModel.train(documents(spark, TRAINING_DOCS))
    scored_df = model.score(documents(spark, EDGE_CASE_DOCUMENTS), common_words=20)
    assert rows(scored_df) == approx_rows(
        compute_baseline_scores(TRAINING_DOCS, EDGE_CASE_DOCUMENTS)
    )


def test_empty_training_set_yields_eight_bits_per_symbol(spark):
    scored_df = PpmModel.train(documents(spark, [])).score(
        documents(spark, [(1, "ab"), (2, None)])
    )
    assert rows(scored_df, "n_symbols", "bits_per_symbol") == approx_rows(
        [(1, 8), (4, 8)]
    )


def test_counts_are_preserved_when_task_buffer_overflows(monkeypatch):
    monkeypatch.setattr(unit_scores, "_COUNTS_PER_TASK", 30)
    texts = [text for _, text in TRAINING_DOCS]
    counts = Counter()
    units = unit_scores.Units(words_and_end, "binary", slice_bytes=500)
    for batch in unit_scores._count_partition(
        units, [pa.record_batch({"text": texts})]
    ):
        counts.update(dict(zip(*batch.to_pydict().values())))
    assert counts == Counter(
        word for text in texts for word in [*split_words(text), b""]
    )
