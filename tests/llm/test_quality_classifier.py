"""Tests for the quality classifier's FTRL updates, hashed features and held-out accuracy."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from layerflow.llm.quality_classifier import FtrlOptimizer, HashedNgrams, train
from layerflow.llm.workers import as_bytes
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def example(number):
    """Return a synthetic (text, label): prose, or one of three junk patterns for multiples of 3."""
    words = generate_text(number, 60).split()
    junk_texts = [
        " | ".join(words),
        " ".join(words[:1] * 60),
        "!! ".join(words).upper(),
    ]
    return (" ".join(words), 1) if number % 3 else (junk_texts[number // 3 % 3], 0)


def vectorize_texts(texts):
    offsets, buckets, values = HashedNgrams()(as_bytes(pa.array(texts, pa.string())))
    return [
        dict(zip(buckets[start:end], values[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]


def test_feature_vectors_are_normalized_and_independent_of_batch():
    for text, vector in zip(EDGE_CASE_TEXTS, vectorize_texts(EDGE_CASE_TEXTS)):
        assert [vector] == vectorize_texts([text])
        assert vector.pop(2**18) == 1 and math.hypot(
            *vector.values()
        ) == pytest.approx(1)
    assert (
        vectorize_texts(["a b c"])
        == vectorize_texts([" a\tb\nc "])
        != vectorize_texts(["b a c"])
    )


def test_ftrl_updates_match_reference():
    texts, labels = zip(*map(example, range(30)))
    ftrl = FtrlOptimizer()
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - ftrl.l1, 0), z[i])
        return -thresholded_z / (
            (ftrl.beta + grad_sq_sums[i] ** 0.5) / ftrl.alpha + ftrl.l2
        )

    for vector, label in zip(vectorize_texts(texts), labels):
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items())))
            - label
        )
        for i, x in vector.items():
            new_sq_sum = grad_sq_sums[i] + (error * x) ** 2
            z[i] += error * x - (
                new_sq_sum**0.5 - grad_sq_sums[i] ** 0.5
            ) / ftrl.alpha * compute_weight(i)
            grad_sq_sums[i] = new_sq_sum
    state = np.zeros((2, HashedNgrams().size))
    ftrl.learn(state, HashedNgrams()(as_bytes(pa.array(texts))), np.array(labels))
    assert ftrl.weights(state)[list(z)] == pytest.approx([compute_weight(i) for i in z])


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    examples = {number: example(number) for number in range(100, 400)}
    docs_df = documents(
        spark, [*((n, text) for n, (text, _) in examples.items()), *EDGE_CASE_DOCUMENTS]
    )
    training_labels = [(n, label) for n, (_, label) in examples.items() if n < 340]
    labels_df = documents(
        spark,
        [
            *training_labels,
            *training_labels[:9],
            (None, 1),
            (3, None),
            (0, 0),
            (999, 1),
        ],
        LABEL_SCHEMA,
    )
    model = train(docs_df, labels_df, max_examples=200)
    scored_rows = rows(docs_df.select("doc_id", model.score(F.col("text"))))
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.5) == examples[n][1] for n in range(340, 400))
    assert scores[0] == scores[1] == scores[2]
    retrained_model = train(
        docs_df.repartition(5), labels_df.repartition(2), max_examples=200
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_empty_training_set_yields_score_of_one_half(spark):
    score_col = train(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA), passes=1
    ).score(F.col("text"))
    assert rows(documents(spark, [(1, "a"), (2, None)]).select(score_col)) == [
        (0.5,),
        (0.5,),
    ]
