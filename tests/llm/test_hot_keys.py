"""Tests that a hot key (a third of all rows) is spread across tasks, even without broadcast joins."""

import pytest

from layerflow.llm import components, mixing
from layerflow.llm.ppm import PpmModel
from layerflow.llm.unigram import UnigramModel
from layerflow.operators.skew import BROADCAST_LIMIT
from tests.llm.corpus import documents, generate_text
from tests.support import rows, get_task_row_counts

ROWS, TASKS = 3_000, 16
TRAINING_DOCS = [(1, generate_text(1, 50))]


@pytest.fixture
def skewed(spark, setting):
    """Return a skewed DataFrame of ``id`` and ``key``, where every third row has key 0."""
    setting(BROADCAST_LIMIT, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", TASKS)
    return spark.range(ROWS, numPartitions=TASKS).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def assert_balanced(df):
    row_counts = get_task_row_counts(df)
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 6


def test_pointer_jumping_is_balanced_for_giant_component(spark, skewed):
    inner_nodes_df = spark.range(2).selectExpr("id AS parent", "-1L AS above")
    result_df = components._jump_pointers(skewed.toDF("node", "parent"), inner_nodes_df)
    assert_balanced(result_df.filter("parent < node + 1"))
    assert rows(result_df) == [
        (n, -1 if n % 3 == 0 or n == 1 else n) for n in range(ROWS)
    ]


def test_unigram_scoring_is_balanced_for_frequent_unseen_word(spark, skewed):
    model = UnigramModel.train(documents(spark, TRAINING_DOCS))
    scored_df = model._priced(skewed.selectExpr("id", "binary(string(key)) AS unit"))
    assert_balanced(scored_df.filter("NOT seen"))


def test_ppm_scoring_is_balanced_for_frequent_unseen_ngram(spark, skewed):
    model = PpmModel.train(documents(spark, TRAINING_DOCS))
    assert_balanced(model._priced(skewed.toDF("id", "unit")).filter("NOT seen"))


def test_mixing_is_balanced_for_heavily_duplicated_row(skewed):
    docs_df = skewed.selectExpr(
        "nullif(key, 0) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    mix = mixing.plan_mix(docs_df, mixing.named_weights({"web": 1}))
    assert_balanced(mix._placed())
    assert rows(mix.documents()) == rows(docs_df)
