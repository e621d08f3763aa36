"""Tests for source mixing by weighted fair queueing, and the prefix sums and ID ranges it uses."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from layerflow.llm import mixing
from layerflow.llm.ranges import IdRanges, with_exclusive_prefix_sum
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    count_text_shuffles,
    split_words,
)
from tests.support import get_executed_plan, create_df, rows

CORPUS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 9 + ["B", "a", "a", "", "é", "😀", "￿", None]
_rng = random.Random(1)
CORPUS = [
    *(
        (100 + n, "w " * _rng.randint(1, 20), _rng.choice(SOURCES))
        for n in range(3_000)
    ),
    *((*doc, "odd") for doc in EDGE_CASE_DOCUMENTS),
    (50, None, "wordless"),
]


def compute_sizes_and_targets(docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if budget_per_weight * weights[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | {
                name: budget_per_weight * weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(report, docs):
    sizes, targets = compute_sizes_and_targets(docs)
    assert Counter(row[:2] for row in report) == Counter(
        (i, len(split_words(t))) for i, t, _ in docs
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    assert sum(row.taken for row in report) <= 1.5 * sizes.total()
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def plan(docs_df):
    weight_fn = mixing.repeating_weights([5, 2, 1])
    return mixing.plan_mix(docs_df, weight_fn, budget_share=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def mix(spark):
    return plan(documents(spark, CORPUS, CORPUS_SCHEMA))


def test_each_source_is_within_one_document_of_target(mix):
    report_df = mix.report()
    assert not any(
        operator in get_executed_plan(report_df)
        for operator in ("Python", "Arrow", "Cartesian")
    )
    assert_meets_targets(report_df.collect(), CORPUS)


def test_documents_are_ordered_by_virtual_finish_time(mix, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    mixed_df = mix.documents()
    words_per_source = Counter()
    finish_times = []
    _, targets = compute_sizes_and_targets(CORPUS)
    for row in mixed_df.collect():
        words_per_source[row.source] += len(split_words(row.text))
        finish_times += [words_per_source[row.source] / targets[row.source]] * bool(
            split_words(row.text)
        )
    assert (
        mixed_df.schema.names == mix.docs.schema.names
        and count_text_shuffles(mixed_df) == 2
    )
    assert finish_times == pytest.approx(sorted(finish_times))
    assert words_per_source == Counter(
        dict(rows(mix.schedule.groupBy("source").sum("size")))
    )


def test_schedule_is_independent_of_input_partitioning(spark, setting, mix):
    expected = rows(mix.schedule, "key.id", "position")
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    repartitioned_mix = plan(
        documents(spark, CORPUS[::-1], CORPUS_SCHEMA).repartition(5)
    )
    assert rows(repartitioned_mix.schedule, "key.id", "position") == expected


def test_unweighted_source_is_excluded_even_when_under_budget(spark):
    docs_df = documents(spark, [(1, "a b", None), (2, "c", "unnamed")], CORPUS_SCHEMA)
    mix = mixing.plan_mix(
        docs_df, mixing.named_weights({None: 1}), budget_share=9, max_epochs=3
    )
    assert rows(mix.report(), "doc_id", "target", "taken") == [(1, 6.0, 6), (2, 0.0, 0)]


def test_prefix_sum_splits_large_group_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_df = spark.range(4_000).selectExpr("id", "if(id < 10, 'few', NULL) AS name")
    result_df = with_exclusive_prefix_sum(
        input_df, "id", ["id"], "before", within=["name"]
    )
    _, prefix_sums, partition_ids = zip(
        *rows(result_df, "id", "before", F.spark_partition_id())
    )
    assert prefix_sums == (0, *accumulate(range(9)), 0, *accumulate(range(10, 3_999)))
    assert max(Counter(partition_ids).values()) < 1_000


def test_id_ranges_are_balanced_and_match_binary_search(spark):
    ids = [*(n**5 for n in range(-3_000, 3_000)), 2**63 - 1]
    ids_df = create_df(spark, zip([None, *ids]), "id long")
    ranges = IdRanges.of(ids_df, F.col("id"), 8)
    range_indices = [
        index for _, index in rows(ids_df, "id", ranges.number(F.col("id")))
    ]
    assert range_indices == [0, *(bisect_right(ranges.cuts, row_id) for row_id in ids)]
    assert (
        len(ranges) == 8 and max(Counter(range_indices).values()) < 1.5 * len(ids) / 8
    )
