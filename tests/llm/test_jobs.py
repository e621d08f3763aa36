"""End-to-end tests for the corpus jobs and pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from layerflow.llm import jobs, jobs_sql
from layerflow.storage import materialize
from tests.llm import test_mixing, test_ppm, test_simhash
from tests.llm.corpus import load_reference_tokenizer, with_clashing_columns
from tests.support import assert_matches_sql, get_data_dir, sort_nulls_first, rows

TABLES = ("documents", "labels", "pages", "embeddings")
JOBS = [
    jobs.language_model_scores,
    jobs.languages,
    jobs.near_duplicate_groups,
    jobs.source_mix,
    jobs.quality_scores,
    jobs.token_stream,
    jobs.page_archive,
    jobs.bpe_digests,
    jobs.nearest_embeddings,
]


def to_sorted_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    return sort_nulls_first(
        zip(*table.select(columns or table.column_names).to_pydict().values())
    )


def sample(table_name: str, *columns: str) -> list[tuple]:
    return to_sorted_tuples(
        pq.read_table(f"{get_data_dir('sf0.01')}/{table_name}.parquet"), *columns
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_all(spark, job_fns, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(job_fns, pool.map(lambda job: job(spark, data_dir).toArrow(), job_fns))
        )


@pytest.fixture(scope="module")
def results(spark):
    return run_all(spark, JOBS, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def docs():
    return sample("documents", "doc_id", "text")


def test_page_archive_and_embedding_search_match_reference_sql(results):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(results[jobs.page_archive], data_dir, jobs_sql.ARCHIVED_PAGES)
    assert_matches_sql(
        results[jobs.nearest_embeddings], data_dir, jobs_sql.TOP_INNER_PRODUCTS
    )


def test_quality_classifier_accuracy_on_held_out_documents(results, docs):
    predictions = to_sorted_tuples(
        results[jobs.quality_scores], "doc_id", "held_out", "predicted"
    )
    labels = dict(sample("labels", "doc_id", "quality"))
    assert [row[:2] for row in predictions] == [
        (i, assign_fold(i, 5) == 0) for i, _ in docs
    ]
    assert (
        np.mean(
            [
                labels[i] == pred
                for i, held_out, pred in predictions
                if held_out and i in labels
            ]
        )
        > 0.96
    )


def test_language_id_accuracy_on_held_out_documents(results, docs):
    predictions = to_sorted_tuples(
        results[jobs.languages], "doc_id", "held_out", "language"
    )
    labels = dict(sample("documents", "doc_id", "lang"))
    assert len(predictions) == len(docs) + len(sample("pages", "page_id"))
    assert (
        np.mean(
            [
                labels[i] == pred
                for i, held_out, pred in predictions
                if held_out and i in labels
            ]
        )
        > 0.97
    )


def test_tokenization_jobs_match_reference_tokenizer(results, docs):
    reference = load_reference_tokenizer(jobs.TOKENIZER_FILE)
    expected_stream = []
    expected_digests = []
    offset = 0
    for doc_id, text in docs:
        ids = reference.encode(text).ids
        expected_stream.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected_digests.append(
            (doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
        )
    assert to_sorted_tuples(results[jobs.token_stream]) == expected_stream
    assert to_sorted_tuples(results[jobs.bpe_digests]) == expected_digests


def test_near_duplicate_groups_match_brute_force(results, docs):
    assert to_sorted_tuples(
        results[jobs.near_duplicate_groups]
    ) == test_simhash.expected_groups(docs)


def test_language_models_exclude_held_out_fold_from_training(results, docs):
    scores = results[jobs.language_model_scores]
    training_docs = [d for d in docs if assign_fold(d[0], 7) != 2]
    baseline = list(test_ppm.compute_baseline_scores(training_docs, docs))
    trie = test_ppm.build_reference_trie(training_docs, 4)
    actual = to_sorted_tuples(scores, "doc_id", "n_tokens", "n_known", "base_score")
    assert actual == test_ppm.approx_rows(baseline)
    assert scores["train_tokens"][0].as_py() == sum(
        n for i, n, *_ in baseline if assign_fold(i, 7) != 2
    )
    expected = [
        (i, assign_fold(i, 7) == 2, test_ppm.log10p(trie, text, 4))
        for i, text in docs[::25]
    ]
    assert to_sorted_tuples(scores, "doc_id", "held_out", "score")[
        ::25
    ] == test_ppm.approx_rows(expected)


def test_source_mix_meets_targets(spark, results):
    report = spark.createDataFrame(results[jobs.source_mix]).collect()
    test_mixing.assert_meets_targets(
        report, sample("documents", "doc_id", "text", "source")
    )


def test_jobs_and_pipeline_handle_empty_tables(spark, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert not any(
        map(len, run_all(spark, [corpus_pipeline.run, *JOBS], str(tmp_path)).values())
    )


def test_jobs_handle_nulls_duplicates_and_column_name_collisions(spark, tmp_path):
    for name in TABLES:
        table = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")[:40]
        null_row = pa.Table.from_pylist([{}], table.schema)
        edge_case_df = spark.createDataFrame(
            pa.concat_tables([table, table[:9], null_row])
        )
        with_clashing_columns(edge_case_df).coalesce(1).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    row_counts = {
        job: len(result) for job, result in run_all(spark, JOBS, str(tmp_path)).items()
    }
    count_overrides = {
        jobs.languages: 50 + 50,
        jobs.page_archive: 41,
        jobs.nearest_embeddings: 5,
    }
    assert row_counts == dict.fromkeys(JOBS, 50) | count_overrides


def test_each_pipeline_stage_produces_expected_output(spark, docs):
    data_dir = get_data_dir("sf0.01")
    labels = dict(sample("labels", "doc_id", "quality"))
    high_quality_texts = [text for doc_id, text in docs if labels.get(doc_id) == 1]
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, " ".join(high_quality_texts[:60])),
        *[(-3, " ".join(high_quality_texts[60:70]))] * 2,
    ]
    edge_case_df = spark.createDataFrame(
        [(*row, None, None, None) for row in edge_cases], source_df.schema
    )
    stage_dfs = [with_clashing_columns(source_df.union(edge_case_df.coalesce(1)))]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    known_language_ids, high_quality_ids, deduped_ids, mixed_ids, encoded_ids = (
        [i for (i,) in rows(df, "doc_id")] for df in stage_dfs[1:]
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert not {-1, -2} & set(known_language_ids) and len(
        known_language_ids
    ) > 0.98 * len(docs)
    assert (
        np.mean(
            [(doc_id in high_quality_ids) == label for doc_id, label in labels.items()]
        )
        > 0.97
    )
    groups = test_simhash.group_near_duplicates(rows(stage_dfs[2], "doc_id", "text"))
    assert Counter(deduped_ids) == Counter(
        sort_nulls_first(group)[0][0] for group in groups
    )
    assert {None, -3} <= set(deduped_ids) and len(deduped_ids) < len(high_quality_ids)
    assert set(mixed_ids) <= set(deduped_ids) and set(Counter(mixed_ids).values()) == {
        1,
        2,
    }
    assert encoded_ids == mixed_ids
