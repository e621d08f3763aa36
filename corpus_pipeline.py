"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. All stages except the last preserve their input columns. Models are trained on the labelled
tables in ``sf_dir``. Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``,
so losing an executor recomputes at most part of one stage. Empty input produces empty output at
every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.jobs.workspace import source_table
from layerflow.llm import jobs
from layerflow.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a trained language. Drops null and empty text."""
    identifier = jobs.train_language_identifier(spark, sf_dir)
    return identifier.keep_accepted(docs, "doc_id", F.col("text"), host=F.col("source"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Duplicate rows are kept or dropped together."""
    score = jobs.train_quality_classifier(spark, sf_dir).score(F.col("text"))
    return docs.filter(score >= jobs.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return jobs.NEAR_DEDUP_SIMHASH.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each document is sampled zero, one or two times."""
    return jobs.build_training_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text."""
    return jobs.encode_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = source_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
