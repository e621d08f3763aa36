"""Schema-agnostic helpers for keying and sampling corpus rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import column


def row_key(id_column: str, *content: Column) -> Column:
    """Build a compact join ``key`` that identifies a document even with a null or duplicate id."""
    # Make both fields nullable to match the materialized schema. Otherwise, a join with stored keys
    # would cast this key and reshuffle rows that are already partitioned by it.
    nullable_id = F.when(column(id_column).isNotNull(), column(id_column))
    nullable_hash = F.try_add(F.xxhash64(*content), F.lit(0))
    return F.struct(nullable_id.alias("id"), nullable_hash.alias("hash")).alias("key")


def pack_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select the keys and pack all columns into a ``row`` struct to avoid name collisions."""
    return docs.select(*keys, F.struct("*").alias("row"))


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by smallest hash, independent of partitioning.

    Hashes above twice the expected threshold are filtered out first, so only about twice the
    sample size is shuffled.
    """
    row_hash = F.pmod(F.xxhash64(F.struct("*")), F.lit(2**53))
    candidates = df.filter(row_hash < 2**53 * 2 * max_rows / max(df.count(), 1))
    return (
        candidates.distinct()
        .withColumn("_draw", row_hash)
        .orderBy("_draw")
        .limit(max_rows)
        .drop("_draw")
    )


def labelled_sample(texts: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` (text, label) rows from ``texts`` (id, text) and ``labels`` (id, label).

    Null ids and labels are dropped, and each id is deduplicated to its minimum (text, label) pair.
    Labels are sampled before the join, so ``max_rows`` also bounds the broadcast size.
    """
    sampled_labels = F.broadcast(hash_sample(labels.dropna(), max_rows))
    example = F.min(F.struct("text", "label")).alias("example")
    return (
        texts.join(sampled_labels, "id").groupBy("id").agg(example).select("example.*")
    )
