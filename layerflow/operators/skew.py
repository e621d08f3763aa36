"""Skew-resistant scans, joins and window operations for large files and hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from layerflow.errors import ConfigError
from layerflow.functions.columns import column, columns
from layerflow.session import shuffle_partitions
from layerflow.storage import materialize

BROADCAST_LIMIT = "spark.layerflow.broadcastLimitBytes"
"""Session setting: maximum size in bytes of a lookup table to broadcast."""

PARSE_TASKS = "spark.layerflow.parseTasks"
"""Session setting: number of partitions to split archived JSON into before parsing."""

_DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a Parquet table of JSON strings only when :data:`PARSE_TASKS` is set.

    The shuffle is worthwhile when the table has far fewer row groups than the cluster has cores.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def _fits_broadcast(lookup_df: DataFrame, num_uses: int = 1) -> bool:
    limit = int(
        lookup_df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*columns(lookup_df.columns)))))
    return num_uses * (lookup_df.agg(size_bytes).first()[0] or 0) <= limit


def choose_join_hint(df: DataFrame, num_uses: int = 1) -> str:
    """Choose a broadcast or sort-merge join hint from the measured size of materialized data.

    Every action rebuilds its broadcasts, so all ``num_uses`` copies must fit the limit together.
    """
    return "broadcast" if _fits_broadcast(df, num_uses) else "merge"


def _with_join_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Pack the join keys of both sides into a ``_key`` struct for null-safe comparison."""
    join_key = F.struct(*columns(keys)).alias("_key")
    return df.select("*", join_key), lookup_df.select("*", join_key).drop(*keys)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the rows."""
    (df, lookup_df), num_partitions = _with_join_key(
        df, lookup_df, keys
    ), shuffle_partitions(df.sparkSession)
    # Keys beyond the limit hold less than one partition's share of the rows and need no salting.
    # The limit also keeps this table small enough to broadcast.
    hot_keys = df.groupBy("_key").count().orderBy(F.desc("count")).limit(num_partitions)
    salt_counts = hot_keys.selectExpr(
        "_key", f"ceil({num_partitions} * count / sum(count) OVER ()) AS _salts"
    )
    salts_df = F.broadcast(materialize(salt_counts, "salts"))

    def with_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.join(salts_df, "_key", "left").withColumn(
            "_salts", F.expr("nvl(_salts, 1)")
        )
        return joined_df.withColumn("_salt", F.expr(salt_expr)).drop("_salts")

    # Salt by partition ID: unlike a row hash it spreads out duplicate rows, and unlike a random
    # number it is stable across task retries.
    salted_df = with_salt(df, "spark_partition_id() % _salts")
    replicated_df = with_salt(lookup_df, "explode(sequence(0, _salts - 1))")
    return salted_df.join(replicated_df.hint("merge"), ["_key", "_salt"], how).drop(
        "_key", "_salt"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per key. The join is null-safe.

    The lookup is measured first and broadcast if it is small enough, which avoids shuffling ``df``.
    Otherwise both sides are shuffled, with hot keys salted across several partitions.
    ``how`` is inner, left, left_semi or left_anti.
    """
    if not _fits_broadcast(lookup_df):
        return join_salted(df, lookup_df, keys, how)
    df, lookup_df = _with_join_key(df, lookup_df, keys)
    return df.join(F.broadcast(lookup_df), "_key", how).drop("_key")


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two materialized tables of distinct rows on a key that may be skewed in both.

    Adaptive query execution detects skew by input size and misses keys with a huge output, so
    each key is salted in proportion to its share of the output. The key's larger side is split
    across the salts, and its smaller side is replicated to all of them.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    key_stats = tagged_keys.groupBy(key).agg(
        F.expr("double(count_if(is_left)) * count_if(NOT is_left)").alias("pairs"),
        F.expr("count_if(is_left) > count_if(NOT is_left)").alias("_deal_left"),
    )
    # As in join_salted, the limit only excludes keys that need no salting.
    hot_keys = (
        key_stats.filter("pairs > 0")
        .orderBy(F.desc("pairs"), key)
        .limit(num_partitions)
    )
    salt_count_expr = (
        f"int(ceil({num_partitions} * pairs / sum(pairs) OVER ())) AS _salts"
    )
    salts_df = F.broadcast(
        materialize(hot_keys.selectExpr(key, "_deal_left", salt_count_expr), "salts")
    )

    def with_salt(side_df: DataFrame, is_larger_side: Column) -> DataFrame:
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(*columns(side_df.columns)), num_salts).cast("int")
        salt = F.explode(
            F.when(is_larger_side, F.array(row_salt)).otherwise(
                F.sequence(F.lit(0), num_salts - 1)
            )
        )
        salted_df = side_df.join(salts_df, key, "left").select(
            *columns(side_df.columns), salt.alias("_salt")
        )
        return salted_df.repartition(num_partitions, key, "_salt")

    is_left_larger = F.col("_deal_left")
    return (
        with_salt(left, is_left_larger)
        .join(with_salt(right, ~is_left_larger), [key, "_salt"])
        .drop("_salt")
    )


def _range_bucket(name: str, data_type: DataType) -> Column:
    """Return an order-preserving bucket: timestamps by hour, dates by year, numbers by 65,536."""
    value = column(name)
    match data_type:
        case TimestampNTZType():
            return F.unix_date(value.cast("date")) * 24 + F.hour(value)
        case TimestampType():
            return F.floor(F.unix_seconds(value) / 3600)
        case DateType():
            return F.year(value)
        case IntegralType():
            return F.shiftright(value.cast("bigint"), 16)
        case FractionalType():
            return F.floor(value / 65536)
    raise ConfigError(
        f"{name} must be a time, a date or a number, not {data_type.simpleString()}"
    )


def with_next_value(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the key's next greater ``value_col``, or null for its last row.

    Values must be distinct within a key. A window partitioned by key alone would sort a hot key in
    one task, so ``lead`` is first computed within range buckets. Only the last row of each bucket
    then goes through a per-key window to get the first value of the next bucket.
    """
    bucket = _range_bucket(value_col, df.schema[value_col].dataType)
    bucket_window = Window.partitionBy(*columns(keys), "_stretch").orderBy(
        column(value_col)
    )
    key_window = Window.partitionBy(*columns(keys)).orderBy(column(value_col))
    bucketed_df = df.withColumn("_stretch", bucket).withColumns(
        {
            output_col: F.lead(column(value_col)).over(bucket_window),
            "_start": F.min(column(value_col)).over(bucket_window),
        }
    )
    interior_df = bucketed_df.filter(column(output_col).isNotNull())
    boundary_df = bucketed_df.filter(column(output_col).isNull()).withColumn(
        output_col, F.lead("_start").over(key_window)
    )
    return interior_df.unionByName(boundary_df).drop("_stretch", "_start")
