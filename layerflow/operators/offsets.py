"""Audit message offsets and detect redeliveries using bitmaps.

Offsets are nearly consecutive, so they are packed into 64-bit words before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.operators.skew import with_next_value

PARTITION_KEY = ["topic", "partition_no"]
BITMAP_SCHEMA = (
    "topic string, partition_no bigint, word bigint, bits bigint, copies bigint"
)


def build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Encode offset ``word * 64 + i`` as bit ``i`` of ``bits``; ``copies`` is the row count."""
    return messages.groupBy(
        *PARTITION_KEY, F.shiftright("offset_no", 6).alias("word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(offset_no & 63)))").alias("bits"),
        F.count("*").alias("copies"),
    )


def intersect_bitmaps(bitmaps: DataFrame, other_bitmaps: DataFrame) -> DataFrame:
    """Restrict ``bitmaps`` to the offsets also in ``other_bitmaps``, dropping empty words."""
    other_df = other_bitmaps.select(
        *PARTITION_KEY, "word", F.col("bits").alias("other_bits")
    )
    intersection = bitmaps.join(other_df, [*PARTITION_KEY, "word"]).withColumn(
        "bits", F.expr("bits & other_bits")
    )
    return intersection.filter("bits != 0").drop("other_bits")


def explode_offsets(bitmaps: DataFrame) -> DataFrame:
    """Explode bitmaps into one row per offset."""
    exploded = bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    set_bits = exploded.filter("getbit(bits, bit) = 1")
    return set_bits.selectExpr(*PARTITION_KEY, "word * 64 + bit AS offset_no")


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Summarize the offset range, redeliveries and gaps of each topic partition."""
    # In a word's binary representation, each run of zeros followed by a one is an internal gap.
    word_stats = (
        build_offset_bitmaps(messages)
        .withColumn("digits", F.bin("bits"))
        .selectExpr(
            *PARTITION_KEY,
            "copies",
            "bit_count(bits) AS messages",
            "word * 64 + (length(digits) - length(trim(TRAILING '0' FROM digits))) AS first",
            "word * 64 + (length(digits) - 1) AS last",
            "transform(regexp_extract_all(digits, '0++(?=1)', 0), z -> bigint(length(z))) AS gaps",
        )
    )
    all_gaps = F.expr(
        "filter(array_append(gaps, next_first - last - 1), gap -> gap > 0)"
    )
    return (
        with_next_value(word_stats, PARTITION_KEY, "first", "next_first")
        .withColumn("gaps", all_gaps)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("messages").alias("message_count"),
            F.expr("sum(copies - messages)").alias("redelivered_count"),
            F.expr("max(last) - min(first) - sum(messages) + 1").alias("missing_count"),
            F.sum(F.size("gaps")).alias("gap_count"),
            F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("longest_gap"),
        )
    )
