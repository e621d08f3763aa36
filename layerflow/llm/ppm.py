"""Text scoring using prediction by partial matching (PPM) with escape method C (Moffat, 1990).

Each byte is predicted from its longest context seen in training. If it never followed that
context, the model escapes to the next shorter one, excluding the bytes already ruled out. Below
the empty context, it falls back to a uniform distribution over the remaining bytes.

The trie is a table with one row per context. Byte strings are encoded as integer keys with a
leading 1, so strings of different lengths never collide and a right shift drops the last byte.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.functions.columns import column
from layerflow.llm import arrays
from layerflow.llm.unit_scores import (
    Units,
    select_most_frequent,
    count_units,
    sum_scores,
)
from layerflow.operators.skew import join_salted
from layerflow.storage import materialize

BOUNDARY = b"\xff"
"""Start padding and end-of-text symbol. This byte never occurs in valid UTF-8."""


def _extract_ngrams(order: int, texts: pa.BinaryArray) -> pa.ListArray:
    """Pack each symbol of each text and its ``order`` preceding bytes into one integer."""
    normalised = pc.binary_join(arrays.words_and_end(texts), b" ")
    data, offsets = arrays.flatten_bytes(
        arrays.wrap_texts(normalised, BOUNDARY * order, BOUNDARY)
    )
    valid_mask = np.ones(len(data), bool)
    valid_mask[offsets[1:, None] - np.arange(1, order + 1)] = False
    ngrams = arrays.sliding_byte_windows(data, order + 1)[valid_mask].view(np.int64)
    return arrays.make_list_array(offsets - order * np.arange(len(offsets)), ngrams)


def _ngram_units(order: int) -> Units:
    return Units(partial(_extract_ngrams, order), "long", slice_bytes=2**20)


def _suffix_key(value: str, num_bytes: str) -> Column:
    """Return the key for the last ``num_bytes`` bytes of an integer."""
    return F.expr(
        f"{value} % shiftleft(1L, 8 * ({num_bytes})) + shiftleft(1L, 8 * ({num_bytes}))"
    )


def _explode_depths(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram to one row per ``depth``, with its ``edge`` (context and next symbol)."""
    exploded = ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumn("edge", _suffix_key("unit", "depth + 1"))


def _build_trie(ngrams: DataFrame, order: int) -> DataFrame:
    """Aggregate symbol ``counts``, their ``total`` and the ``excluded`` count per ``context``.

    ``excluded`` is the total count of the same symbols in the next shorter context, where an escape
    rules them out. After the first aggregation, no key has more than 256 rows.
    """
    edges = _explode_depths(ngrams, order).groupBy("depth", "edge")
    edges = edges.agg(F.sum("count").alias("count"))
    lower_order_count = F.sum("count").over(
        Window.partitionBy(_suffix_key("edge", "depth"))
    )
    nodes = edges.withColumn("shorter", lower_order_count).groupBy(
        F.shiftright("edge", 8).alias("context")
    )
    return nodes.agg(
        F.expr("map_from_entries(collect_list(struct(int(edge % 256), count)))").alias(
            "counts"
        ),
        F.sum("count").alias("total"),
        F.sum("shorter").alias("excluded"),
    )


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model backed by materialized tables.

    The full text is normalised to ASCII-lowercased words, each followed by one space, plus an end
    symbol. Null text is treated as empty. Duplicate rows are each counted, ids may be null, and
    other columns are ignored. A model trained on empty input scores 8 bits per symbol.
    """

    order: int
    grams: DataFrame
    trie: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, text_column: str = "text", order: int = 4
    ) -> "PpmModel":
        """Count every context of up to ``order`` bytes in all texts, without pruning."""
        if not 0 <= order <= 6:
            raise ConfigError("the order of a PPM model must be from 0 to 6")
        ngrams = count_units(docs, column(text_column), _ngram_units(order))
        return cls(order, ngrams, materialize(_build_trie(ngrams, order), "trie"))

    def prices(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``unit`` with its last byte's ``log10p`` and a ``seen`` flag."""
        steps = _explode_depths(ngrams.select("unit"), self.order)
        steps = steps.withColumn("context", F.shiftright("edge", 8))
        # Salt the join to handle skew: all n-grams share the same few short contexts.
        steps = join_salted(steps, self.trie, ["context"], "left").selectExpr(
            "unit",
            "depth",
            "counts[int(unit % 256)] AS count",
            "nvl2(counts, size(counts), 0) AS symbols",
            "nvl(total, 0) AS total",
            "nvl(excluded, 0) AS excluded",
        )
        longest_first = Window.partitionBy("unit").orderBy(F.desc("depth"))
        steps = steps.withColumns(
            {
                "reached": F.lag("count").over(longest_first).isNull(),
                "novel": F.col("symbols") - F.lag("symbols", 1, 0).over(longest_first),
                "mass": F.col("total") - F.lag("excluded", 1, 0).over(longest_first),
            }
        )
        # The escape count is the number of non-excluded symbols. If there are none, P(escape) = 1.
        context_term = "if(novel > 0, log10(nvl(count, novel) / (mass + novel)), 0)"
        uniform_term = "if(depth = 0 AND count IS NULL, -log10(256 - symbols), 0)"
        log10p = F.expr(f"sum({context_term} + {uniform_term})")
        seen = F.expr("every(count IS NOT NULL)")
        steps_by_unit = steps.filter("reached").groupBy("unit")
        return steps_by_unit.agg(log10p.alias("log10p"), seen.alias("seen"))

    def _priced(self, df: DataFrame) -> DataFrame:
        ngrams = materialize(df.select("unit").distinct(), "rare-grams")
        return join_salted(df, materialize(self.prices(ngrams), "prices"), ["unit"])

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        common_grams: int = 2**20,
    ) -> DataFrame:
        """Return each row's id, ``n_symbols``, ``n_escaped``, ``log10p`` and ``bits_per_symbol``.

        ``n_escaped`` counts the symbols that the longest context did not predict. Scores for the
        ``common_grams`` most frequent n-grams (16 bytes each) are broadcast; the rest are joined.
        """
        common_scores = self.prices(select_most_frequent(self.grams, common_grams))
        sums = sum_scores(
            docs,
            id_column,
            text_column,
            _ngram_units(self.order),
            common_scores,
            self._priced,
        )
        return sums.select(
            column(id_column),
            F.col("n_units").alias("n_symbols"),
            F.col("n_unseen").alias("n_escaped"),
            "log10p",
            (-F.col("log10p") * math.log2(10) / F.col("n_units")).alias(
                "bits_per_symbol"
            ),
        )
