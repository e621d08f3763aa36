"""A word unigram model with add-one (Laplace) smoothing, used as a baseline for other scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import column
from layerflow.llm.arrays import words_and_end
from layerflow.llm.unit_scores import (
    Units,
    select_most_frequent,
    count_units,
    sum_scores,
)
from layerflow.operators.skew import join_salted

_TOKEN_UNITS = Units(words_and_end, "binary", slice_bytes=2**21)
_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramModel:
    """Token counts: words with A-Z lowercased, plus one end token per text (null means empty)."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame, text_column: str = "text") -> "UnigramModel":
        counts = count_units(docs, column(text_column), _TOKEN_UNITS)
        return cls(counts, *counts.selectExpr("nvl(sum(count), 0)", "count(*)").first())

    def _log10p(self) -> Column:
        return F.log10(F.expr("nvl(count, 0) + 1") / (self.tokens + self.distinct + 1))

    def _priced(self, units_df: DataFrame) -> DataFrame:
        joined_df = join_salted(units_df, self.counts, ["unit"], "left")
        return joined_df.withColumns(
            {"log10p": self._log10p(), "seen": F.col("count").isNotNull()}
        )

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        common_words: int = 2**19,
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` (seen in training) and ``log10p``."""
        short_words_df = self.counts.filter(F.length("unit") <= _MAX_COMMON_WORD_LENGTH)
        common_df = select_most_frequent(short_words_df, common_words).withColumn(
            "log10p", self._log10p()
        )
        return sum_scores(
            docs, id_column, text_column, _TOKEN_UNITS, common_df, self._priced
        ).select(
            column(id_column),
            F.col("n_units").alias("n_tokens"),
            F.expr("n_units - n_unseen").alias("n_known"),
            "log10p",
        )
