"""Language identification by Bayesian fusion of text, HTML metadata and URL host.

    P(language | page)  ~  P(text | language) * P(declared tag | language) * P(language | host)

The text likelihood comes from trained profiles. The other two factors are estimated from the corpus
itself, using each page's text-only probabilities as a soft vote. Host priors are smoothed
hierarchically: host towards domain, domain towards TLD, and TLD towards the corpus prior. The
estimates are leave-one-out, so a page's own text is not counted twice.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import column
from layerflow.llm.language_profiles import UNDETERMINED, LanguageProfiles
from layerflow.llm.rows import pack_rows, row_key
from layerflow.operators.skew import join_lookup
from layerflow.storage import materialize

# Country-code TLDs whose sites are mostly in one language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HOST_LEVELS = ("suffix", "domain", "host")


def _apply_hints(prior_column: str, hints: list[Column]) -> Column:
    """Shift half of the prior's probability mass to the first class whose hint is true, if any."""
    hint_position = F.array_position(F.array(*hints), True)
    adjusted_probs = [
        F.col(prior_column)[i] / 2 + (hint_position == i + 1).cast("int") / 2
        for i in range(len(hints))
    ]
    return F.when(hint_position > 0, F.array(*adjusted_probs)).otherwise(
        F.col(prior_column)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts the language of each row. ``smoothing`` is the prior's pseudocount, in pages.

    Methods take columns for the text and, optionally, the ``host`` (any dotted name or a source
    name) and the ``declared`` language tag. Null hosts and tags are ignored. Text that is null,
    has no letters or matches no known language is labelled ``und``, as is all text if the profiles
    were trained on no data. Ties are broken alphabetically by language. Duplicate rows each vote
    and each produce an output row. Ids may be null, other columns are ignored, and empty input
    returns an empty result.
    """

    profiles: LanguageProfiles
    min_confidence: float = 0.65
    smoothing: float = 10.0
    suffixes: Mapping[str, tuple[str, ...]] = field(
        default_factory=TLDS_BY_LANGUAGE.copy
    )

    def _by_class(self, sql_template: str) -> Column:
        """Build an array with one SQL expression per class, replacing ``{i}`` with its index."""
        expressions = ", ".join(
            sql_template.format(i=i) for i in range(len(self.profiles.classes))
        )
        return F.expr(f"array({expressions})")

    def _normalised(
        self, df: DataFrame, output_column: str, logits: Column
    ) -> DataFrame:
        """Add the softmax of ``logits`` as ``output_column``."""
        df = df.withColumn("logs", logits).withColumn("most", F.array_max("logs"))
        df = df.withColumn("odds", self._by_class("exp(logs[{i}] - most)"))
        df = df.withColumn(
            "total", F.expr("aggregate(odds, 0D, (sum, one) -> sum + one)")
        )
        df = df.withColumn(output_column, self._by_class("odds[{i}] / total"))
        return df.drop("logs", "most", "odds", "total")

    def _ballots(self, df: DataFrame) -> DataFrame:
        """Compute and materialize per-row ``votes`` from (key, host, declared, evidence)."""
        df = df.select("key", "host", "declared", "evidence.*")
        df = self._normalised(df, "votes", F.col("log_ratios"))
        df = df.withColumn("voters", F.expr("if(letters > 0, 1L, 0L)"))
        derived_columns = {
            "votes": self._by_class("votes[{i}] * voters"),
            "domain": F.substring_index("host", ".", -2),
            "suffix": F.substring_index("host", ".", -1),
        }
        return materialize(df.withColumns(derived_columns), "ballots")

    def _tally(self, votes: DataFrame, *keys: str) -> DataFrame:
        vote_sums = self._by_class("nvl(sum(votes[{i}]), 0)").alias("votes")
        return votes.groupBy(*keys).agg(
            F.expr("nvl(sum(voters), 0)").alias("voters"), vote_sums
        )

    def _smoothed(
        self, df: DataFrame, site_votes: DataFrame, group_column: str, prior_column: str
    ) -> DataFrame:
        """Update ``prior_column`` with the leave-one-out votes within each ``group_column``."""
        group_votes = self._tally(site_votes.dropna(subset=group_column), group_column)
        pseudocount = f"{self.smoothing}D"
        numerator = f"greatest(all_votes[{{i}}] - votes[{{i}}], 0) + {pseudocount} * {prior_column}[{{i}}]"
        smoothed = self._by_class(
            f"({numerator}) / (all_voters - voters + {pseudocount})"
        )
        updated_prior = F.when(F.col("all_voters").isNotNull(), smoothed).otherwise(
            F.col(prior_column)
        )
        joined = join_lookup(
            df,
            group_votes.toDF(group_column, "all_voters", "all_votes"),
            [group_column],
            "left",
        )
        return joined.withColumn(prior_column, updated_prior).drop(
            "all_votes", "all_voters"
        )

    def _decide(
        self, docs: DataFrame, key: Column, text: Column, host: Column, declared: Column
    ) -> DataFrame:
        classes = self.profiles.classes
        evidence = self.profiles.evidence(text).alias("evidence")
        metadata_columns = host.cast("string").alias("host"), declared.cast(
            "string"
        ).alias("declared")
        page_votes = self._ballots(
            docs.select(key.alias("key"), *metadata_columns, evidence)
        )
        site_votes = materialize(
            self._tally(page_votes, *_HOST_LEVELS, "declared"), "site-votes"
        )
        page_count, class_votes = self._tally(site_votes).first()
        corpus_prior = F.lit(
            [(votes + 1) / (page_count + len(classes)) for votes in class_votes]
        )

        tld_hints = [
            F.col("suffix").isin(*self.suffixes.get(name, ())) for name in classes
        ]
        tag_hints = [F.col("declared") == name for name in classes]
        priors = {
            "prior": _apply_hints("overall", tld_hints),
            "tagged": _apply_hints("overall", tag_hints),
        }
        df = page_votes.withColumn("overall", corpus_prior).withColumns(priors)
        for level in _HOST_LEVELS:
            df = self._smoothed(df, site_votes, level, "prior")
        df = self._smoothed(df, site_votes, "declared", "tagged")

        # By Bayes' rule, P(tag | language) is proportional to P(language | tag) / P(language).
        logits = self._by_class(
            "log_ratios[{i}] + ln(tagged[{i}] / overall[{i}]) + ln(prior[{i}])"
        )
        df = self._normalised(df, "posterior", logits)
        df = df.withColumn("best", F.array_max("posterior"))
        top_class = F.get(
            F.lit(classes), F.expr("int(array_position(posterior, best)) - 1")
        )
        has_letters = F.col("letters") > 0
        language = F.when(has_letters, top_class).otherwise(UNDETERMINED)
        return df.select(
            "key",
            language.alias("language"),
            F.when(has_letters, F.col("best")).otherwise(1.0).alias("confidence"),
            ((language != UNDETERMINED) & (F.col("best") >= self.min_confidence)).alias(
                "accepted"
            ),
        )

    def identify(
        self,
        docs: DataFrame,
        id_column: str,
        text: Column,
        host: Column | None = None,
        declared: Column | None = None,
    ) -> DataFrame:
        """Return the id, ``language``, ``confidence`` and ``accepted`` flag for each row.

        Each text is read once, in full, and is never shuffled.
        """
        predictions = self._decide(
            docs, column(id_column), text, F.lit(host), F.lit(declared)
        )
        return predictions.withColumnRenamed("key", id_column)

    def keep_accepted(
        self,
        docs: DataFrame,
        id_column: str,
        text: Column,
        host: Column | None = None,
        declared: Column | None = None,
    ) -> DataFrame:
        """Filter to rows confidently identified as a known language, preserving all columns."""
        input_columns = text, F.lit(host), F.lit(declared)
        key = row_key(id_column, *input_columns)
        # Materialize before filtering, or Catalyst would inline the whole expression in the filter.
        predictions = materialize(self._decide(docs, key, *input_columns), "languages")
        rejected = (
            predictions.filter("NOT accepted").select("key", "accepted").distinct()
        )
        # Avoid an anti join, which Spark 4.1 can fail to push through a union on this key.
        joined = join_lookup(pack_rows(docs, key), rejected, ["key"], "left")
        return joined.filter("accepted IS NULL").select("row.*")
