"""Mixing sources to target weights by weighted fair queueing, in built-in functions only.

Each source is a queue of its documents, shuffled anew for every pass over it. A document's virtual
finish time is the source's words up to and including it, divided by the source's target. All
queues are merged by that time and cut off at the budget, so that every stretch of the mix holds
the sources in the proportions of their targets.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.functions.columns import column
from layerflow.llm.ranges import with_exclusive_prefix_sum
from layerflow.llm.rows import pack_rows, row_key
from layerflow.operators.skew import join_lookup, join_salted
from layerflow.session import shuffle_partitions
from layerflow.storage import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` to a table with one row per ``source`` and its ``source_size``."""

_REPEATS_PER_TASK = 512
"""How often one row may be repeated before its turns in the mix are shared among tasks."""


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Weights by source name. A source that is not named gets none."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """The weights of ``pattern`` in turn, for the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        counted = sources.selectExpr("*", "source IS NULL AS is_last", "1 AS one")
        ranked = with_exclusive_prefix_sum(
            counted, "one", ["is_last", "source"], "rank"
        )
        weight = F.get(F.lit(list(pattern)), (F.col("rank") % len(pattern)).cast("int"))
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """The level at which ``min(cap, level * weight)`` adds up to the budget, or fills every cap.

    What the full sources cannot take is shared again by the others, until no more fill up.
    """
    level = 0.0
    while True:
        is_full = F.col("cap") <= level * F.col("weight")
        taken, open_weight = sources.agg(
            F.sum(F.when(is_full, F.col("cap"))),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        raised = (budget - (taken or 0)) / open_weight if open_weight else level
        if raised <= level:
            return level
        level = raised


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    ``sizes`` has each input ``row`` with its ``key``, ``source`` and ``size``; ``targets`` each
    source's ``source_size``, ``weight`` and ``target``; and ``schedule`` a row for each time that a
    document is taken, with its ``epoch`` and its ``position``, the words before it in the mix.
    """

    docs: DataFrame
    key: Column
    id_column: str
    words: float
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """For each input row its id, ``size``, ``source_size``, ``target`` and words ``taken``."""
        takes = self.schedule.groupBy("row").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        rows = join_lookup(self.sizes, self.targets, ["source"]).join(
            takes, "row", "left"
        )
        return rows.select(
            F.col("key.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.expr("nvl(taken, 0)").alias("taken"),
            "source",
            "first_position",
        )

    def _placed(self) -> DataFrame:
        """Each turn of the schedule with its document in ``row``.

        Salting shuffles the texts once more, so the repeats of each row are counted first.
        """
        rows = pack_rows(self.docs, self.key).dropDuplicates(["key"])
        turns = self.schedule.select("key", "position", "size")
        flooding = (
            self.sizes.groupBy("key").count().filter(F.col("count") > _REPEATS_PER_TASK)
        )
        return (
            rows.join(turns, "key")
            if flooding.isEmpty()
            else join_salted(turns, rows, ["key"])
        )

    def documents(self) -> DataFrame:
        """The mixed documents with all their columns, repeats included, in the order of the mix.

        Rows that are equal in id, source and text stand in for each other.
        """
        tasks = shuffle_partitions(self.docs.sparkSession)
        stretch = F.least(
            F.floor(F.col("position") * (tasks / (self.words + 1))), F.lit(tasks - 1)
        )
        dealt = self._placed().repartitionById(tasks, stretch.cast("int"))
        return dealt.sortWithinPartitions("position", "size", "key").select("row.*")


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: float, seed: int
) -> DataFrame:
    rows = join_lookup(sizes, targets.filter("target > 0"), ["source"])
    epochs = F.expr("explode(sequence(0, int(ceil(target / source_size)) - 1))").alias(
        "epoch"
    )
    queued = rows.select("row", "key", "source", "size", "target", epochs)
    queued = queued.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    turn = ["epoch", "draw", "row"]
    queued = with_exclusive_prefix_sum(
        queued, "size", turn, "served", within=["source"]
    )
    finish = F.expr("(served + size) / target")
    # What starts beyond its source's target could only fill the gap that a long document leaves.
    due = (
        queued.filter("served < target")
        .withColumn("finish", finish)
        .drop("served", "target")
    )
    merged = with_exclusive_prefix_sum(
        due, "size", ["finish", "source", *turn], "position"
    )
    return merged.filter(F.col("position") + F.col("size") <= budget).drop("draw")


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Share ``budget_share`` times the corpus's words among its sources by weight.

    No target exceeds ``max_epochs`` times its source, and the excess goes to the others. Documents
    are taken whole, however long: each source ends within one document of its target, and the mix
    never exceeds the budget. A large source is sorted by many tasks, and planning shuffles no text.

    Null is a source like any other, and a null text has no words. Repeated rows are documents of
    their own. Ties in finish time go by source and then by the shuffled order, so reruns agree.
    Other columns play no part, and an empty table gives an empty mix.
    """
    if budget_share < 0 or not 0 < max_epochs < math.inf:
        raise ConfigError(
            "a mix needs a budget of at least 0 and a positive number of epochs"
        )
    source = column(source_column).cast("string")
    text = column(text_column)
    key = row_key(id_column, source, text)
    sizes = docs.select(key, source.alias("source"), word_count(text).alias("size"))
    sizes = materialize(
        sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
    )

    sources = weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    limits = {
        "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
        "cap": F.col("source_size") * float(max_epochs),
    }
    sources = materialize(sources.withColumns(limits), "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least("cap", _solve_words_per_weight(sources, budget) * F.col("weight"))
    targets = sources.withColumn("target", target).drop("cap")
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    return Mix(
        docs,
        key,
        id_column,
        words,
        sizes,
        targets,
        _build_schedule(sizes, targets, budget, seed),
    )
