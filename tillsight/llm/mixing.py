"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its shuffled documents. A document's virtual finish time is the size of
its source's queue up to and including it, divided by the source's target. Sorted by that time,
every stretch of the mix holds the sources in their target proportions; it ends at the budget.

Only built-in functions are used. All sums run over ranges of a sort, so that neither a huge source
nor a huge number of sources lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import document_key, join_by_key, words
from tillsight.plans.joins import lookup_join
from tillsight.plans.ranking import with_running_totals
from tillsight.plans.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A planned mix: for each distinct row of the `documents`, the places it takes in it."""

    documents: DataFrame
    plan: DataFrame

    def report(self) -> DataFrame:
        """For each input row its `size`, its source's size and `target`, and what is `taken`."""
        rows = self.plan.withColumn("_row", F.explode(F.sequence(F.lit(1), "n_rows")))
        copies = F.size("mix_position").cast("long")
        return rows.select(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * copies).alias("taken"),
            copies.alias("copies"),
            "doc_key.source",
        )

    def mixed_documents(self, position: str = "mix_position") -> DataFrame:
        """Each document as often as it is taken. Sorting by `position` interleaves the sources."""
        places = self.plan.select("doc_key", F.col("mix_position").alias(position))
        taken = join_by_key(
            self.documents, _key(), places.filter(F.size(position) > 0), "inner"
        )
        return taken.withColumn(position, F.explode(position))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Share a `budget` among the values of `source` by weight, and fill each share.

    `weights` maps sources to weights, leaving out any other source; or it is a sequence that is
    dealt out in turn to the sources in code point order, null last. The budget defaults to the
    size of the corpus, and a document's `size` to its number of words. A target stops at
    `max_epochs` times its source's size, and the excess goes to the other sources by weight.

    A null source is a source. A document of size 0 or null is never taken. Rows equal in id, text
    and source all count, and are taken together. The result depends only on the rows and the seed.
    """
    size = F.greatest(F.size(words()) if size is None else size, F.lit(0)).cast("long")
    rows = documents.select(_key().alias("doc_key"), size.alias("size"))
    entries = rows.groupBy("doc_key").agg(
        F.max("size").alias("size"), F.count("*").alias("n_rows")
    )
    entries = materialize(
        entries.withColumns(
            {
                "queue": F.struct("doc_key.source"),
                "length": F.col("size") * F.col("n_rows"),
            }
        )
    )
    queues = _compute_source_stats(entries, weights)
    if budget is None:
        budget = queues.agg(F.sum("source_size")).first()[0] or 0
    entries = lookup_join(entries, _with_targets(queues, budget, max_epochs), "queue")

    served = with_running_totals(
        _compute_finish_times(entries, max_epochs, seed),
        ["finish", "doc_key"],
        end=F.col("length"),
    )
    starts = F.sort_array(F.collect_list(F.col("end") - F.col("length"))).alias(
        "mix_position"
    )
    places = served.filter(F.col("end") <= budget).groupBy("doc_key").agg(starts)
    plan = entries.join(places, "doc_key", "left").select(
        "doc_key",
        "n_rows",
        "size",
        "source_size",
        "target",
        F.coalesce("mix_position", F.array()).alias("mix_position"),
    )
    return Mix(documents, materialize(plan))


def _key() -> Column:
    return document_key(source=F.col("source"))


def _compute_source_stats(entries: DataFrame, weights: Weights) -> DataFrame:
    """Each source's size and weight, and the size of all sources `ahead` of it."""
    sizes = entries.groupBy("queue").agg(F.sum("length").alias("source_size"))
    source = F.col("queue.source")
    ranked = with_running_totals(
        sizes, [source.asc_nulls_last()], rank=F.lit(1), end=F.col("source_size")
    )
    if isinstance(weights, Mapping):
        named = [
            F.when(source.eqNullSafe(name), float(share))
            for name, share in weights.items()
        ]
        weight = F.coalesce(*named, F.lit(0.0))
    else:
        turn = ((F.col("rank") - 1) % len(weights)).cast("int")
        weight = F.lit([float(share) for share in weights])[turn]
    ahead = F.col("end") - F.col("source_size")
    return materialize(
        ranked.withColumns({"weight": weight, "ahead": ahead}).drop("end")
    )


def _with_targets(queues: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Water-filling: the target is `level * weight` or the source's limit, whichever is less.

    Sources reach their limits in the order of limit per weight. Each cut of that order into full
    and open sources implies a level, and the true one is the highest.
    """
    limit = F.col("source_size") * max_epochs
    wanted = queues.filter(F.col("weight") > 0)
    cuts = with_running_totals(
        wanted,
        [(limit / F.col("weight")).desc(), "rank"],
        open_weight=F.col("weight"),
        open_limits=limit,
    )
    full_limits = wanted.agg(F.sum(limit)).scalar() - F.col("open_limits")
    levels = cuts.select(((budget - full_limits) / F.col("open_weight")).alias("level"))
    level = levels.agg(F.max("level")).first()[0] or 0.0
    target = F.least(
        limit.cast("double"), F.greatest(level * F.col("weight"), F.lit(0.0))
    )
    return queues.withColumn("target", target)


def _compute_finish_times(entries: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """A row for each document in each pass over its source that the target reaches into."""
    shuffled = with_running_totals(
        entries.filter(F.col("length") > 0),
        ["rank", F.xxhash64(F.lit(seed), "doc_key"), "doc_key"],
        end=F.col("length"),
    ).filter(F.col("target") > 0)
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    )
    passes = shuffled.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    queued = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("ahead")
    return passes.select(
        "doc_key", "length", (queued / F.col("target")).alias("finish")
    )
