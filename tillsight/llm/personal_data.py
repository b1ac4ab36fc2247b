"""Finding personal data by its form, and then by the words around it.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around them are patterns, and patterns and identifiers form a graph in which each side vouches for
the other (Agichtein and Gravano, 2000). A pattern that reliably frames one kind of seed, such as
"call me on _", then reveals identifiers that no fixed rule knows. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import document_key, join_by_key, sanitize_text
from tillsight.llm.identifiers import KINDS, mentions
from tillsight.plans.evaluation import let
from tillsight.plans.joins import choose_join_strategy, lookup_join
from tillsight.plans.scratch import materialize, materialize_as_parquet


@dataclass(frozen=True)
class BootstrapConfig:
    """How boldly patterns are trusted.

    A pattern's confidence in a kind is the summed confidence of its identifiers of that kind, over
    the number of all its identifiers plus one. It needs `min_support` such identifiers, so neither
    a rare context nor one that frames every kind alike is trusted.
    """

    iterations: int = 3
    min_support: int = 4
    min_confidence: float = 0.6


def with_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end`, `is_base` and `confidence` of each finding.

    Positions count code points from 0, the end exclusive. Base spans are the well-formed ones; they
    are always reported, and those of different kinds may overlap. Discovered spans overlap no other
    span. Spans are ordered by kind, then start. `seeds` may give further examples as `kind` and
    `value`, also of new kinds such as account numbers.

    A null text is empty and has no spans. An identifier supports a pattern once, however often it
    or its row is repeated. All rows and other columns are kept.
    """
    keyed = documents.select(
        document_key().alias("doc_key"), sanitize_text().alias("text")
    )
    found = materialize_as_parquet(mentions(keyed), "mentions")
    base = found.filter(F.col("kind").isNotNull())
    known = base.select("kind", "value")
    if seeds is not None:
        known = known.union(seeds.select("kind", "value").dropna())
    identifiers = expand_seed_identifiers(_build_pattern_graph(found), known, bootstrap)

    others = found.filter(F.col("kind").isNull()).select(
        "doc_key", "start", "end", "value"
    )
    discovered = lookup_join(others, identifiers, "value").withColumn(
        "is_base", F.lit(False)
    )
    certain = base.withColumns({"is_base": F.lit(True), "confidence": F.lit(1.0)})
    spans = discovered.unionByName(certain.select(*discovered.columns))
    span = F.struct("kind", "start", "end", "is_base", "confidence").alias("span")
    rank = -F.array_position(F.lit(KINDS[::-1]), F.col("kind"))
    in_order = F.sort_array(F.collect_set(F.struct(rank, span)))["span"].alias("spans")
    by_document = materialize_as_parquet(
        spans.groupBy("doc_key").agg(in_order), "spans"
    )
    marked = join_by_key(documents, document_key(), by_document, "left")
    return marked.withColumn("spans", F.coalesce("spans", F.array()))


def expand_seed_identifiers(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The `kind` and `confidence` of each `value` that is a seed or follows from the seeds.

    `graph` has the distinct pairs of `pattern` and `value`. An identifier is as certain as its best
    pattern, so confidence falls with each step away from the seeds.
    """
    seeds = seeds.groupBy("value").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    known = seeds = materialize(seeds)
    sizes = (
        graph.groupBy("pattern").count().filter(F.col("count") >= bootstrap.min_support)
    )
    graph = materialize(lookup_join(graph, materialize(sizes), "pattern"))
    join = choose_join_strategy(graph.unionByName(seeds, allowMissingColumns=True))
    for _ in range(bootstrap.iterations):
        evidence = join(graph, known, "value", "inner").groupBy("pattern", "kind")
        scored = evidence.agg(
            F.count("*").alias("support"),
            F.round(F.sum("confidence") / (F.max("count") + 1), 9).alias("confidence"),
        )
        trusted = materialize(
            scored.filter(F.col("support") >= bootstrap.min_support)
            .filter(F.col("confidence") >= bootstrap.min_confidence)
            .drop("support")
        )
        if trusted.isEmpty():
            break
        offers = (
            join(graph, trusted, "pattern", "inner").select(*seeds.columns).union(seeds)
        )
        best = offers.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        known = materialize(best.select("value", "best.kind", "best.confidence"))
    return known


def masked_text() -> Column:
    """The text with a star for every character of its `spans`, so that positions stay valid."""
    covered = F.flatten(
        F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1))
    )

    def masked(characters: Column) -> Column:
        def placed(at: Column, character: Column) -> Column:
            return F.struct(at.alias("at"), character.alias("character"))

        visible = F.array_except(F.sequence(F.lit(0), F.size(characters) - 1), covered)
        shown = F.transform(visible, lambda at: placed(at, characters[at]))
        hidden = F.transform(
            F.array_distinct(covered), lambda at: placed(at, F.lit("*"))
        )
        return F.concat_ws("", F.sort_array(F.concat(shown, hidden))["character"])

    characters = F.regexp_extract_all(sanitize_text(), F.lit("(?s)."), 0)
    return F.when(F.size("spans") > 0, let(characters, masked)).otherwise(
        sanitize_text()
    )


def _build_pattern_graph(found: DataFrame) -> DataFrame:
    """Link each identifier to its one and two words before, two words after, and both sides."""
    before, after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0).alias(side)
        for side in ("before", "after")
    )
    far_left, left = (F.try_element_at("before", F.lit(place)) for place in (-2, -1))
    right, far_right = (F.try_element_at("after", F.lit(place)) for place in (1, 2))
    patterns = F.array(
        F.concat(left, F.lit(" _")),
        F.concat(far_left, F.lit(" "), left, F.lit(" _")),
        F.concat(left, F.lit(" _ "), right),
        F.concat(F.lit("_ "), right, F.lit(" "), far_right),
    )
    contexts = found.select("value", before, after)
    links = contexts.select(F.explode(patterns).alias("pattern"), "value")
    return materialize(links.dropna().distinct())
