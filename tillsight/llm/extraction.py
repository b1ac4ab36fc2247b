"""Extract the main text of web pages using wrapper induction.

Pages from one host share a template, so aligning their DOM trees separates boilerplate from page
content. A small host is processed in one task. For a large host, distinct layouts are merged into
one template, slot statistics are aggregated over all pages, and the slot classifications are joined
back. Each page is parsed once, and no single task holds all the pages of a large host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.documents import small_arrow_batches, url_host, sanitize_text
from tillsight.llm.kernels.templates import CONSTANT_SHARE, step_sizes
from tillsight.llm.kernels.wrappers import (
    extend_template,
    extract_articles,
    fit_layouts,
    judge_host,
    outline_pages,
    read_articles,
)
from tillsight.plans.joins import choose_join_strategy, lookup_join
from tillsight.plans.scratch import materialize, materialize_as_parquet
from tillsight.plans.settings import set_to
from tillsight.plans.tasks import keyed_schema, repartition_by_keys

COHORT_PAGES = 48
COHORT_BYTES = 8 * 2**20

OUTLINE_SCHEMA = """
    content long, layout_id long, layout string,
    fillings array<struct<
        n_blocks long, chars long, link_chars long, has_headline boolean, has_prose boolean,
        texts array<struct<digest long, chars long, prose long, plain_prose long>>
    >>,
    tree string
"""
TEMPLATE_SCHEMA = "host string, template string, has_grown boolean"


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return one row per page with `page_id`, `url`, the article `text` and its `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. Menus, headers, footers, sidebars, notices, ads, forms,
    scripts and reader comments are removed.

    A null or empty page yields an empty string. If a page is the only one on its host, or its URL
    is null or has no host, only its own markup is used. Duplicate rows each get a result, but
    duplicate pages count once in the statistics. Other columns are ignored.

    `cohort_pages` is the approximate number of pages, or distinct layouts, aligned at a time. It
    only affects partitioning: every page is classified using host-wide templates and statistics.
    """
    html = sanitize_text("html").alias("html")
    fingerprint = F.xxhash64("page_id", "url", "html")
    host = F.coalesce(url_host(), F.concat(F.lit("#"), fingerprint)).alias("host")
    pages = pages.select("page_id", "url", html).select("*", host)

    load = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / COHORT_BYTES
    )
    hosts = pages.groupBy("host").agg(load.alias("load"))
    large_hosts = materialize(hosts.filter("load > 1").select("host"))
    join = choose_join_strategy(large_hosts)
    schema = keyed_schema(pages, ["page_id", "url"], "text string")
    small_host_pages = repartition_by_keys(
        join(pages, large_hosts, "host", "left_anti"), "host"
    )
    articles = small_host_pages.groupBy("host").applyInArrow(extract_articles, schema)
    if not large_hosts.isEmpty():
        classified = _with_slot_classifications(
            _parse_outlines(join(pages, large_hosts, "host", "left_semi")), cohort_pages
        )
        articles = articles.unionByName(classified.mapInArrow(read_articles, schema))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse pages and materialize them as Parquet, so aggregations can skip reading their text."""
    spark = pages.sparkSession
    keys = ["page_id", "url", "host"]
    schema = keyed_schema(pages, keys, OUTLINE_SCHEMA)
    with small_arrow_batches(spark), set_to(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ):
        return materialize_as_parquet(
            pages.select(*keys, "html").mapInArrow(outline_pages, schema), "outlines"
        )


def _with_slot_classifications(outlines: DataFrame, cohort_size: int) -> DataFrame:
    """Return each page's `tree` with the host's slot classifications (`verdicts`) for its layout."""
    slots, templates = _align(
        outlines.select("host", "layout_id", "layout"), cohort_size
    )
    slot_stats = _aggregate_slot_stats(
        outlines.select("host", "layout_id", "content", "fillings"), slots
    )
    hosts = templates.groupBy("host").cogroup(slot_stats.groupBy("host"))
    classifications = materialize(
        hosts.applyInArrow(judge_host, "host string, slot int, verdict string")
    )

    positions = slots.selectExpr(
        "host", "layout_id", "posexplode(slots) AS (place, slot)"
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "verdict")))["verdict"]
    as_json = F.concat(F.lit("["), F.array_join(ordered, ","), F.lit("]")).alias(
        "verdicts"
    )
    by_layout = (
        _join_by_host(positions, classifications, "slot")
        .groupBy("host", "layout_id")
        .agg(as_json)
    )
    trees = outlines.select("host", "layout_id", "page_id", "url", "tree")
    return _join_by_host(trees, materialize(by_layout), "layout_id").drop(
        "host", "layout_id"
    )


def _align(layouts: DataFrame, cohort_size: int) -> tuple[DataFrame, DataFrame]:
    """Align layouts to per-host templates, returning each layout's `slots` and the templates.

    Each iteration merges a host's largest unmatched layouts into its template, then matches all its
    layouts against that template, cohort by cohort. This repeats until every layout matches.
    """
    layouts = materialize(layouts.distinct())
    hosts = layouts.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_size).alias("n_cohorts")
    )
    with_counts = lookup_join(layouts, materialize(hosts), "host")
    partitioned = repartition_by_keys(
        with_counts.selectExpr("*", "pmod(layout_id, n_cohorts) cohort"),
        "host",
        "cohort",
    )
    cohorts = partitioned.groupBy("host", "cohort").agg(
        F.collect_list("layout").alias("layouts")
    )
    cohorts = materialize(cohorts)

    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(-F.length("layout"), "layout")
    )
    aligned = layouts.withColumn("slots", F.lit(None).cast("array<int>"))
    templates = layouts.selectExpr("host", "layout AS template").limit(0)
    batch_sizes = step_sizes()
    while not (unmatched := aligned.filter("slots IS NULL")).isEmpty():
        ranked = unmatched.select("host", "layout", rank.alias("rank"))
        current_templates = templates.selectExpr(
            "host", "template AS layout", "0 AS rank"
        )
        to_merge = repartition_by_keys(
            current_templates.union(ranked.filter(F.col("rank") <= next(batch_sizes))),
            "host",
        )
        templates = materialize(
            to_merge.groupBy("host").applyInArrow(extend_template, TEMPLATE_SCHEMA)
        )
        updated_templates = templates.filter("has_grown")
        unchanged = lookup_join(
            aligned, updated_templates.select("host"), "host", "left_anti"
        )
        realigned = lookup_join(cohorts, updated_templates, "host").mapInArrow(
            fit_layouts, aligned.schema
        )
        aligned = materialize(unchanged.union(realigned))
    return aligned.drop("layout"), templates


def _aggregate_slot_stats(pages: DataFrame, slots: DataFrame) -> DataFrame:
    """Aggregate the `SlotStats` fields per host and slot. Duplicate pages count once."""
    exploded = _join_by_host(pages, slots, "layout_id").selectExpr(
        "host", "content", "inline(arrays_zip(slots, fillings)) AS (slot, filling)"
    )
    deduplicated = exploded.groupBy("host", "slot", "content").agg(
        F.min("filling").alias("filling")
    )
    slot_contents = materialize_as_parquet(
        deduplicated.select("host", "slot", "filling.*"), "fillings"
    )
    totals = materialize(
        slot_contents.groupBy("host", "slot").agg(
            F.count("*").alias("n_pages"),
            *(F.sum(name).alias(name) for name in ("n_blocks", "chars", "link_chars")),
            *(F.max(name).alias(name) for name in ("has_headline", "has_prose")),
        )
    )

    size_cols = ["chars", "prose", "plain_prose"]
    texts = slot_contents.selectExpr("host", "slot", "inline(texts)").groupBy(
        "host", "slot", "digest"
    )
    texts = texts.agg(
        F.count("*").alias("n_pages"), *(F.sum(name).alias(name) for name in size_cols)
    )
    texts = _join_by_host(
        texts, totals.selectExpr("host", "slot", "n_pages AS n_filled"), "slot"
    )
    is_common = F.col("n_pages") >= CONSTANT_SHARE * F.col("n_filled")
    text_stats = texts.groupBy("host", "slot").agg(
        F.count("*").alias("n_texts"),
        F.sum("plain_prose").alias("plain_prose"),
        F.collect_list(
            F.when(is_common, F.struct("digest", "n_pages", *size_cols))
        ).alias("common"),
    )
    return totals.join(text_stats, ["host", "slot"], "left").fillna(
        0, ["n_texts", "plain_prose"]
    )


def _join_by_host(facts: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    key = F.struct("host", column)
    keyed = lookup.withColumn("key", key).drop("host", column)
    return lookup_join(facts.withColumn("key", key), keyed, "key").drop("key")
