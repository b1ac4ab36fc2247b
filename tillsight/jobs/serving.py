"""Serving jobs. They depend on training only through stored tables and never refit a model.

Each job loads and validates its artifacts before reading requests, and raises `TableError` with
the name of any missing or malformed table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.errors import ConcurrentWriteError
from tillsight.functions.money import cast_to_double
from tillsight.operators.recommending import serve_recommendations
from tillsight.operators.rfm import (
    FEATURES,
    customer_features,
    filter_complete_customers,
)
from tillsight.operators.scaling import Z_COLUMNS
from tillsight.operators.scoring import (
    RESPONSE_COLUMNS,
    UNLABELLED,
    SegmentModel,
    lookup_text,
)
from tillsight.operators.similarity import Recommender
from tillsight.sources.folders import Folder
from tillsight.sources.models import (
    load_model,
    published_model,
    published_recommender,
    load_training_artifacts,
    with_advice,
)
from tillsight.sources.published import PublishedTables, publish
from tillsight.sources.tables import read_input


def predict_segments(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    advice: str | None = None,
) -> PublishedTables:
    """Publish `segment_answers` for a table of segment requests. String arguments are locations."""
    segment_model = with_advice(spark, load_model(spark, model), advice)
    return publish(
        output,
        {"segment_answers": _answer_segment_requests(spark, segment_model, requests)},
    )


def look_up_products(
    spark: SparkSession, lists: str, requests: str, output: str
) -> PublishedTables:
    """Publish `product_answers` for a table of product requests. String arguments are locations."""
    recommender = published_recommender(PublishedTables(spark, lists))
    return publish(
        output,
        {"product_answers": _answer_product_requests(spark, recommender, requests)},
    )


def serve(
    spark: SparkSession,
    trained: str,
    segment_requests: str,
    output: str,
    advice: str | None = None,
    product_requests: str | None = None,
) -> PublishedTables:
    """Serve requests from a single training run, after validating all five of its tables."""
    model, recommender = load_training_artifacts(PublishedTables(spark, trained))
    model = with_advice(spark, model, advice)
    responses = {
        "segment_answers": _answer_segment_requests(spark, model, segment_requests)
    }
    if product_requests:
        responses["product_answers"] = _answer_product_requests(
            spark, recommender, product_requests
        )
    return publish(output, responses)


def summarize_deployed_clusters(
    trained: PublishedTables, responses: PublishedTables, advice: str | None = None
) -> DataFrame:
    """Return the clusters from `train_best_model` with their advice and request counts."""
    model = with_advice(trained.spark, published_model(trained), advice)
    request_counts = responses.read("segment_answers").groupBy("cluster_id").count()
    clusters = trained.read("cluster_report").join(request_counts, "cluster_id", "left")
    return clusters.select(
        "cluster_id",
        "segment",
        lookup_text("cluster_id", model.advice_by_cluster()).alias("advice"),
        *Z_COLUMNS,
        "n_customers",
        *(f"avg_{feature}" for feature in FEATURES),
        "silhouette",
        F.coalesce("count", F.lit(0)).alias("n_requests"),
    )


def write_audiences(lines: DataFrame, model: SegmentModel, output: str) -> DataFrame:
    """Write the scored customers to `<output>/audiences`, partitioned by segment.

    The output is plain Parquet with only the latest completed run, so any campaign tool can read
    it. Each run is staged and then renamed into place; earlier runs are kept as `_superseded-<id>`.
    """
    scored = cast_to_double(
        model.score(filter_complete_customers(customer_features(lines))), "monetary"
    )
    scored = scored.withColumn("audience", F.coalesce("segment", F.lit(UNLABELLED)))
    folder = Folder(lines.sparkSession, output)
    run_id = uuid.uuid4().hex
    scored.write.parquet(f"{folder.location}/_staged-{run_id}", partitionBy="audience")
    if not folder.put_in_place(
        f"_staged-{run_id}", "audiences", f"_superseded-{run_id}"
    ):
        raise ConcurrentWriteError(f"another job is writing the audiences in {output}")
    return lines.sparkSession.read.schema(scored.schema).parquet(
        f"{folder.location}/audiences"
    )


def _answer_segment_requests(
    spark: SparkSession, model: SegmentModel, requests: str
) -> DataFrame:
    responses = model.answer(read_input(spark, requests, "segment_requests"))
    return responses.selectExpr("request_id", *RESPONSE_COLUMNS)


def _answer_product_requests(
    spark: SparkSession, recommender: Recommender, requests: str
) -> DataFrame:
    requests_df = read_input(spark, requests, "product_requests")
    return serve_recommendations(
        requests_df.select("request_id", "item").distinct(), recommender.lists
    )
