"""Convert training artifacts to tables, and load and validate them for serving.

A segment model is either deployed, as plain tables in a data folder, or published by a training
job. Both use the same schemas.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.errors import TableError
from tillsight.operators.rfm import FEATURES
from tillsight.operators.scaling import Scaler
from tillsight.operators.scoring import SegmentModel
from tillsight.operators.similarity import Recommender
from tillsight.plans.concurrency import run_concurrently
from tillsight.schemas import create_small_dataframe
from tillsight.sources.published import PublishedTables
from tillsight.sources.tables import read_validated_parquet, read_model_rows, table_path

MODEL_PARTS = {
    "scaler": schemas.SCALER,
    "centres": schemas.CENTRES,
    "labels": schemas.LABELS,
}
ADVICE_TABLE = "segment_advice"


def build_model_tables(
    spark: SparkSession, model: SegmentModel
) -> dict[str, DataFrame]:
    """Build a model's scaler, centres and labels tables, to be published together."""
    rows = {
        "scaler": model.scaler.rows(),
        "centres": model.centres.items(),
        "labels": model.labels.items(),
    }
    return {
        part: create_small_dataframe(spark, rows[part], MODEL_PARTS[part]).coalesce(1)
        for part in rows
    }


def build_recommender_tables(recommender: Recommender) -> dict[str, DataFrame]:
    """Return the recommendations and catalog tables, to be published together."""
    return {"recommendations": recommender.lists, "catalog": recommender.catalog}


def deployed_model(
    spark: SparkSession, data_dir: str, parts: Sequence[str] = tuple(MODEL_PARTS)
) -> SegmentModel:
    """Load the model from a folder's `deployed_*` tables. Labels may be omitted from `parts`."""
    paths = {part: table_path(data_dir, f"deployed_{part}") for part in parts}
    return _read_model(spark, paths, "deployed_")


def deployed_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    """Load only the scaler of the deployed model."""
    name = "deployed_scaler"
    rows = read_model_rows(spark, table_path(data_dir, name), name, schemas.SCALER)
    return _parse_scaler(rows, name)


def published_model(tables: PublishedTables) -> SegmentModel:
    """Load the model published by a training job."""
    return _read_model(
        tables.spark, {part: tables.folders(part)[0] for part in MODEL_PARTS}, ""
    )


def load_model(spark: SparkSession, location: str) -> SegmentModel:
    """Load the published model at a location, or the deployed model if nothing is published."""
    tables = PublishedTables(spark, location)
    return (
        published_model(tables) if tables.version else deployed_model(spark, location)
    )


def with_advice(
    spark: SparkSession, model: SegmentModel, path: str | None
) -> SegmentModel:
    """Return the model with marketing advice from a table of `segment` and `advice`, if given."""
    if path is None:
        return model
    return replace(
        model, advice=dict(read_model_rows(spark, path, ADVICE_TABLE, schemas.ADVICE))
    )


def published_recommender(tables: PublishedTables) -> Recommender:
    """Load recommendations and catalog tables of any size, rejecting nulls and duplicate keys."""
    table_specs = [
        ("recommendations", schemas.RECOMMENDATIONS, ["item", "rank"]),
        ("catalog", schemas.CATALOG, ["description"]),
    ]
    loaders = [partial(_read_keyed_table, tables, *spec) for spec in table_specs]
    return Recommender(*run_concurrently(tables.spark, loaders))


def load_training_artifacts(
    tables: PublishedTables,
) -> tuple[SegmentModel, Recommender]:
    """Load all five tables of one training run, or raise a `TableError` naming the invalid one."""
    for name in (*MODEL_PARTS, "recommendations", "catalog"):
        if tables.written_in(name) != tables.written_in("scaler"):
            raise TableError(name, "is not from the same training run as the scaler")
    loaders = [partial(published_model, tables), partial(published_recommender, tables)]
    return tuple(run_concurrently(tables.spark, loaders))


def _read_keyed_table(
    tables: PublishedTables, name: str, columns: schemas.Columns, key: list[str]
) -> DataFrame:
    df = read_validated_parquet(tables.spark, tables.folders(name)[0], name, columns)
    has_null = F.greatest(*map(F.isnull, columns))
    counts = df.agg(F.count("*"), F.count_if(has_null), F.count_distinct(*key))
    n_rows, n_incomplete, n_keys = counts.first()
    if n_incomplete:
        raise TableError(name, "has null values")
    if n_keys < n_rows:
        raise TableError(name, f"repeats a value of {', '.join(key)}")
    return df


def _read_model(
    spark: SparkSession, paths: Mapping[str, str], prefix: str
) -> SegmentModel:
    loaders = [
        partial(read_model_rows, spark, path, prefix + part, MODEL_PARTS[part])
        for part, path in paths.items()
    ]
    rows = dict(zip(paths, run_concurrently(spark, loaders), strict=True))
    return SegmentModel(
        _parse_scaler(rows["scaler"], f"{prefix}scaler"),
        _parse_centres(rows["centres"], f"{prefix}centres"),
        dict(rows.get("labels", [])),
    )


def _parse_scaler(rows: list[Row], name: str) -> Scaler:
    if not {row.feature for row in rows} >= set(FEATURES):
        raise TableError(name, f"needs a row for each of {', '.join(FEATURES)}")
    if not all(math.isfinite(row.mean) and 0 < row.scale < math.inf for row in rows):
        raise TableError(name, "needs finite means and finite scales above 0")
    return Scaler.from_rows(rows)


def _parse_centres(rows: list[Row], name: str) -> dict[int, list[float]]:
    def is_valid_centre(centre: list) -> bool:
        is_finite = (value is not None and math.isfinite(value) for value in centre)
        return len(centre) == len(FEATURES) and all(is_finite)

    if not rows or not all(is_valid_centre(row.centre) for row in rows):
        raise TableError(name, f"needs centres of {len(FEATURES)} finite numbers each")
    return dict(sorted(rows))
