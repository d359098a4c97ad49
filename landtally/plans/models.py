"""Predictions learned from the cutting authorisations."""

import json
import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    from_json,
    get,
    lit,
    unwrap_udt,
    zip_with,
)

from landtally.functions import measures, rules
from landtally.functions.sql import clamp, double, named_struct
from landtally.operators.collapse import first_per_key
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.shapes import with_geometry
from landtally.sinks.tables import VersionedTable
from landtally.sources.datasets import HARVEST
from landtally.sources.schemas import HARVEST_AMEND
from landtally.sources.warehouse import Warehouse
from landtally.workspace import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# Cell sizes of the grids used for district voting. Cell boundaries do not align across levels, and
# the coarsest grid is a single cell, so every location receives some votes.
_VOTING_CELL_SIZES_M = (*(4000 * 1.6**level for level in range(10)), 1e300)

# Weight of each grid level relative to the next finer one.
_COARSER_GRID_WEIGHT = 0.7

_CATEGORICAL_FEATURES = ("file_type_code", "district_code")
_NUMERIC_FEATURES = ("size_class", "size_unknown", "term_years", "term_unknown")
_NUM_HASHED_FEATURES = 1 << 16

# Round coefficients because nondeterministic task completion order affects their last digits.
_COEFFICIENT_DECIMALS = 5


def _assign_voting_cells(points: DataFrame) -> DataFrame:
    cells = [
        named_struct(
            level=str(level),
            **{
                f"cell_{axis}": f"floor({axis} / {double(cell_size)} + 0.5D)"
                for axis in "xy"
            },
        )
        for level, cell_size in enumerate(_VOTING_CELL_SIZES_M)
    ]
    return points.selectExpr("* EXCEPT (x, y)", f"inline(array({', '.join(cells)}))")


def district_from_location(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Predict the district of harvest blocks that have none, and of a 20% holdout set.

    Training blocks vote in their cells on a multi-resolution grid. Smoothing down-weights cells with
    few votes, so a single mislabelled neighbour is outvoted. Holdout accuracy is logged and saved as
    metadata with the predictions.
    """
    blocks = Warehouse(spark, folder).features(
        [HARVEST], columns=["upper(district_code) AS actual_code"]
    )
    split_expr = "CASE WHEN actual_code IS NULL THEN 'missing' WHEN objectid % 5 = 0 THEN 'held_out' ELSE 'training' END"
    centre_exprs = {axis: measures.centre("geom", axis) for axis in "xy"}
    points = checkpoint(
        blocks.select(
            "objectid",
            "map_label",
            *named_columns(row_role=split_expr),
            "actual_code",
            *named_columns(**centre_exprs),
        )
    )

    cell_keys = ["level", "cell_x", "cell_y"]
    votes = (
        _assign_voting_cells(points.where("row_role = 'training'"))
        .groupBy(*cell_keys, *named_columns(code="actual_code"))
        .count()
    )
    smoothed_share = (
        f"count / (sum(count) OVER (PARTITION BY {', '.join(cell_keys)}) + 2)"
    )
    # Use integer weights so the total does not depend on summation order.
    weight_expr = (
        f"bigint(1e9 * power({_COARSER_GRID_WEIGHT}, level) * {smoothed_share})"
    )
    cell_weights = broadcast_if_small(
        votes.selectExpr(*cell_keys, "code", f"{weight_expr} AS weight")
    )

    block_columns = ["objectid", "map_label", "row_role", "actual_code"]
    predicted_codes, metrics = checkpoint_with_metrics(
        _assign_voting_cells(points.where("row_role != 'training'"))
        .join(cell_weights, cell_keys, "left")
        .groupBy(*block_columns, "code")
        .agg(*named_columns(weight="sum(weight)"))
        .groupBy(*block_columns)
        .agg(*named_columns(predicted_code="max_by(code, struct(weight, code))")),
        held_out_accuracy="avg(double(predicted_code = actual_code))",
    )
    log.info(
        "district model: accuracy on held-out blocks is %s",
        metrics["held_out_accuracy"],
    )
    predictions = with_columns(
        predicted_codes, predicted_region=rules.region("predicted_code")
    )
    return VersionedTable(spark, output or new_scratch_path(spark, "districts")).write(
        predictions, **metrics
    )


def _build_permit_features(warehouse: Warehouse, scored_from: str) -> DataFrame:
    """Build binned model features and the ``was_amended`` target from the first row of each issued permit."""
    columns = [
        "file_type_code",
        "upper(district_code) AS district_code",
        "issue_date",
        f"year({HARVEST.expiry}) - year(issue_date) AS term",
    ]
    blocks = with_columns(
        with_geometry(warehouse.feature_texts([HARVEST], columns=columns)),
        size=f"log2({measures.hectares('geom')})",
    )
    amended_permits = (
        warehouse.table(HARVEST_AMEND)
        .selectExpr(f"{rules.PERMIT_LABEL} AS map_label", "true AS amended")
        .distinct()
    )
    return (
        first_per_key(
            blocks.drop("dataset", "shape", "geom"), ["map_label"], "objectid"
        )
        .where("issue_date IS NOT NULL")
        .join(amended_permits, "map_label", "left")
        .select(
            "map_label",
            "objectid",
            *_CATEGORICAL_FEATURES,
            *named_columns(
                was_amended="amended IS NOT NULL",
                size_class=f"rint(2 * {clamp('coalesce(size, 0D)', '-8D', '12D')}) / 2",
                size_unknown="double(size IS NULL)",
                term_years=f"double({clamp('coalesce(term, 0)', '0', '10')})",
                term_unknown="double(term IS NULL)",
            ),
            (col("issue_date") >= lit(scored_from).cast("timestamp_ntz")).alias(
                "is_scored"
            ),
        )
    )


def _score_permits(permits: DataFrame) -> DataFrame:
    """Fit a logistic regression on permits issued before the cutoff and return the rest with a ``score``.

    Categories are one-hot encoded by feature hashing. Identical training rows are aggregated into one weighted row.
    """
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
    )
    train_df = with_columns(permits.where("NOT is_scored"), label="double(was_amended)")
    weighted_df = train_df.groupBy(
        *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES, "label"
    ).count()
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        hasher.transform(checkpoint(weighted_df))
    )
    *weights, intercept = np.round(
        np.append(model.coefficients.toArray(), model.intercept), _COEFFICIENT_DECIMALS
    )
    weights = from_json(lit(json.dumps(weights)), "array<double>")
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: get(weights, index) * value,
    )
    log_odds = aggregate(terms, lit(float(intercept)), lambda acc, term: acc + term)
    return hasher.transform(permits.where("is_scored")).withColumn(
        "score", 1 / (1 + exp(-log_odds))
    )


def amendment_likelihood(
    spark: SparkSession,
    folder: str,
    *,
    scored_from: str = "2024-09-01",
    output: str | None = None,
) -> DataFrame:
    """Predict the amendment probability of cutting permits issued since ``scored_from``, training on earlier ones.

    The ROC AUC of the scores is logged and saved as table metadata.
    """
    permits, metrics = checkpoint_with_metrics(
        _build_permit_features(Warehouse(spark, folder), scored_from),
        earlier="count_if(NOT is_scored)",
        amended="count_if(NOT is_scored AND was_amended)",
        has_both_outcomes="bool_or(is_scored AND was_amended) AND bool_or(is_scored AND NOT was_amended)",
    )
    if 0 < metrics["amended"] < metrics["earlier"]:
        scored_permits = _score_permits(permits)
    else:
        scored_permits = with_columns(
            permits.where("is_scored"),
            score=double((metrics["amended"] + 1) / (metrics["earlier"] + 2)),
        )
    scores = scored_permits.select("map_label", "objectid", "was_amended", "score")

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    roc_auc = (
        evaluator.evaluate(with_columns(scores, label="double(was_amended)"))
        if metrics["has_both_outcomes"]
        else None
    )
    log.info("amendment model: area under the ROC curve is %s", roc_auc)
    return VersionedTable(
        spark, output or new_scratch_path(spark, "amendment-scores")
    ).write(scores, area_under_roc=roc_auc)
