"""Which proposed follows get accepted, judged from how the two accounts stand in the graph."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, exp, expr, lit

from arcwalk.operators.edges import (
    EDGE_KEY,
    distinct_edges,
    explode_link_endpoints,
    links,
)
from arcwalk.plans.joins import colocate, skew_join, lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize

_LOG = logging.getLogger(__name__)

# The ways in which a third account can sit between the user (src) and the proposed account (dst).
_COMMON_NEIGHBOR_CONDITIONS = {
    "paths_there": "src_leaves AND dst_enters",
    "paths_back": "src_enters AND dst_leaves",
    "both_follow": "src_leaves AND dst_leaves",
    "follow_both": "src_enters AND dst_enters",
}
_COUNT_FEATURES = (
    "src_in_degree",
    "src_out_degree",
    "dst_in_degree",
    "dst_out_degree",
    *_COMMON_NEIGHBOR_CONDITIONS,
)
_FLAG_FEATURES = (
    "follows",
    "followed_by",
    *(f"{name} > 0" for name in _COMMON_NEIGHBOR_CONDITIONS),
)


@dataclass(frozen=True)
class EvaluationMetrics:
    """How the model does on the held-out rows; the measures are None if there are none.

    ``baseline_error`` is the mean squared error of always predicting the training rows' acceptance rate.
    """

    held_out_rows: int
    area_under_roc: float | None
    mean_squared_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class Predictions:
    """``scores`` has ``suggestion_id`` and ``probability`` for every row that was not trained on."""

    scores: DataFrame
    quality: EvaluationMetrics


def predict_links(
    edges: DataFrame, suggestions: DataFrame, hold_out_every: int = 5
) -> Predictions:
    """Fit a logistic regression to the answered suggestions and score the others.

    A suggestion is answered if ``accepted`` is 0 or 1. Those with an id divisible by ``hold_out_every`` are held
    out: they are scored and measure the quality, but their answers influence no score.
    """
    proposed = suggestions.dropna(subset=EDGE_KEY).selectExpr(
        "suggestion_id",
        "src",
        "dst",
        "IF(accepted IN (0, 1), double(accepted), NULL) AS label",
        f"coalesce(accepted IN (0, 1), false) AND suggestion_id % {hold_out_every} <> 0 AS training",
    )
    described = lookup(proposed, build_pair_features(edges, proposed), EDGE_KEY)
    examples = materialize(
        described.drop("src", "dst"), rate=expr("avg(IF(training, label, NULL))")
    )
    rate = examples.metrics["rate"]
    baseline = 0.5 if rate is None else rate
    probability = (
        lit(baseline)
        if rate in (None, 0, 1)
        else _fit_logistic_regression(examples.frame.where("training"))
    )
    scores = materialize(
        examples.frame.where("NOT training").select(
            "suggestion_id", probability.alias("probability"), "label"
        ),
        held_out=F.count("label"),
        error=avg((col("probability") - col("label")) ** 2),
        baseline=avg((baseline - col("label")) ** 2),
    )
    quality = _evaluate_predictions(scores)
    _LOG.info("link prediction on held-out rows: %s", quality)
    return Predictions(scores.frame.drop("label"), quality)


def build_pair_features(edges: DataFrame, pairs: DataFrame) -> MaterializedTable:
    """``features`` of each distinct ``src`` and ``dst``: their degrees, the edges and the go-betweens of the two."""
    joined = materialize(links(edges).where("src <> dst"))
    around = SizedFrame(explode_link_endpoints(joined.frame), 2 * joined.rows)
    degrees = around.frame.groupBy("id").agg(
        count_if("enters").alias("in_degree"), count_if("leaves").alias("out_degree")
    )
    asked = materialize(
        with_ends(distinct_edges(pairs), materialize(degrees), "left").fillna(0)
    )
    direct = around.select(
        "id AS src", "other AS dst", "leaves AS follows", "enters AS followed_by"
    )
    complete = asked.frame.join(
        _count_common_neighbors(asked, around), EDGE_KEY, "left"
    ).join(direct.hinted, EDGE_KEY, "left")
    features = [f"log1p(coalesce({count}, 0))" for count in _COUNT_FEATURES] + [
        f"IF({flag}, 1D, 0D)" for flag in _FLAG_FEATURES
    ]
    return materialize(
        complete.select(*EDGE_KEY, array(*map(expr, features)).alias("features"))
    )


def _count_common_neighbors(pairs: SizedFrame, around: SizedFrame) -> DataFrame:
    """Count each kind among the neighbours of the pair's quieter end, so that a proposed hub costs nothing extra."""
    src_is_quieter = expr(
        "src_in_degree + src_out_degree <= dst_in_degree + dst_out_degree"
    )
    probes = pairs.frame.withColumn("at_src", src_is_quieter).selectExpr(
        *EDGE_KEY, "at_src", "IF(at_src, src, dst) AS id"
    )
    neighbors = skew_join(
        colocate(pairs.derive(probes), EDGE_KEY, around), around, ["id"]
    )
    at_other_end = neighbors.selectExpr(
        *EDGE_KEY,
        "at_src",
        "IF(at_src, dst, src) AS id",
        "other",
        "leaves AS quiet_leaves",
        "enters AS quiet_enters",
    )
    shared = lookup(at_other_end, around, ["id", "other"]).selectExpr(
        *EDGE_KEY,
        *(
            f"IF(at_src, quiet_{way}, {way}) AS src_{way}"
            for way in ("leaves", "enters")
        ),
        *(
            f"IF(at_src, {way}, quiet_{way}) AS dst_{way}"
            for way in ("leaves", "enters")
        ),
    )
    return shared.groupBy(*EDGE_KEY).agg(
        *(
            count_if(expr(how)).alias(name)
            for name, how in _COMMON_NEIGHBOR_CONDITIONS.items()
        )
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """The fitted probability as a built-in expression over ``features``."""
    vectors = training.select(array_to_vector("features").alias("features"), "label")
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(vectors)
    terms = (
        f"{weight!r}D * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-(expr(" + ".join(terms)) + model.intercept)))


def _evaluate_predictions(scores: MaterializedTable) -> EvaluationMetrics:
    measured = scores.metrics
    if not measured["held_out"]:
        return EvaluationMetrics(0, None, None, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    area = evaluator.evaluate(scores.frame.where("label IS NOT NULL"))
    return EvaluationMetrics(
        measured["held_out"], area, measured["error"], measured["baseline"]
    )
