"""PageRank by power iteration, run until a proven error bound is met.

Duplicate edges count once and self-loops are ignored. The score of dangling vertices (those without out-edges) is
redistributed according to the restart distribution, and the scores sum to 1.

The iteration is ``score = base + damping * inflow``, where ``base`` is a multiple of the restart weights. For any
multiple, the fixed point is proportional to the true scores, so a step needs no global aggregation. Steps run in
rounds; the error is measured and ``base`` is updated only between rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from arcwalk.functions.rows import unpivot_sql
from arcwalk.operators.edges import distinct_edges
from arcwalk.plans.adjacency import replace_state
from arcwalk.plans.blocks import Arrays, BlockGraph, Flow, figure
from arcwalk.plans.scratch import SizedFrame, materialize

# A multiple of 2 and 3, so that scores oscillating in short closed cycles are in the same phase after every round.
_STEPS_PER_ROUND = 6


def pagerank(
    edges: DataFrame, *, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each vertex's ``id`` and PageRank ``score``, with a relative error of at most ``tolerance``."""
    graph = materialize(distinct_edges(edges))
    initial_state = _compute_out_degrees(graph).withColumn("restart", lit(1.0))
    return _run_power_iteration(
        graph, initial_state, damping, tolerance, per_vertex=True
    )


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute PageRank restarting only at vertices whose ``id`` is in ``seeds``; return no rows if none match.

    The absolute errors sum to at most ``tolerance``. Vertices unreachable from the seeds score exactly 0.
    """
    graph = materialize(distinct_edges(edges))
    restart_weights = seeds.select("id").distinct().withColumn("restart", lit(1.0))
    initial_state = (
        _compute_out_degrees(graph)
        .join(restart_weights, "id", "left")
        .fillna({"restart": 0.0})
    )
    return _run_power_iteration(
        graph, initial_state, damping, tolerance, per_vertex=False
    )


def _compute_out_degrees(graph: SizedFrame) -> DataFrame:
    endpoints = graph.frame.selectExpr(
        unpivot_sql(id=("src", "dst"), leaves=("src <> dst", False))
    )
    return endpoints.groupBy("id").agg(count_if("leaves").alias("out_degree"))


def _run_power_iteration(
    graph: SizedFrame,
    initial_state: DataFrame,
    damping: float,
    tolerance: float,
    per_vertex: bool,
) -> DataFrame:
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    decay = damping**_STEPS_PER_ROUND
    vertices = materialize(initial_state, seeds=F.sum("restart"))
    if not (num_seeds := vertices.metrics["seeds"]):
        return vertices.frame.selectExpr("id", "restart AS score").limit(0)
    metrics = {name: F.sum(figure(name)) for name in ("mass", "stuck", "change")} | {
        "worst": F.max(figure("worst"))
    }

    def compute_contributions(state: Arrays) -> np.ndarray:
        return damping * state["flowing"] / np.maximum(state["out_degree"], 1)

    steps = [Flow(compute_contributions, np.add, _apply_inflow)] * (
        _STEPS_PER_ROUND - 1
    ) + [Flow(compute_contributions, np.add, _end_round)]
    with BlockGraph(graph.where("src <> dst"), vertices, width=48) as block_graph:
        state_table = materialize(
            block_graph.advance(
                block_graph.start, steps[1:], partial(_begin_round, base=1.0)
            ),
            **metrics,
        )
        for completed_rounds in count(1):
            base = (
                (1 - damping) * state_table.metrics["mass"]
                + damping * state_table.metrics["stuck"]
            ) / num_seeds
            # Apply power extrapolation once (Haveliwala et al., 2003) to cancel the slowest-decaying error term,
            # which is known to shrink by a factor of exactly ``decay`` per round.
            begin = partial(
                _begin_round, base=base, cancel=decay if completed_rounds == 2 else 0.0
            )
            steps[-1] = Flow(
                compute_contributions, np.add, partial(_end_round, begin=begin)
            )
            state_table = replace_state(
                state_table,
                block_graph.advance(
                    state_table.frame, steps, begin, finally_with=state_table.frame
                ),
                **metrics,
            )
            # All later changes form a geometric series, and normalizing to a sum of 1 can double the error.
            error_bound = (
                2
                * state_table.metrics["change"]
                / state_table.metrics["mass"]
                * decay
                / (1 - decay)
            )
            if (
                error_bound + (state_table.metrics["worst"] if per_vertex else 0)
                <= tolerance
            ):
                break
    scores = block_graph.rows(
        state_table.frame.union(block_graph.start),
        f"id {dict(initial_state.dtypes)['id']}, score DOUBLE",
    )
    return scores.select(
        "id", (col("score") / state_table.metrics["mass"]).alias("score")
    )


def _begin_round(state: Arrays, base: float, cancel: float = 0.0) -> Arrays:
    """Return the minimal state needed for a round, with the current scores in ``flowing``."""
    score = state.get("score", state["restart"])
    if cancel:
        score = np.maximum((score - cancel * state["before"]) / (1 - cancel), 0)
    return {
        "out_degree": state["out_degree"],
        "restart": state["restart"],
        "base": base,
        "flowing": score,
    }


def _apply_inflow(state: Arrays, inflow: np.ndarray) -> Arrays:
    return state | {"flowing": state["base"] * state["restart"] + inflow}


def _end_round(
    state: Arrays, inflow: np.ndarray, begin: Callable[[Arrays], Arrays] | None = None
) -> Arrays:
    """Apply the final inflow and compute convergence metrics against the round's initial scores from ``begin``."""
    score = _apply_inflow(state, inflow)["flowing"]
    previous_score, first_round_score = (
        (score, score) if begin is None else (begin(state)["flowing"], state["first"])
    )
    # If no score changes by more than a fraction of what one round produces from zero (``first``), that fraction
    # bounds every vertex's relative distance from the fixed point at the start of the round.
    delta = np.abs(score - previous_score)
    scale = state["base"] * state["restart"] * first_round_score
    return {
        "out_degree": state["out_degree"],
        "restart": state["restart"],
        "score": score,
        "before": previous_score,
        "first": first_round_score,
        "mass": score.sum(),
        "stuck": score[state["out_degree"] == 0].sum(),
        "change": delta.sum(),
        "worst": (delta[scale > 0] / scale[scale > 0]).max(initial=0),
    }
