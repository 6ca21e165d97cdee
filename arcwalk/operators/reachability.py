"""Prune vertices that lie on no path between two others, using two searches shared by all queries.

If u reaches v, then every ancestor of u is an ancestor of v, and every descendant of v is a descendant of u. The
filter checks both conditions on a sample of witness vertices hashed into 64-bit masks (Su et al., "Reachability
Querying: Can It Be Even Faster?", 2017).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from arcwalk.functions.hashing import hash_vertex_id
from arcwalk.functions.rows import union_by_name
from arcwalk.operators.search import SourceBatches, search_forward_and_backward
from arcwalk.plans.joins import lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, materialize

_NUM_WITNESSES = 256


class ReachabilityFilter:
    """Reachability filter for a simple graph, with no false negatives. Witnesses are sampled from ``near.id``."""

    def __init__(self, graph: SizedFrame, near: DataFrame) -> None:
        witnesses = SourceBatches.sharing_bits(
            near.select("id")
            .distinct()
            .orderBy(hash_vertex_id("id"))
            .limit(_NUM_WITNESSES)
        )
        downstream, upstream = search_forward_and_backward(graph, witnesses)
        witness_masks = union_by_name(
            witnesses.table.frame.selectExpr("id", "bit AS above", "bit AS below"),
            downstream.arrivals.selectExpr("id", "mask AS above"),
            upstream.arrivals.selectExpr("id", "mask AS below"),
        )
        labels = witness_masks.groupBy("id").agg(
            bit_or("above").alias("above"), bit_or("below").alias("below")
        )
        self._marks = materialize(labels)

    def on_the_way(self, candidates: DataFrame) -> DataFrame:
        """Keep all rows whose ``id`` lies on a path from ``src`` to ``dst``. A few false positives may remain."""

        def may_reach(from_prefix: str, to_prefix: str) -> str:
            return f"{from_prefix}above & ~{to_prefix}above = 0 AND {to_prefix}below & ~{from_prefix}below = 0"

        labeled = lookup(
            with_ends(candidates, self._marks, "left"),
            self._marks,
            ["id"],
            "left",
            keys_from=candidates,
        )
        zero_filled = labeled.fillna(
            0, [name for name in labeled.columns if name not in candidates.columns]
        )
        return (
            zero_filled.where(may_reach("src_", ""))
            .where(may_reach("", "dst_"))
            .select(*candidates.columns)
        )
