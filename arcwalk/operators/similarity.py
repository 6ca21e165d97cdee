"""Jaccard similarity between the neighbor sets of two vertices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, greatest, least, lit

from arcwalk.operators.degrees import degree_table
from arcwalk.operators.edges import simple_edges
from arcwalk.plans.joins import colocate, skew_join, lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, materialize

# Followers are bucketed into ordered classes: four per doubling of out-degree, each subdivided by hash.
_CLASSES_PER_DOUBLING = 4
_HASH_CLASSES = 64


def similar_accounts(
    edges: DataFrame, min_jaccard: float = 0.5, min_shared: int = 5
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` whose follower sets meet both the ``min_shared`` and ``min_jaccard`` thresholds.

    This is an exact set-similarity join using prefix filtering (Xiao et al., WWW 2008). With followers ordered by
    ascending out-degree, two sufficiently similar sets must share a member of their prefixes. A high-degree follower
    therefore does not generate a candidate for every pair of accounts it follows, but still counts in verification.
    """
    if not 0 < min_jaccard <= 1 or min_shared < 1:
        raise ValueError(
            "min_jaccard must lie in (0, 1] and min_shared must be positive"
        )
    graph = materialize(simple_edges(edges)).frame
    degree_class_sql = (
        f"floor({_CLASSES_PER_DOUBLING} * log2(src_out_degree)) * {_HASH_CLASSES}"
    )
    follows = materialize(
        with_ends(graph, materialize(degree_table(graph)))
        .where(col("dst_in_degree") >= min_shared)
        .selectExpr(
            "dst AS account",
            "dst_in_degree AS size",
            "src AS follower",
            f"{degree_class_sql} + pmod(xxhash64(src), {_HASH_CLASSES}) AS class",
        )
    )
    candidate_table = materialize(
        _generate_candidate_pairs(follows, min_jaccard, min_shared),
        checks=F.sum("smaller_size"),
    )
    account_followers = follows.select("account", "follower")
    candidates = colocate(
        candidate_table,
        ["smaller", "larger"],
        account_followers,
        work=candidate_table.metrics["checks"] or 0,
    )
    return (
        skew_join(
            candidates,
            account_followers.select("account AS smaller", "follower"),
            ["smaller"],
        )
        .join(
            account_followers.select("account AS larger", "follower").hinted,
            ["larger", "follower"],
            "semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_followers"))
        .selectExpr(
            "least(smaller, larger) AS id_a",
            "greatest(smaller, larger) AS id_b",
            "shared_followers",
            "shared_followers / (smaller_size + larger_size - shared_followers) AS jaccard",
        )
        .where(
            (col("shared_followers") >= min_shared) & (col("jaccard") >= min_jaccard)
        )
    )


def _generate_candidate_pairs(
    follows: SizedFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Return (``smaller``, ``larger``) account pairs whose follower sets pass the prefix and positional filters.

    ``remaining`` is the number of an account's followers in the current class or later. Counting by class bounds
    the rows per window partition, regardless of how many followers an account has.
    """

    def get_min_overlap(lower_bound: Column) -> Column:
        return greatest(ceil(lower_bound - 1e-9), lit(min_shared))

    suffix_window = Window.partitionBy("account").orderBy(desc("class"))
    class_counts = follows.frame.groupBy("account", "size", "class").count()
    class_counts = class_counts.withColumn(
        "remaining", F.sum("count").over(suffix_window)
    )
    prefix_classes = class_counts.where(
        col("remaining") >= get_min_overlap(min_jaccard * col("size"))
    ).drop("size", "count")
    prefixes = materialize(
        lookup(follows.frame, follows.derive(prefix_classes), ["account", "class"])
    )

    overlap_ratio = min_jaccard / (1 + min_jaccard)
    smaller = prefixes.where(
        col("remaining") >= get_min_overlap(2 * overlap_ratio * col("size"))
    ).select(
        "follower",
        "account AS smaller",
        "size AS smaller_size",
        "remaining AS smaller_remaining",
    )
    larger = prefixes.select(
        "follower",
        "account AS larger",
        "size AS larger_size",
        "remaining AS larger_remaining",
    )
    min_overlap = get_min_overlap(
        overlap_ratio * (col("smaller_size") + col("larger_size"))
    )
    return (
        skew_join(colocate(larger, ["larger"], smaller), smaller, ["follower"])
        .where(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .where(least("smaller_remaining", "larger_remaining") >= min_overlap)
        .select("smaller", "larger", "smaller_size", "larger_size")
        .distinct()
    )
