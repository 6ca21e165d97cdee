"""Cut vertices (articulation points), computed without a depth-first search (Tarjan and Vishkin, 1985).

The algorithm builds a BFS spanning forest and identifies each tree edge by its child vertex. Every non-tree edge forms
a cycle with the tree paths from its endpoints, so the tree edges on those paths are in the same biconnected component
(block). Removing a vertex leaves one connected component for each block that contains it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from arcwalk.functions.rows import union_by_name
from arcwalk.operators.components import weak_components
from arcwalk.operators.edges import (
    symmetrize_edges,
    drop_self_pairs,
    undirected_edges,
    vertices,
)
from arcwalk.operators.search import SourceBatches, search
from arcwalk.plans.adjacency import Adjacency, replace_state
from arcwalk.plans.blocks import Arrays, BlockGraph, Flow, figure
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.joins import lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize

_HOPS_PER_JOB = 3
# Switch from BFS to contraction after this many hops, because contraction needs fewer iterations on long chains.
_HOPS_BEFORE_CONTRACTION = 9


def cut_vertices(edges: DataFrame) -> DataFrame:
    """Return the ``id`` of each cut vertex and the number of ``pieces`` its removal splits its component into.

    ``cut_off`` is the number of vertices in all pieces except the largest. Edge direction is ignored.
    """
    graph = materialize(undirected_edges(edges))
    forest, non_tree_edges = _build_spanning_forest(graph)
    sizes, (groups, blocks) = run_concurrently(
        edges.sparkSession,
        lambda: _subtree_sizes(forest),
        lambda: _find_biconnected_blocks(non_tree_edges, forest),
    )
    enriched = forest.frame.join(sizes.select("id", "size").hinted, "id", "left").join(
        groups.hinted, "id", "left"
    )
    with_groups = materialize(
        enriched.fillna({"size": 1}).withColumn("group", coalesce("group", "id"))
    )
    with_blocks = lookup(with_groups.frame, blocks, ["group"], "left").withColumn(
        "block", coalesce("block", "group")
    )
    tree = replace_state(with_groups, with_blocks.drop("group"))

    parents = tree.select(
        "id AS parent", "block AS upper_block", "depth > 0 AS has_upper"
    )
    child_pieces = (
        lookup(tree.frame.where("depth > 0"), parents, ["parent"])
        .where("block <> upper_block")
        .groupBy("parent", "has_upper", "component_size", "block")
        .agg(F.sum("size").alias("size"))
    )
    num_pieces = expr("count(*) + int(has_upper) AS pieces")
    cut_off = expr("least(sum(size), component_size - 1 - max(size)) AS cut_off")
    splits = child_pieces.groupBy("parent", "has_upper", "component_size").agg(
        num_pieces, cut_off
    )
    return splits.where("pieces > 1").selectExpr("parent AS id", "pieces", "cut_off")


def _build_spanning_forest(
    graph: SizedFrame,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return a BFS forest (``id``, ``component_size``, ``depth``, ``parent``) and the non-tree edges.

    The forest has one root per component. A large graph is first searched from its highest-degree vertex, so
    connected components only need to be computed for the unreached vertices.
    """
    depth_dfs, oriented_dfs = [], []
    if graph.rows and not graph.fits_broadcast:
        depths, _ = _bfs_from_max_degree_vertex(graph)
        reached = depths.where("depth IS NOT NULL")
        oriented = materialize(
            _orient_edges_by_depth(graph, depths), others=count_if(isnull("rises"))
        )
        depth_dfs.append(
            reached.frame.selectExpr(
                "*", f"{depths.metrics['reached']}L AS component_size"
            )
        )
        oriented_dfs.append(oriented.frame.where("rises IS NOT NULL"))
        unreached_edges = oriented.frame.where("rises IS NULL").selectExpr(
            "id AS src", "other AS dst"
        )
        graph = SizedFrame(unreached_edges, oriented.metrics["others"])
    if graph.rows or not depth_dfs:
        remaining_depths = materialize(_compute_bfs_depths(graph))
        depth_dfs.append(remaining_depths.frame)
        oriented_dfs.append(
            materialize(_orient_edges_by_depth(graph, remaining_depths)).frame
        )
    edges = union_by_name(*oriented_dfs)
    parents = edges.where("rises").groupBy("id").agg(F.min("other").alias("parent"))
    forest = materialize(union_by_name(*depth_dfs).join(parents, "id", "left"))
    upward = lookup(
        edges.where("rises").drop("rises"), forest.select("id", "parent"), ["id"]
    ).where("other <> parent")
    return forest, materialize(
        union_by_name(upward, edges.where("NOT rises")).selectExpr(
            "id AS src", "other AS dst"
        )
    )


def _compute_bfs_depths(graph: SizedFrame) -> DataFrame:
    """Return ``id``, ``component_size`` and the BFS ``depth`` from the smallest id in each component."""
    members = materialize(weak_components(graph.frame))
    bfs_result = search(
        symmetrize_edges(graph),
        SourceBatches.sharing_bits(members.frame.where("id = component")),
    )
    aggs = expr("max(component_size) AS component_size"), expr(
        "nvl(max(distance), 0) AS depth"
    )
    return union_by_name(members.frame, bfs_result.arrivals).groupBy("id").agg(*aggs)


def _orient_edges_by_depth(graph: SizedFrame, depths: SizedFrame) -> DataFrame:
    """Orient each edge from its deeper endpoint ``id`` to ``other``.

    ``rises`` is true if the endpoints' depths differ, and null if they have no depth.
    """
    return with_ends(graph.frame, depths.select("id", "depth")).selectExpr(
        "IF(src_depth < dst_depth, dst, src) AS id",
        "IF(src_depth < dst_depth, src, dst) AS other",
        "src_depth <> dst_depth AS rises",
    )


def _bfs_from_max_degree_vertex(
    graph: SizedFrame, max_hops: int | None = None
) -> tuple[MaterializedTable, object]:
    """Run BFS from the highest-degree vertex; return the ``depth`` of each ``id`` (null if unreached) and the root."""
    endpoints = graph.frame.selectExpr("explode(array(src, dst)) AS id")
    degrees = materialize(
        endpoints.groupBy("id").count(), busiest=max_by("id", struct("count", "id"))
    )
    root = degrees.metrics["busiest"]
    initial = degrees.frame.select(
        "id", when(col("id") == lit(root), 0).otherwise(-1).alias("depth")
    )
    hop_flows = [
        Flow(_frontier, np.maximum, lambda state, met: state | {"met": met}),
        Flow(_frontier, np.maximum, _advance_bfs, backward=True),
    ]
    with BlockGraph(graph, degrees.derive(initial), width=16) as blocks:
        stored, state, hops = None, blocks.start, 0
        while stored is None or (
            stored.metrics["found"] and (max_hops is None or hops < max_hops)
        ):
            next_state = blocks.advance(state, hop_flows * _HOPS_PER_JOB, _drop_ids)
            stored = replace_state(stored, next_state, found=F.sum(figure("found")))
            state, hops = stored.frame, hops + _HOPS_PER_JOB
    depths = blocks.rows(
        state.union(blocks.load(degrees.frame.select("id"))),
        initial.schema.toNullable().toDDL(),
    )
    return (
        replace_state(
            stored,
            depths.selectExpr("id", "nullif(depth, -1) AS depth"),
            reached=count("depth"),
        ),
        root,
    )


def _drop_ids(state: Arrays) -> Arrays:
    return {"depth": state["depth"], "hops": state.get("hops", 0)}


def _frontier(state: Arrays) -> np.ndarray:
    return (state["depth"] == state["hops"]).astype(np.uint8)


def _advance_bfs(state: Arrays, met: np.ndarray) -> Arrays:
    discovered = ((met | state["met"]) > 0) & (state["depth"] < 0)
    hops = int(state["hops"]) + 1
    return {
        "depth": np.where(discovered, hops, state["depth"]),
        "hops": hops,
        "found": discovered.sum(),
    }


def _subtree_sizes(forest: SizedFrame) -> MaterializedTable:
    """Return the subtree ``size`` of each non-leaf ``id``."""
    up_edges = forest.where("depth > 0").select("id AS src", "parent AS dst")
    parents = materialize(
        up_edges.frame.groupBy(col("dst").alias("id")).agg(count("*").alias("rising"))
    )
    with Adjacency.of(
        materialize(
            up_edges.frame.join(parents.select("id AS src").hinted, "src", "semi")
        )
    ) as tree:

        def roll_up(state: DataFrame) -> DataFrame:
            sums = expr("sum(IF(moved, rising, size)) AS size"), expr(
                "sum(IF(moved, rising, 0)) AS rising"
            )
            return tree.spread(state, "rising > 0").groupBy("id").agg(*sums)

        return tree.converge(
            parents.frame.selectExpr("id", "1 + rising AS size", "rising"),
            roll_up,
            "rising > 0",
        )


def _group_by_non_tree_edges(non_tree_edges: SizedFrame) -> DataFrame:
    """Return the connected components of the non-tree edges as ``id`` and ``group`` (a representative member)."""
    if non_tree_edges.fits_broadcast or not non_tree_edges.rows:
        return weak_components(non_tree_edges.frame).selectExpr(
            "id", "component AS group"
        )
    depths, root = _bfs_from_max_degree_vertex(non_tree_edges, _HOPS_BEFORE_CONTRACTION)
    unreached = SizedFrame(
        depths.frame.where("depth IS NULL"), depths.rows - depths.metrics["reached"]
    )
    endpoints = (
        when(col(f"{end}_far"), col(end)).otherwise(lit(root)).alias(end)
        for end in ("src", "dst")
    )
    contracted = with_ends(
        non_tree_edges.frame, unreached.select("id", "true AS far"), "left"
    ).select(*endpoints)
    members = weak_components(
        materialize(drop_self_pairs(contracted)).frame
    ).selectExpr("id", "component AS group")
    groups = materialize(
        members, name=F.max(when(col("id") == lit(root), col("group")))
    )
    root_group = root if groups.metrics["name"] is None else groups.metrics["name"]
    reached = depths.frame.where("depth IS NOT NULL").select(
        "id", lit(root_group).alias("group")
    )
    return groups.frame.where(col("id") != lit(root)).union(reached)


def _find_biconnected_blocks(
    non_tree: SizedFrame, forest: SizedFrame
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return mappings from tree edge ``id`` to ``group`` and from ``group`` to ``block``.

    Missing keys map to themselves. The tree edges of a group and the tree paths between them are all in one block.
    Only members whose parent is outside the group can extend the block. Each is paired with the shallowest such
    member, and the pair moves up the tree until the two are siblings.
    """
    tree = forest.select("id", "depth", "parent")
    groups = materialize(_group_by_non_tree_edges(non_tree))
    parent_groups = groups.select("id AS parent", "group AS upper_group")
    members = lookup(
        tree.frame.join(groups.hinted, "id"),
        parent_groups,
        ["parent"],
        "left",
        keys_from=tree.frame,
    )
    siblings = members.where("NOT group <=> upper_group").groupBy(
        "group", "depth", "parent"
    )
    group_roots = materialize(siblings.agg(F.min("id").alias("src")))
    shallowest = group_roots.frame.groupBy("group").agg(
        expr("min(struct(depth, src)).src AS dst")
    )
    pairs = materialize(
        undirected_edges(
            lookup(group_roots.frame, group_roots.derive(shallowest), ["group"])
        )
    )
    link_dfs = [pairs.frame]
    while pairs.rows:
        parent_steps = (
            with_ends(pairs.frame, tree)
            .where("src_parent <> dst_parent")
            .selectExpr(
                "src AS start",
                "IF(src_depth < dst_depth, src, src_parent) AS src",
                "IF(dst_depth < src_depth, dst, dst_parent) AS dst",
            )
        )
        ancestor_pairs = materialize(parent_steps).frame
        pairs = materialize(undirected_edges(ancestor_pairs))
        if len(link_dfs) == 1:
            # Later iterations only visit the current pairs and non-leaf vertices, so most of the forest can be pruned.
            required_ids = (
                vertices(pairs.frame).union(tree.frame.select("parent")).distinct()
            )
            tree = materialize(tree.frame.join(required_ids, "id", "semi"))
        link_dfs += [ancestor_pairs.selectExpr("start AS dst", "src"), pairs.frame]
    links = materialize(union_by_name(*link_dfs)).frame
    group_links = groups.frame.join(vertices(links), "id", "semi").toDF("src", "dst")
    blocks = weak_components(materialize(union_by_name(links, group_links)).frame)
    return groups, materialize(blocks.selectExpr("id AS group", "component AS block"))
