"""Cluster near-duplicate documents with banded LSH on HyperMinHash sketches, without enumerating a cluster's pairs.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are compared in groups of
bounded size (cells), first by sketch and then by full shingle set. A cell only emits edges that merge components.

1. Compare each node with the most central node across its buckets. This resolves a cluster of copies in linear time.
2. In buckets that are still oversized, count shingles to find outliers: nodes with so much unique text that no two of
   them can match. This resolves texts that share boilerplate, also in linear time.
3. Split the rest of each bucket into tiles that cover every pair that could still match. Tiles hold only sketches, and
   only nodes with a candidate match go on to exact verification in a cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from arcwalk.llm import hyperminhash
from arcwalk.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    segment_ids,
    segment_sums,
)
from arcwalk.llm.documents import ROW_KEY, join_on_row_key, row_key, row_as_struct
from arcwalk.llm.hyperminhash import BUCKETS
from arcwalk.llm.tasks import Columns, map_groups, map_slices, slices
from arcwalk.operators.components import weak_components
from arcwalk.plans.joins import lookup
from arcwalk.plans.scratch import (
    SizedFrame,
    MaterializedTable,
    materialize,
    materialize_with_cleanup,
)

_SET_KEY = ("set_low", "set_high")
# A node counts as one extra row in a cell per this many shingles, which bounds the amount of text in a cell.
_SHINGLES_PER_PLACE = 8192
# Sentinel ``party`` shared by all outliers with no edges. Other nodes use their component id, which is never negative.
_LONERS = -1


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_rows: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Shingles are n-grams of ``shingle_words`` words with A-Z lowercased; a shorter text is a single shingle. Two rows
    match if the Jaccard similarity of their shingle sets is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component. Every match is verified on the full sets of 64-bit shingle hashes. The false
    negative rate at the threshold is at most about 1 in 100,000. ``cell_rows`` affects the plan, not the result.

    A text that is null or has no words matches nothing. Rows with duplicate ids each get their own result. A row with
    a null id can connect other rows, but is kept only if every id in its component is null. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    clustered = _SimilarPairFinder(
        shingle_words, threshold, cell_rows
    ).rows_with_keepers(docs)
    component_id = col("keeper.doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id)
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_rows: int = 256,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`group_near_duplicates` cluster: that with the smallest id.

    Rows with the same id and text are deduplicated even if the text has no words. Ties between different texts that
    share the smallest id are broken by a hash of the text.
    """

    def find_duplicate_keys() -> DataFrame:
        clustered = _SimilarPairFinder(
            shingle_words, threshold, cell_rows
        ).rows_with_keepers(docs)
        is_representative = expr(
            "bool_and(key_id = keeper.key_id AND key_hash = keeper.key_hash) AS stays"
        )
        return (
            clustered.groupBy(*ROW_KEY)
            .agg(is_representative, count("*").alias("copies"))
            .where("NOT stays OR copies > 1")
        )

    duplicate_keys = materialize_with_cleanup(
        find_duplicate_keys, repeated=count_if("stays")
    )
    keyed_docs = docs.select(*row_key(), row_as_struct())
    deduplicated = join_on_row_key(keyed_docs, duplicate_keys, "anti")
    if duplicate_keys.metrics["repeated"]:
        exact_duplicates = join_on_row_key(
            keyed_docs, duplicate_keys.where("stays"), "semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy(*ROW_KEY).agg(
                min_by("row", to_json("row")).alias("row")
            )
        )
    return deduplicated.select("row.*")


@dataclass(frozen=True)
class _SimilarPairFinder:
    shingle_words: int
    threshold: float
    cell_rows: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold between 0.1 and 1"
            )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def rows_with_keepers(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``doc_id`` and ``n_shingles``, with its cluster's representative row as ``keeper``."""
        schema = "key_id BIGINT, key_hash BIGINT, doc_id BIGINT, n_shingles BIGINT, set_low BIGINT, set_high BIGINT"
        texts = docs.select(*row_key(), "doc_id", "text")
        sketches = materialize(
            map_slices(texts, self._sketch, f"{schema}, registers BINARY")
        ).frame
        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", *ROW_KEY)
        nodes = materialize(
            sketches.where("n_shingles > 0")
            .groupBy(*_SET_KEY, "n_shingles")
            .agg(F.min(sort_key).alias("keeper"), first("registers").alias("registers"))
            .withColumn("id", monotonically_increasing_id())
        )
        clustered_nodes = materialize(
            _with_component(
                nodes.frame.select("id", *_SET_KEY, "keeper"),
                self._components(nodes, texts),
            )
        )
        nodes.discard()
        representatives = materialize(
            clustered_nodes.frame.groupBy("component").agg(
                F.min("keeper").alias("keeper")
            )
        )
        set_representatives = lookup(
            clustered_nodes.frame.drop("keeper"), representatives, ["component"]
        ).select(*_SET_KEY, "keeper")
        return lookup(
            sketches, materialize(set_representatives), _SET_KEY, "left"
        ).withColumn("keeper", coalesce("keeper", sort_key))

    def _components(
        self, nodes: MaterializedTable, texts: DataFrame
    ) -> MaterializedTable:
        sketches = nodes.select("id", "n_shingles", "registers")
        bands = materialize(
            map_slices(sketches.frame, self._band, "bucket BIGINT, id BIGINT, load INT")
        )
        bucket_sizes = bands.frame.groupBy("bucket").agg(count("*").alias("members"))
        collisions = materialize(
            lookup(
                bands.frame, materialize(bucket_sizes.where("members > 1")), ["bucket"]
            )
        )
        bands.discard()
        edges = self._verify(self._cells_around_leaders(collisions.frame), nodes, texts)
        components = materialize(weak_components(edges.frame).select("id", "component"))
        members = _with_component(
            collisions.frame.drop("members"), components
        ).withColumn("party", col("component"))
        unresolved = self._unsettled(members)
        if unresolved.metrics["crowded"]:
            outliers = self._loners(unresolved.frame.where("outer > 1"), nodes, texts)
            isolated = materialize(outliers.join(components.hinted, "id", "anti"))
            relabeled = unresolved.frame.join(isolated.hinted, "id", "left").withColumn(
                "party", coalesce("loner", "party")
            )
            unresolved = self._unsettled(relabeled.select(*members.columns))
        tiles = lookup(_tiles(unresolved.frame), sketches, ["id"])
        candidates = map_groups(
            tiles, "cell", self._screen, "cell BIGINT, id BIGINT, component BIGINT"
        )
        new_edges = self._verify(candidates, nodes, texts)
        if new_edges.rows:
            components = materialize(
                weak_components(edges.frame.union(new_edges.frame)).select(
                    "id", "component"
                )
            )
        collisions.discard()
        return components

    def _cells_around_leaders(self, collisions: DataFrame) -> DataFrame:
        """Group each node with its most central neighbor. Summed bucket size favors originals over edited copies."""
        scored = collisions.withColumn(
            "pull", F.sum("members").over(Window.partitionBy("id"))
        )
        leaders = materialize(
            scored.groupBy("bucket").agg(F.max(struct("pull", "id")).alias("best"))
        )
        assignments = (
            lookup(collisions, leaders, ["bucket"])
            .groupBy("id", "load")
            .agg(F.max("best")["id"].alias("leader"))
        )
        followers = materialize(assignments.where("id <> leader"))
        cell_counts = followers.frame.groupBy("leader").agg(
            ceil(F.sum("load") / self.cell_rows).alias("pieces")
        )
        cell = xxhash64("leader", pmod(xxhash64("id"), col("pieces"))).alias("cell")
        pairs = lookup(followers.frame, followers.derive(cell_counts), ["leader"])
        members = pairs.select(
            cell, explode(array("id", "leader")).alias("id")
        ).distinct()
        return members.withColumn("component", col("id"))

    def _unsettled(self, members: DataFrame) -> MaterializedTable:
        """Return the members of buckets with multiple ``party`` groups. Nodes in the same group need no comparison.

        Each bucket is split into ``blocks`` blocks: the first ``outer`` for the smaller groups, the rest for ``largest``.
        """
        group_loads = members.groupBy("bucket", "party").agg(
            F.sum("load").alias("load")
        )
        outer_blocks = ceil((F.sum("load") - F.max("load")) / self.cell_rows)
        buckets = group_loads.groupBy("bucket").agg(
            F.max(struct("load", "party"))["party"].alias("largest"),
            outer_blocks.alias("outer"),
            (outer_blocks + ceil(F.max("load") / self.cell_rows)).alias("blocks"),
        )
        unresolved = lookup(
            members, materialize(buckets.where("outer > 0")), ["bucket"]
        )
        return materialize(unresolved, crowded=count_if(col("outer") > 1))

    def _loners(
        self, members: DataFrame, nodes: MaterializedTable, texts: DataFrame
    ) -> DataFrame:
        """Return outliers: nodes sharing under ``2t / (1 + t)`` of their shingles with the other ``members``.

        At threshold ``t``, the smaller set of a matching pair shares at least that fraction with its match alone.
        """

        def explode_shingles(rows: pa.RecordBatch) -> Columns:
            hashes, sizes = hyperminhash.build_shingle_sets(
                rows["text"], self.shingle_words
            )
            row_indices = segment_ids(sizes)
            return {
                "shingle": hashes.view(np.int64),
                "id": rows["id"].take(row_indices),
                "size": sizes[row_indices],
            }

        member_texts = _with_text(members.select("id").distinct(), nodes, texts)
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        return (
            map_slices(
                member_texts, explode_shingles, "shingle BIGINT, id BIGINT, size BIGINT"
            )
            .groupBy("shingle")
            .agg(
                count("*").alias("nodes"),
                F.min("id").alias("id"),
                F.min("size").alias("size"),
            )
            .where("nodes = 1")
            .groupBy("id", "size")
            .count()
            .where(
                f"(size - count) * {denominator + numerator} < size * {2 * numerator}"
            )
            .select("id", lit(_LONERS).alias("loner"))
        )

    def _verify(
        self, cells: DataFrame, nodes: MaterializedTable, texts: DataFrame
    ) -> SizedFrame:
        """Return ``src``, ``dst`` edges that connect all components with a verified match within a cell."""
        members = materialize(cells)
        if not members.rows:
            return members.select("id AS src", "id AS dst")
        member_texts = _with_text(members.frame, nodes, texts)
        return materialize(
            map_groups(member_texts, "cell", self._link, "src BIGINT, dst BIGINT")
        )

    def _sketch(self, rows: pa.RecordBatch) -> Columns:
        hashes, sizes = hyperminhash.build_shingle_sets(
            rows["text"], self.shingle_words
        )
        return {
            **{name: rows[name] for name in (*ROW_KEY, "doc_id")},
            "n_shingles": sizes,
            "set_low": segment_sums(hashes, lengths_to_offsets(sizes)).view(np.int64),
            "set_high": segment_sums(mix64(hashes), lengths_to_offsets(sizes)).view(
                np.int64
            ),
            "registers": to_binary_array(
                hyperminhash.build_sketches(hashes, sizes),
                BUCKETS * np.arange(len(sizes) + 1),
            ),
        }

    def _band(self, rows: pa.RecordBatch) -> Columns:
        keys = self._band_keys(_decode_registers(rows))
        return {
            "bucket": keys.ravel(),
            "id": np.repeat(rows["id"].to_numpy(), keys.shape[1]),
            "load": np.repeat(
                1 + rows["n_shingles"].to_numpy() // _SHINGLES_PER_PLACE, keys.shape[1]
            ),
        }

    def _band_keys(self, registers: np.ndarray) -> np.ndarray:
        return hyperminhash.band_keys(
            registers, hyperminhash.choose_band_width(self.threshold)
        )

    def _screen(self, rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Return the nodes with a candidate match in their tile, skipping pairs that collided in an earlier band."""
        registers = _decode_registers(rows)
        sizes, group_ids, bands = (
            rows[name].to_numpy() for name in ("n_shingles", "party", "band")
        )
        keys = self._band_keys(registers)
        has_candidate = np.zeros(rows.num_rows, bool)
        for start, end in pairwise(offsets):
            groups = np.unique_all(group_ids[start:end])
            order = start + np.lexsort(
                (groups.inverse_indices, groups.counts[groups.inverse_indices])
            )
            for next_pos, node in enumerate(order[: -groups.counts.max()], 1):
                others = order[next_pos:][
                    group_ids[order[next_pos:]] != group_ids[node]
                ]
                others = others[
                    (keys[others, : bands[node]] != keys[node, : bands[node]]).all(
                        axis=1
                    )
                ]
                if len(candidates := self._promising(registers, sizes, node, others)):
                    has_candidate[node] = has_candidate[candidates] = True
        return {
            name: rows[name].filter(has_candidate)
            for name in ("cell", "id", "component")
        }

    def _link(self, rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        chunks = [
            hyperminhash.build_shingle_sets(chunk["text"], self.shingle_words)
            for chunk in slices(rows)
        ]
        registers = np.concatenate(
            [hyperminhash.build_sketches(*chunk) for chunk in chunks]
        )
        shingle_sets = [
            shingles
            for hashes, sizes in chunks
            for shingles in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        components = rows["component"].to_numpy().copy()
        threshold = self._exact_threshold
        ids = rows["id"].to_numpy()
        edges = []
        for start, end in pairwise(offsets):
            cell_components = components[start:end]
            for node in range(start, end - 1):
                others = (
                    node
                    + 1
                    + np.flatnonzero(components[node + 1 : end] != components[node])
                )
                if not len(
                    candidates := self._promising(registers, sizes, node, others)
                ):
                    continue
                candidate_shingles = np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates]
                )
                is_shared = (
                    shingle_sets[node].take(
                        np.searchsorted(shingle_sets[node], candidate_shingles),
                        mode="clip",
                    )
                    == candidate_shingles
                )
                intersection = segment_sums(
                    is_shared, lengths_to_offsets(sizes[candidates])
                )
                union = sizes[node] + sizes[candidates] - intersection
                matches = candidates[
                    intersection * threshold.denominator >= union * threshold.numerator
                ]
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                edges += [(ids[node], dst) for dst in ids[matches[first_indices]]]
                cell_components[
                    np.isin(cell_components, matched_components, kind="sort")
                ] = components[node]
        return dict(zip(("src", "dst"), np.array(edges, np.int64).reshape(-1, 2).T))

    def _promising(
        self, registers: np.ndarray, sizes: np.ndarray, node: int, others: np.ndarray
    ) -> np.ndarray:
        if not len(others):
            return others
        estimates = hyperminhash.estimate_jaccard(
            registers[node], sizes[node], registers[others], sizes[others]
        )
        return others[estimates >= hyperminhash.min_candidate_estimate(self.threshold)]


def _tiles(unsettled: DataFrame) -> DataFrame:
    """Replicate each bucket's members into one ``cell`` per pair of blocks that includes at least one outer block."""
    block_expr = "IF(party = largest, outer + pmod(xxhash64(id), blocks - outer), pmod(xxhash64(id), outer))"
    return (
        unsettled.withColumn("block", expr(block_expr))
        .withColumn(
            "other", expr("explode(sequence(0, IF(block < outer, blocks, outer) - 1))")
        )
        .where("other <> block")
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS cell",
            f"int(pmod(bucket, {BUCKETS})) AS band",
            "id",
            "party",
            "component",
        )
    )


def _with_text(members: DataFrame, nodes: SizedFrame, texts: DataFrame) -> DataFrame:
    """Join distinct ``members`` to the ``text`` of their node ``id``, dropping duplicates from repeated corpus rows."""
    node_keys = SizedFrame(
        nodes.frame.select("id", *(f"keeper.{name}" for name in ROW_KEY)), nodes.rows
    )
    keyed_members = materialize(lookup(members, node_keys, ["id"]))
    return (
        join_on_row_key(texts.drop("doc_id"), keyed_members)
        .drop(*ROW_KEY)
        .dropDuplicates(members.columns)
    )


def _decode_registers(rows: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(rows["registers"])[0].view(np.uint16).reshape(-1, BUCKETS)


def _with_component(nodes: DataFrame, components: SizedFrame) -> DataFrame:
    return lookup(nodes, components, ["id"], "left").withColumn(
        "component", coalesce("component", "id")
    )
