"""Exact top-k inner-product search with cover trees over both queries and data.

The top level of the data tree is distributed across the cluster: a set of centers partitions the vectors into regions,
and large regions are split into shards. Each query first searches one shard of its own region, which gives a lower
bound on its kth score. It is then routed only to shards that can reach that bound given their covering radius. For
each pair of query block and shard, a task indexes both sides and runs a dual-tree traversal.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from arcwalk.llm.arrays import concat_ranges
from arcwalk.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    lengths,
    select_farthest_points,
    score_upper_bounds,
)
from arcwalk.llm.tasks import (
    Columns,
    batch_to_columns,
    map_groups,
    map_partitions,
    map_slices,
)
from arcwalk.plans.joins import lookup
from arcwalk.plans.ordering import top_k_per_group
from arcwalk.plans.scratch import MaterializedTable, materialize

_MAX_REGIONS = 1024
_SAMPLES_PER_REGION = 16
_ROUTING_BATCH_SIZE = 64
_VECTOR_SCHEMA = "row BIGINT, vec_id BIGINT, vector ARRAY<BIGINT>"
_RESULT_SCHEMA = (
    "query_row BIGINT, query_id BIGINT, place INT, vec_id BIGINT, score BIGINT"
)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that is non-finite or too large to score."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**32, floor(x)))


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, *, block_rows: int = 8192
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``k`` other rows for each ``is_query`` row.

    ``vectors`` has ``vec_id`` and an integer array ``vector``. Ties go to the smaller id, and a query with fewer than
    ``k`` candidates returns all of them. A task holds about ``block_rows`` queries and as many candidates at a time.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm does not fit in 63 bits.
    Short vectors are zero-padded. Rows with duplicate ids are separate queries and can match each other.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = materialize(
        vectors.where(col("vec_id").isNotNull() & (squared_norm < 9e18))
        .select(
            col("vec_id").cast("long"),
            col("vector").cast("array<bigint>"),
            is_query.alias("is_query"),
        )
        .withColumn("row", monotonically_increasing_id()),
        width=F.max(size("vector")),
    )
    if not valid.rows:
        return vectors.sparkSession.createDataFrame(
            [], "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
        )
    regions, sharded = _Regions.around(valid, block_rows)
    valid.discard()
    queries = sharded.where("is_query")
    search = functools.partial(
        _search_shards, data=sharded, k=k, block_rows=block_rows, width=regions.width
    )

    local_matches = materialize(search(queries.withColumn("floor", lit(int(NO_SCORE)))))
    lower_bounds = local_matches.where(col("place") == k).select(
        "query_row AS row", "score AS floor"
    )
    bounded_queries = lookup(queries, lower_bounds, ["row"], "left").fillna(
        {"floor": int(NO_SCORE)}
    )
    routes = materialize(
        map_partitions(
            bounded_queries,
            regions.route,
            f"{_VECTOR_SCHEMA}, floor BIGINT, shards ARRAY<BIGINT>",
        )
    )
    remote_matches = search(routes.frame.withColumn("shard", explode("shards")))

    top_matches = top_k_per_group(
        local_matches.frame.union(remote_matches),
        ["query_row"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


@dataclass(frozen=True)
class _Regions:
    """Bounding balls that cover all vectors. Shard ``i`` of region ``r`` has the id ``r + i * len(centres)``."""

    centres: np.ndarray
    radii: np.ndarray
    shards: np.ndarray

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    @classmethod
    def around(
        cls, vectors: MaterializedTable, block_rows: int
    ) -> tuple[_Regions, DataFrame]:
        """Select centers from a bounded sample, compute region statistics on all rows, and add a ``shard`` column."""
        num_regions = min(_MAX_REGIONS, -(-vectors.rows // block_rows))
        sample_size = _SAMPLES_PER_REGION * num_regions
        sample = (
            vectors.frame.sample(min(1.0, 4 * sample_size / vectors.rows), seed=0)
            .orderBy(xxhash64("row"))
            .limit(sample_size)
        )
        points = _to_matrix(
            sample.select("vector").toArrow()["vector"].combine_chunks(),
            vectors.metrics["width"],
        )
        centres = points[
            select_farthest_points(points.astype(float), num_regions)[0]
        ].astype(float)

        def assign_regions(rows: pa.RecordBatch) -> Columns:
            matrix = _to_matrix(rows["vector"], centres.shape[1]).astype(float)
            region_ids = (2 * matrix @ centres.T - lengths(centres) ** 2).argmax(axis=1)
            return {
                **batch_to_columns(rows),
                "region": region_ids,
                "far": lengths(matrix - centres[region_ids]),
            }

        schema = f"{_VECTOR_SCHEMA}, is_query BOOLEAN, region INT, far DOUBLE"
        assigned = materialize(map_slices(vectors.frame, assign_regions, schema)).frame
        region_ids, row_counts, max_distances = map(
            np.array,
            assigned.groupBy("region").agg(count("*"), F.max("far")).toArrow().columns,
        )
        radii = np.zeros(len(centres))
        shard_counts = np.zeros(len(centres), np.int64)
        radii[region_ids], shard_counts[region_ids] = max_distances, -(
            -row_counts // block_rows
        )
        shard_index = pmod(xxhash64("row"), lit(shard_counts)[col("region")])
        return cls(centres, radii, shard_counts), assigned.withColumn(
            "shard", col("region") + shard_index * len(centres)
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """For each query, list the ``shards``, excluding its own, whose score upper bound reaches its ``floor``."""
        for batch in batches:
            for start in range(0, batch.num_rows, _ROUTING_BATCH_SIZE):
                rows = batch.slice(start, _ROUTING_BATCH_SIZE)
                upper_bounds = score_upper_bounds(
                    _to_matrix(rows["vector"], self.width).astype(float),
                    0.0,
                    self.centres,
                    self.radii,
                )
                query_idx, region_ids = np.nonzero(
                    upper_bounds >= rows["floor"].to_numpy()[:, None]
                )
                shard_counts = self.shards[region_ids]
                query_idx = np.repeat(query_idx, shard_counts)
                shard_ids = np.repeat(region_ids, shard_counts) + concat_ranges(
                    0, shard_counts
                ) * len(self.centres)
                is_remote = shard_ids != rows["shard"].to_numpy()[query_idx]
                offsets = np.searchsorted(
                    query_idx[is_remote], np.arange(rows.num_rows + 1)
                )
                yield {
                    **batch_to_columns(rows),
                    "shards": pa.ListArray.from_arrays(offsets, shard_ids[is_remote]),
                }


def _search_shards(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int, width: int
) -> DataFrame:
    """Return the top ``k`` rows for each query within its assigned ``shard``."""
    block_counts = materialize(
        queries.groupBy("shard").agg(ceil(count("*") / block_rows).alias("blocks"))
    )
    query_blocks = lookup(queries, block_counts, ["shard"]).withColumn(
        "block", pmod(xxhash64("row", "shard"), col("blocks"))
    )
    replicated_data = lookup(data, block_counts, ["shard"]).withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    columns = ("shiftleft(shard, 32) + block AS cell", "row", "vec_id", "vector")
    cells = query_blocks.selectExpr(*columns, "floor").union(
        replicated_data.selectExpr(*columns, "NULL AS floor")
    )

    def search_cells(rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        results = [
            _search_cell(rows.slice(start, end - start), k, width)
            for start, end in pairwise(offsets)
        ]
        return {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }

    return map_groups(cells, "cell", search_cells, _RESULT_SCHEMA)


def _search_cell(rows: pa.RecordBatch, k: int, width: int) -> Columns:
    queries = rows.filter(rows["floor"].is_valid())
    data = rows.filter(rows["floor"].is_null()).sort_by("vec_id")
    self_match_rows = pc.index_in(queries["row"], data["row"]).fill_null(-1).to_numpy()
    matrices = _to_matrix(queries["vector"], width), _to_matrix(data["vector"], width)
    matches = DualTreeSearch(
        *matrices, k, queries["floor"].to_numpy(), self_match_rows
    ).run()
    query_idx, rank_idx = np.nonzero(matches.scores != NO_SCORE)
    return {
        "query_row": queries["row"].to_numpy()[query_idx],
        "query_id": queries["vec_id"].to_numpy()[query_idx],
        "place": rank_idx + 1,
        "vec_id": data["vec_id"].to_numpy()[matches.rows[query_idx, rank_idx]],
        "score": matches.scores[query_idx, rank_idx],
    }


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
