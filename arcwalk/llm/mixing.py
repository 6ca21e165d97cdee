"""Temperature-based source mixing: sample a token budget using weights that are token shares raised to an exponent.

Each source's documents are hashed into blocks, and every epoch visits the blocks in a new permutation. A source's
token quota covers some number of full epochs plus a partial epoch that ends inside one block. The sample is therefore
defined by a single cutoff per source and can be applied without shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from arcwalk.llm.documents import row_key, row_as_struct
from arcwalk.llm.tasks import apply_arrow_udf
from arcwalk.llm.words import Words
from arcwalk.plans.joins import lookup
from arcwalk.plans.ordering import with_offset
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize

_BISECTION_STEPS = 50
_FRACTION_SCALE = 1 << 53


def choose_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the sampling exponent in [0, 1] for a corpus with ``source_counts[i]`` sources of ``sizes[i]`` tokens.

    Choose the largest exponent whose weights reach ``target_entropy`` times the entropy of uniform weights. If that
    would repeat the smallest source for more than ``max_epochs``, choose the smallest exponent within the limit.
    """
    if budget > max_epochs * (sizes @ source_counts):
        raise ValueError(
            f"a budget of {budget} tokens needs more than {max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_target_entropy(exponent: float) -> bool:
        return -(
            weights(exponent) * np.log(weights(exponent))
        ) @ source_counts >= target_entropy * np.log(source_counts.sum())

    def exceeds_max_epochs(exponent: float) -> bool:
        return (budget * weights(exponent) / sizes).max() > max_epochs

    return max(_bisect(meets_target_entropy)[0], _bisect(exceeds_max_epochs)[1])


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return a narrow interval in [0, 1] that brackets the point where ``predicate`` stops being true."""
    low, high = (1.0, 1.0) if predicate(1.0) else (0.0, float(predicate(0.0)))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return low, high


@dataclass(frozen=True)
class Mixture:
    """A weighted sample of a corpus that has a ``source`` column. It is independent of partitioning and row order."""

    docs: DataFrame
    exponent: float
    seed: int
    counted: DataFrame
    sources: SizedFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        *,
        target_entropy: float,
        max_epochs: float = 4.0,
        budget: int | None = None,
        tokens: Column | None = None,
        block_docs: int = 256,
        seed: int = 0,
    ) -> Mixture:
        """Weight the sources using :func:`choose_exponent`. The token ``budget`` defaults to the corpus size.

        A document's length is ``tokens`` (its word count by default) plus one end-of-document token, so a null or empty
        text has length 1. Each source's sample is within half a document of its quota. A null source is treated as a
        separate source, and rows with the same id, text and source are sampled together as one document. Documents are
        never truncated. Other columns are ignored, and empty input produces an empty sample.
        """
        if tokens is None:
            tokens = apply_arrow_udf(
                lambda texts: Words.of(texts).counts, "BIGINT", "text"
            )
        doc_length = (greatest(tokens.cast("long"), lit(0)) + 1).alias("tokens")
        token_counts = materialize(docs.select(*_keys(), "doc_id", doc_length)).frame
        source_totals = materialize(
            token_counts.groupBy("origin").agg(
                F.sum("tokens").alias("size"), count("*").alias("docs")
            ),
            size=F.sum("size"),
        )
        exponent = 1.0
        normalizer = 1.0
        total_tokens = source_totals.metrics["size"] or 1
        budget = total_tokens if budget is None else budget
        if source_totals.rows:
            # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, regardless of the number of sources.
            histogram = (
                source_totals.frame.groupBy("size").count().toArrow().sort_by("size")
            )
            sizes, source_counts = (
                column.to_numpy().astype(float) for column in histogram.columns
            )
            exponent = choose_exponent(
                sizes, source_counts, budget, target_entropy, max_epochs
            )
            normalizer = float(sizes**exponent @ source_counts)
        weight = F.pow("size", exponent) / normalizer
        quota = least(F.round(weight * budget), floor(col("size") * max_epochs)).cast(
            "long"
        )
        num_blocks = expr(f"shiftleft(1L, int(ceil(log2(ceil(docs / {block_docs})))))")
        quotas = source_totals.frame.withColumns(
            {
                "share": col("size") / total_tokens,
                "weight": weight,
                "quota": quota,
                "blocks": num_blocks,
            }
        )
        return cls(
            docs,
            exponent,
            seed,
            token_counts,
            _with_cutoffs(token_counts, source_totals.derive(quotas), seed),
        )

    def weights(self) -> DataFrame:
        """Return each ``source`` with its ``tokens``, token ``share``, sampling ``weight`` and ``epochs``."""
        return self.sources.frame.select(
            _source_column(),
            col("size").alias("tokens"),
            "share",
            "weight",
            expr("quota / size AS epochs"),
        )

    def schedule(self) -> DataFrame:
        """Return one row per sample: ``doc_id``, ``source``, ``tokens``, ``weight``, ``epoch`` and ``position``.

        Positions range from 0 to about 1. Sorting by position interleaves the sources evenly, each block by block.
        """
        epoch_position = _epoch_position(col("epoch"), self.seed)
        block_fraction = epoch_position["draw"] / _FRACTION_SCALE
        position = (
            (col("epoch") + (epoch_position["rank"] + block_fraction) / col("blocks"))
            * col("size")
            / col("quota")
        )
        return self._drawn(self.counted).select(
            "doc_id",
            _source_column(),
            "tokens",
            "weight",
            "epoch",
            position.alias("position"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, repeated once for each time they are sampled."""
        return self._drawn(self.docs.select(*_keys(), row_as_struct())).select("row.*")

    def _drawn(self, df: DataFrame) -> DataFrame:
        full_epochs = expr("quota div size")
        in_partial_epoch = coalesce(
            _epoch_position(full_epochs, self.seed) <= col("cutoff"), lit(False)
        )
        sample_counts = lookup(df, self.sources, ["origin"]).withColumn(
            "draws", full_epochs + in_partial_epoch.cast("long")
        )
        return sample_counts.where("draws > 0").withColumn(
            "epoch", expr("explode(sequence(0L, draws - 1))")
        )


def _keys() -> list[Column]:
    """Return the ``key_hash`` column and ``origin``, a non-null encoding of the source used as a join key."""
    origin = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    return [row_key("source")[1], origin.alias("origin")]


def _source_column() -> Column:
    return expr("substring(nullif(origin, ''), 2) AS source")


def _epoch_position(epoch: Column, seed: int) -> Column:
    """Return a document's sort key within an epoch: its block's ``rank``, then a random ``draw`` within the block.

    The number of blocks is a power of two, so any odd multiplier and any shift define a permutation of the blocks.
    """

    def hash_mod_blocks(salt: str, *columns: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), *columns), col("blocks"))

    multiplier = hash_mod_blocks("multiplier", "origin", epoch).bitwiseOR(1)
    shift = hash_mod_blocks("shift", "origin", epoch)
    rank = (multiplier * hash_mod_blocks("block", "key_hash") + shift) % col("blocks")
    draw = pmod(xxhash64(lit(seed), "key_hash", epoch), lit(_FRACTION_SCALE))
    return struct(rank.alias("rank"), draw.alias("draw"))


def _with_cutoffs(
    token_counts: DataFrame, quotas: SizedFrame, seed: int
) -> MaterializedTable:
    """Add the ``cutoff`` where each source's partial epoch ends, locating the block first and then the document."""
    positions = lookup(token_counts, quotas, ["origin"]).select(
        "origin",
        "tokens",
        expr("quota % size AS rest"),
        _epoch_position(expr("quota div size"), seed).alias("place"),
    )
    block_totals = materialize(
        positions.groupBy("origin", "rest", "place.rank").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    cutoff_blocks = materialize(
        with_offset(block_totals.frame, ["rank"], by=["origin"], weight="tokens")
        .where("offset <= rest AND rest < offset + tokens")
        .selectExpr("origin", "rank", "rest - offset AS wanted")
    )
    cutoff_block_docs = lookup(
        positions.select("origin", "tokens", "place.*"),
        cutoff_blocks,
        ["origin", "rank"],
    )
    doc_totals = materialize(
        cutoff_block_docs.groupBy("origin", "rank", "wanted", "draw").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    cutoff_expr = expr(
        "max(struct(rank, IF(offset + tokens / 2 < wanted, draw, -1L) AS draw)) AS cutoff"
    )
    cutoffs = (
        with_offset(doc_totals.frame, ["draw"], by=["origin"], weight="tokens")
        .groupBy("origin")
        .agg(cutoff_expr)
    )
    return materialize(quotas.frame.join(cutoffs, "origin"))
