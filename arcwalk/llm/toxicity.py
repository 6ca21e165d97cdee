"""Score toxicity with a k-nearest-neighbor classifier whose labelled neighbors also serve as evidence.

Similarity is the exact cosine of TF-IDF vectors. With a full vocabulary it would mostly measure topic, since a few
insults barely affect it. The vocabulary is therefore limited to words and stems that are significantly more common in
toxic examples, plus one background term for the overall text. Document frequencies are computed over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, try_divide, when

from arcwalk.llm.arrays import lengths_to_offsets, mix64, segment_ids, segment_sums
from arcwalk.llm.block_max import BlockMaxIndex, Neighbors, SparseRows
from arcwalk.llm.boosting import sigmoid
from arcwalk.llm.documents import sample_labelled_docs
from arcwalk.llm.tasks import (
    Columns,
    apply_arrow_udf,
    map_partitions,
    map_slices,
    slices,
)
from arcwalk.llm.words import WHITESPACE_AND_PUNCTUATION, Words
from arcwalk.plans.scratch import MaterializedTable, materialize

_STEM_BYTES = (4, 6)
# Term weights are quantized to integer multiples of this unit, so that sums do not depend on summation order.
_WEIGHT_UNIT = 1 / 16
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
# Added to each cosine distance, so that a single exact match does not dominate the vote.
_MIN_DISTANCE = 0.05
_FILTER_SLOTS = 1 << 20
_COUNTING_SLICE_BYTES = 4 << 20
_NEWTON_STEPS = 50
_PREDICTION_SCHEMA = "STRUCT<score DOUBLE, evidence ARRAY<STRUCT<doc_id BIGINT, label INT, similarity DOUBLE>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and the linear calibration that maps their votes to log-odds."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbors: int
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "toxic",
        neighbors: int = 15,
        max_examples: int = 20_000,
        max_terms: int = 2_048,
    ) -> ToxicityModel:
        """Index at most ``max_examples`` documents whose ``label`` is 0 or 1, using at most ``max_terms`` terms.

        The two limits bound the model size. Examples are deduplicated by text and label. Votes are calibrated by
        logistic regression on leave-one-out votes (Platt, 1999). With no examples, every text scores 1/3.
        """
        sampled = sample_labelled_docs(docs, labels, label, max_examples)
        deduplicated = sampled.groupBy("text", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
        sample = materialize(deduplicated, positives=count_if(col("label") == 1))
        vocabulary = _select_discriminative_terms(sample, max_terms)
        idf = _inverse_document_frequencies(docs, vocabulary)
        ids, example_labels, vectors = _vectorize_examples(
            sample.frame, vocabulary, idf
        )
        sample.discard()
        index = BlockMaxIndex.of(vectors, len(idf), neighbors)
        votes = _weighted_knn_vote(
            index.nearest(vectors, neighbors, excluded=np.arange(len(ids))),
            example_labels,
        )
        return cls(
            vocabulary,
            idf,
            index,
            ids,
            example_labels,
            neighbors,
            _calibrate(votes, example_labels),
        )

    def score(self, docs: DataFrame, *, evidence: int = 3) -> DataFrame:
        """Return ``doc_id``, ``score`` (probability of label 1) and ``evidence`` (nearest examples) for each row.

        A score depends only on the full text, so ids may be null or duplicated. A null or empty text has only the
        background term and scores like any text without a vocabulary term. Similarity ties go to the earlier
        example. Other columns are ignored, and empty input returns no rows.
        """

        def predict(texts: pa.Array) -> pa.Array:
            nearest = self.index.nearest(
                _build_tfidf_vectors(texts, self.vocabulary, self.idf), self.neighbors
            )
            scores = sigmoid(
                np.polyval(self.calibration, _weighted_knn_vote(nearest, self.labels))
            )
            is_evidence = (nearest.similarities > 0) & (
                np.arange(self.neighbors) < evidence
            )
            rows = nearest.rows[is_evidence]
            fields = [
                self.example_ids[rows],
                self.labels[rows],
                nearest.similarities[is_evidence],
            ]
            examples = pa.StructArray.from_arrays(
                fields, ["doc_id", "label", "similarity"]
            )
            evidence_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(is_evidence.sum(axis=1)), examples
            )
            return pa.StructArray.from_arrays(
                [scores, evidence_lists], ["score", "evidence"]
            )

        return docs.select(
            "doc_id", apply_arrow_udf(predict, _PREDICTION_SCHEMA, "text").alias("is")
        ).select("doc_id", "is.*")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the index of the source text for each hash."""
    words = Words.of(texts, separators=WHITESPACE_AND_PUNCTUATION, lower=True)
    text_ids = segment_ids(words.counts)
    stem_masks = [words.lengths > size for size in _STEM_BYTES]
    stems = [
        mix64(words.hashes(size)[mask]) for size, mask in zip(_STEM_BYTES, stem_masks)
    ]
    hashes = np.concatenate([words.hashes(), *stems])
    return hashes.view(np.int64), np.concatenate(
        [text_ids, *(text_ids[mask] for mask in stem_masks)]
    )


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Return term frequencies per text. The background term is last and counts all terms, plus one for end of text."""
    hashes, text_ids = _extract_terms(texts)
    prefilter = np.zeros(_FILTER_SLOTS, bool)
    prefilter[vocabulary & (_FILTER_SLOTS - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_FILTER_SLOTS - 1)])
    term_ids = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    keys, counts = np.unique_counts(
        (text_ids[candidates] << 32 | term_ids)[
            vocabulary[term_ids] == hashes[candidates]
        ]
    )
    offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    return SparseRows(
        offsets + np.arange(len(offsets)),
        np.insert(keys & 0xFFFFFFFF, offsets[1:], len(vocabulary)),
        np.insert(counts, offsets[1:], np.bincount(text_ids, minlength=len(texts)) + 1),
    )


def _build_tfidf_vectors(
    texts: pa.Array, vocabulary: np.ndarray, idf: np.ndarray
) -> SparseRows:
    """Return L2-normalized vectors of ``sqrt(count) * idf``."""
    offsets, terms, counts = _count_terms(texts, vocabulary)
    weights = np.sqrt(counts) * idf[terms]
    return SparseRows(
        offsets,
        terms,
        weights
        / np.repeat(np.sqrt(segment_sums(weights**2, offsets)), np.diff(offsets)),
    )


def _select_discriminative_terms(
    sample: MaterializedTable, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms most associated with label 1 by the G statistic (Dunning, 1993).

    A term's weight in toxic examples is compared with those examples' share of the total weight, so two occurrences
    in a short text are stronger evidence than one in a long text. In a large sample even a small effect is
    significant, so the term's toxic share must also reach the square root of the overall share. A term must occur in
    at least two toxic texts.
    """
    if sample.metrics["positives"] in (0, sample.rows):
        return np.zeros(0, np.int64)
    stat_cols = ("weight", "toxic_weight", "toxic_texts")
    partial_sums = map_partitions(
        sample.frame,
        _sum_term_weights,
        ", ".join(f"{name} BIGINT" for name in ("term", *stat_cols)),
    )
    term_stats = materialize(
        partial_sums.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in stat_cols)
        ),
        share=try_divide(F.sum("toxic_weight"), F.sum("weight")),
    )
    weight = col("weight")
    toxic_weight = col("toxic_weight")
    toxic_share = term_stats.metrics["share"] or 0.0
    cells = (
        (toxic_weight, weight * toxic_share),
        (weight - toxic_weight, weight * (1 - toxic_share)),
    )
    g_statistic = (
        2
        * _WEIGHT_UNIT
        * sum(
            when(observed > 0, observed * log(observed / expected)).otherwise(0)
            for observed, expected in cells
        )
    )
    candidates = term_stats.frame.where(
        (col("toxic_texts") > 1) & (toxic_weight >= weight * toxic_share**0.5)
    )
    top_terms = (
        candidates.where(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    vocabulary = np.sort(top_terms.toArrow()["term"].to_numpy())
    term_stats.discard()
    return vocabulary


def _sum_term_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial sums per term. A term's weight in a text is the square root of its count."""
    for rows in (
        part for batch in batches for part in slices(batch, _COUNTING_SLICE_BYTES)
    ):
        hashes, text_ids = _extract_terms(rows["text"])
        terms, term_ids = np.unique_inverse(hashes)
        keys, counts = np.unique_counts(term_ids << 32 | text_ids)
        offsets = np.searchsorted(keys >> 32, np.arange(len(terms) + 1))
        weights = np.rint(np.sqrt(counts) / _WEIGHT_UNIT).astype(np.int64)
        is_toxic = rows["label"].to_numpy()[keys & 0xFFFFFFFF] == 1
        yield {
            "term": terms,
            "weight": segment_sums(weights, offsets),
            "toxic_weight": segment_sums(weights * is_toxic, offsets),
            "toxic_texts": segment_sums(is_toxic, offsets),
        }


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute smoothed IDF. The background term occurs in every document, so its frequency is the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequencies = np.zeros(len(vocabulary) + 1, np.int64)
        for rows in (part for batch in batches for part in slices(batch)):
            frequencies += np.bincount(
                _count_terms(rows["text"], vocabulary).terms, minlength=len(frequencies)
            )
        yield {"term": np.flatnonzero(frequencies), "n": frequencies[frequencies > 0]}

    doc_counts = (
        map_partitions(docs.select("text"), count_partition, "term BIGINT, n BIGINT")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    frequencies = np.bincount(
        *(column.to_numpy() for column in doc_counts.columns), len(vocabulary) + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies))


def _vectorize_examples(
    sample: DataFrame, vocabulary: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    def vectorize(rows: pa.RecordBatch) -> Columns:
        offsets, *flat_arrays = _build_tfidf_vectors(rows["text"], vocabulary, idf)
        terms, weights = (
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        )
        return {
            "doc_id": rows["doc_id"],
            "label": rows["label"],
            "terms": terms,
            "weights": weights,
        }

    examples = map_slices(
        sample,
        vectorize,
        "doc_id BIGINT, label INT, terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>",
    )
    ids, labels, terms, weights = (
        column.combine_chunks()
        for column in examples.toArrow().sort_by("doc_id").columns
    )
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    vectors = SparseRows(
        offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()
    )
    return ids.to_numpy(), labels.to_numpy(), vectors


def _weighted_knn_vote(nearest: Neighbors, labels: np.ndarray) -> np.ndarray:
    """Return the inverse-distance-weighted fraction of neighbors with label 1."""
    if not len(labels):
        return np.zeros(len(nearest.rows))
    weights = (nearest.similarities > 0) / (1 - nearest.similarities + _MIN_DISTANCE)
    return (weights * labels[nearest.rows]).sum(axis=1) / np.maximum(
        weights.sum(axis=1), 1
    )


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps them finite under perfect separation."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    if not positives or not negatives:
        return np.array([0.0, np.log((positives + 1) / (negatives + 2))])
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients
