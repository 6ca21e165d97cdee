"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Every stage
except the last preserves its input columns. Extra columns may have any name, all columns are nullable, texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arcwalk.llm.near_duplicates import drop_near_duplicates
from arcwalk.llm.packing import pack, write_buckets
from arcwalk.llm.personal_data import PersonalData
from arcwalk.llm.quality import fit_quality_model, filter_by_quality
from arcwalk.llm.queries import (
    END_OF_DOCUMENT_ID,
    build_balanced_mixture,
    read,
    vocabulary_path,
)
from arcwalk.plans.scratch import materialize_with_cleanup
from arcwalk.session import build_session
from arcwalk.sources.sinks import check_output_paths


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a model trained on ``labels``, including null and empty texts."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of duplicate rows, identical texts or texts sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII in ``text`` and update ``n_chars``. All rows are kept, and null texts remain null."""
    return PersonalData.find(docs).redacted(length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources at the same total size by downsampling large ones and upsampling small ones.

    A null source is treated as a separate source, and a null or empty text counts as one token.
    """
    return build_balanced_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into unpadded sequences. Null or empty texts yield only the end token."""
    return pack(docs, vocabulary_path(), end_id=END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read(spark, sf_dir, "documents")
    previous = None
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        materialized = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        if previous is not None:
            previous.discard()
        docs, previous = materialized.frame, materialized
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="a new folder for the sequences, with a subfolder for each length",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    check_output_paths(spark, args.output_dir)
    write_buckets(run(spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
