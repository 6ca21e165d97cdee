from __future__ import annotations

import os
from hashlib import sha256

import duckdb
import pytest

from arcwalk.llm import queries
from arcwalk.llm.chat import parse_turns
from tests.compare import assert_matches_sql, collect_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.document_quality, queries.DOCUMENT_QUALITY_SQL),
        (queries.leaked_secrets, queries.LEAKED_SECRETS_SQL),
    ],
    ids=["nearest_vectors", "document_quality", "leaked_secrets"],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{medium_data}/{table_name}.parquet'"
        )
    assert_matches_sql(
        query(spark, medium_data).select(connection.sql(sql).columns), connection, sql
    )


def test_span_report_counts_and_digests_match_listed_spans(spark, medium_data):
    report = queries.personal_data_spans(spark, medium_data).collect()
    for row in report:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("identifier")
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
    assert any(row.n_email for row in report)


def collect_held_out_predictions(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    return collect_rows(scored_df.where("held_out").select("toxic", "predicted"))


def test_toxicity_model_learns_from_small_training_set(spark, medium_data):
    outcomes = collect_held_out_predictions(spark, medium_data)
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)


def test_toxicity_model_is_accurate_on_held_out_labels(spark):
    outcomes = collect_held_out_predictions(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.01 * len(outcomes)


def test_formatted_conversations_preserve_all_turns(spark, small_data):
    formatted = queries.formatted_conversations(spark, small_data).collect()
    turns_df = (
        queries.read(spark, small_data, "conversations")
        .orderBy("conv_id", "turn")
        .drop("turn")
    )
    assert [
        (row.conv_id, *turn)
        for row in sorted(formatted)
        for turn in parse_turns(row.text)
    ] == collect_rows(turns_df)
