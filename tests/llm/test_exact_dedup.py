"""Test exact deduplication against reference SQL, and its Golomb coding by round trip."""

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import exact_dedup, golomb, queries
from tests.comparison import assert_same_result, to_sorted_rows
from tests.llm.corpora import make_docs_df, random_text, with_conflicting_columns
from tests.shuffles import measured

LONG_TEXT = "long " * 400_000
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (5, "A"),
        (6, "a"),
        (6, "a"),
        (6, "b"),
        (7, "b"),
    ],
    *[
        (None, "a"),
        (None, "nameless"),
        (None, "nameless"),
        (8, LONG_TEXT),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "."),
    ],
]


def run_reference_sql(docs_df) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return pa.table(connection.sql(queries.EXACT_DUPLICATES_SQL))


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 2**62) | st.integers(0, 50)))
def test_golomb_round_trip(values):
    encoded = golomb.encode(np.array(sorted(values), np.int64))
    assert golomb.decode(encoded).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 * 2**12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(queries.read_table(spark, sample_dir, "documents"))
    assert_same_result(queries.exact_duplicates(spark, sample_dir), expected)


def test_edge_case_rows_and_fingerprint_collisions(
    spark, rng, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(exact_dedup, "FINGERPRINTS_PER_TASK", 20)
    skewed_rows = [
        (doc_id, random_text(rng, 3) if doc_id % 3 else "hot")
        for doc_id in range(100, 400)
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_ROWS + skewed_rows)
    )
    assert_same_result(
        exact_dedup.find_exact_duplicates(docs_df, false_alarm_rate=5),
        run_reference_sql(docs_df),
    )


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_rows(deduped_df.select("doc_id")) == [
        (n,) for n in (10, 2, 3, 5, 6, 7, 9, None)
    ]


def test_unique_texts_are_not_shuffled(spark, rng):
    texts = [random_text(rng, 200) for _ in range(2_000)]
    docs_df = make_docs_df(spark, enumerate(texts + texts[:2])).checkpoint()
    with measured(spark) as shuffle_metrics:
        assert (
            len(exact_dedup.find_exact_duplicates(docs_df).filter("NOT kept").collect())
            == 2
        )
    assert 0 < shuffle_metrics.size_bytes < sum(map(len, texts)) / 50


def test_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(make_docs_df(spark, [])).collect() == []
