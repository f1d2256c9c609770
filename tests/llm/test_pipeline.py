"""End-to-end tests for the corpus pipeline, and physical plan checks shared by all operators."""

import re

import pytest

import corpus_pipeline
from tallyard.llm import chat, queries
from tallyard.llm.tokenizing import decode_tokens
from tests.builders import make_df, get_physical_plan
from tests.llm.corpora import (
    make_docs_df,
    replace_words,
    random_text,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, docs, labels) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_output_with_edge_case_rows(spark, rng, tmp_path, piece_model):
    clean = [
        (n, random_text(rng, 100 + n), "en", f"source {n % 3}") for n in range(100)
    ]
    spam = [(n, "BUY!! NOW$$ " * n, "en", "source 0") for n in range(100, 130)]
    duplicates = [
        (200, *clean[1][1:]),
        (201, replace_words(rng, clean[2][1], [50]), "en", "source 2"),
    ]
    edge_cases = [
        (None, random_text(rng, 150), None, None),
        clean[3],
        (202, random_text(rng, 12_000), "en", None),
    ]
    blank = [(203, None, "en", "source 0"), (204, "", "en", "source 0")]
    docs = with_conflicting_columns(
        make_docs_df(spark, clean + spam + duplicates + edge_cases + blank)
    )
    labels = [(n, int(not 100 <= n < 130)) for n in range(0, 205, 2)]
    data_dir = write_tables(spark, tmp_path, docs, labels)

    input_dtypes = docs.dtypes
    texts = dict(docs.select("doc_id", "text").collect())
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = [row.doc_id for row in docs.select("doc_id").collect()]

    assert set(texts) - set(ids_by_stage["quality"]) == set(range(100, 130))
    assert set(ids_by_stage["quality"]) - set(ids_by_stage["exact_dedup"]) == {1, 203}
    assert ids_by_stage["exact_dedup"].count(3) == 1
    assert set(ids_by_stage["exact_dedup"]) - set(ids_by_stage["near_dedup"]) == {201}
    assert set() < set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
    decoded_texts = dict(
        docs.select("doc_id", decode_tokens("token_ids", piece_model)).collect()
    )
    assert decoded_texts == {
        doc_id: texts[doc_id] or "" for doc_id in ids_by_stage["mixing"]
    }


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_docs_df(spark, []), [])
    )
    assert result.columns == [
        "doc_id",
        "text_sha256",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert result.collect() == []


def formatted_conversations(spark, data_dir):
    turns = queries.read_table(spark, data_dir, "conversations")
    return chat.assemble_conversations(chat.format_turns(turns))


@pytest.mark.parametrize(
    "query",
    [queries.document_licenses, queries.source_mixture, formatted_conversations],
)
def test_sql_operators_use_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, query
):
    plans, dataframe_class = [], type(spark.range(0))
    checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    plans.append(get_physical_plan(query(spark, sample_dir)))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "\n".join(plans))
