"""Test data mixing by comparing expected and sampled token counts with their targets."""

from collections import Counter

import numpy as np
import pytest

from tallyard.llm import mixing, queries
from tallyard.llm.mixing import (
    MixtureConfig,
    MixtureTarget,
    sample_mixture,
    compute_sampling_probabilities,
)
from tallyard.session import default_settings
from tests.llm.corpora import make_docs_df, with_conflicting_columns
from tests.shuffles import measured


def count_tokens_by(rows, dimension: str, weight_column: str | None = None) -> Counter:
    token_counts = Counter()
    for row in rows:
        token_counts[row[dimension]] += row.n_tokens * (
            row[weight_column] if weight_column else 1
        )
    return token_counts


def test_raking_meets_targets_and_matches_iterative_proportional_fitting(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 5)
    rows = []
    for doc_id in range(12_000):
        source = rng.choice(["web", "web", "web", "books", "news"])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de"])
        rows.append(
            (doc_id, rng.choice(["law ", "x ", "x "]) * rng.randint(1, 9), lang, source)
        )
    targets = {
        "source": {"books": 0.3, "news": 0.3, "web": 0.4},
        "lang": {"de": 0.5, "en": 0.5},
        "topic": {"general": 0.6, "law": 0.4},
    }
    config = MixtureConfig(*map(MixtureTarget, targets.values()), token_share=0.3)
    result = compute_sampling_probabilities(make_docs_df(spark, rows), config).collect()
    token_budget = 0.3 * sum(row.n_tokens for row in result)
    for dimension, shares in targets.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert count_tokens_by(result, dimension, "probability") == pytest.approx(
            expected, rel=1e-3
        )
        assert count_tokens_by(result, dimension, "sampled") == pytest.approx(
            expected, rel=0.1
        )

    token_counts = np.zeros((3, 2, 2))
    probabilities = np.zeros((3, 2, 2))
    for row in result:
        cell = tuple(list(shares).index(row[name]) for name, shares in targets.items())
        token_counts[cell] += row.n_tokens
        probabilities[cell] = row.probability
    fitted_counts = token_counts.copy()
    for axis, shares in list(enumerate(targets.values())) * 100:
        view = np.moveaxis(fitted_counts, axis, -1)
        view *= token_budget * np.array(list(shares.values())) / view.sum(axis=(0, 1))
    assert probabilities == pytest.approx(fitted_counts / token_counts, rel=1e-3)


def test_fully_samples_scarce_source_and_excludes_unlisted_source(spark):
    sizes = {"rare": 5, "web": 100, "books": 50, "spam": 45}
    rows = [
        (n, "one", "en", source) for source, size in sizes.items() for n in range(size)
    ]
    weights = MixtureTarget({"rare": 5, "web": 2, "books": 1, "absent": 9})
    config = MixtureConfig(weights, token_share=0.4, topic_column="lang")
    result = compute_sampling_probabilities(make_docs_df(spark, rows), config).collect()
    expected = {"rare": 5, "web": 50, "books": 25, "spam": 0}
    assert count_tokens_by(result, "source", "probability") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("token_share", "expected"),
    [(0.0, [0, 0, 0, 0]), (0.5, [10, 27, 31, 32]), (1.0, [10, 27, 31, 132])],
)
def test_redistributed_budget_can_exhaust_further_sources(spark, token_share, expected):
    sizes = {"a": 10, "b": 27, "c": 31, "d": 132}
    rows = [(size, "word " * size, "en", source) for source, size in sizes.items()]
    config = MixtureConfig(MixtureTarget(exponent=0), token_share=token_share)
    result = compute_sampling_probabilities(make_docs_df(spark, rows), config).collect()
    assert count_tokens_by(result, "source", "probability") == pytest.approx(
        dict(zip(sizes, expected))
    )


def test_sources_and_per_language_cells_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 400)
    rows = [
        (n, "x " * (5 + n % 5), "en" if n % 3 else "de", f"site {n}")
        for n in range(3_000)
    ]
    docs_df = make_docs_df(spark, rows).checkpoint()
    config = MixtureConfig(lang=MixtureTarget(), token_share=0.3)
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(spark, no_coalesce_settings), measured(
        spark
    ) as shuffle_metrics:
        result = compute_sampling_probabilities(docs_df, config).collect()
    assert 0 < shuffle_metrics.largest_read < 500
    token_counts = count_tokens_by(result, "source")
    scale = (
        0.3
        * token_counts.total()
        / sum(tokens**0.5 for tokens in token_counts.values())
    )
    expected = {source: scale * tokens**0.5 for source, tokens in token_counts.items()}
    assert count_tokens_by(result, "source", "probability") == pytest.approx(expected)


def test_sample_documents_match_temperature_scaled_targets(spark, data_root):
    result = queries.source_mixture(spark, str(data_root / "sf0.1")).collect()
    for dimension, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.9)):
        token_counts = count_tokens_by(result, dimension)
        scale = (
            0.6
            * token_counts.total()
            / sum(tokens**exponent for tokens in token_counts.values())
        )
        expected = {
            value: scale * tokens**exponent for value, tokens in token_counts.items()
        }
        assert count_tokens_by(result, dimension, "probability") == pytest.approx(
            expected, rel=1e-3
        )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "", "en", "blank"),
        (None, "Law, football.", "en", None),
    ]
    rows += [(n, "a b", "en", "web") for n in range(3, 40)] * 2 + [
        (99, "x " * 10**6, "en", "web")
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    result = compute_sampling_probabilities(docs_df).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and len(set(result)) == len(by_id)
    assert by_id[1][1:5] == ("unknown", "unknown", "general", 0)
    assert by_id[None][1:5] == ("unknown", "en", "sport", 2)
    assert by_id[99].n_tokens == 10**6
    assert all(0 <= row.probability <= 1 for row in result)

    sampled_df = sample_mixture(docs_df.repartition(5))
    assert sampled_df.dtypes == docs_df.dtypes
    sampled_id_counts = Counter(
        row.doc_id for row in sampled_df.select("doc_id").collect()
    )
    assert sampled_id_counts == Counter(row.doc_id for row in result if row.sampled)


def test_empty_input(spark):
    assert compute_sampling_probabilities(make_docs_df(spark, [])).collect() == []
