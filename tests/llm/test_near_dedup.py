"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import near_dedup, outsiders, queries
from tallyard.llm.minhash import (
    SimilarityConfig,
    MinHashSketcher,
    find_candidate_matches,
)
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    make_docs_df,
    replace_words,
    random_text,
    with_conflicting_columns,
    random_words,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def is_near_duplicate(left: set, right: set) -> bool:
    overlap = len(left & right)
    return bool(left) and 100 * overlap >= 80 * (len(left) + len(right) - overlap)


def deduplicate_brute_force(rows, width: int) -> Counter:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if components[left] != components[right] and is_near_duplicate(
            shingle_sets[left], shingle_sets[right]
        ):
            new_root, old_root = sorted((components[left], components[right]))
            components = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in components.items()
            }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


@pytest.mark.parametrize("size", [5, 50, 2_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(1)
    sketcher = MinHashSketcher(SimilarityConfig())
    agreements = []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, dtype=np.uint64)
        full_signature, subset_signature = (
            sketcher.signature(np.sort(hashes))
            for hashes in (union, union[size // 5 :])
        )
        agreements.append(full_signature == subset_signature)
    assert np.mean(agreements) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(agreements, (200, 40, 6)).all(axis=2).any(axis=1).all()


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(rng):
    base_text = random_text(rng, 140)
    texts = [
        replace_words(rng, base_text, rng.sample(range(140), rng.randrange(14)))
        for _ in range(80)
    ]
    texts = [text.rsplit(" ", rng.randrange(20))[0] for text in texts]
    sketches = MinHashSketcher(SimilarityConfig(2)).sketch(pa.array(texts))
    sizes = sketches.field("n_shingles").to_numpy()
    parities = sketches.field("parity").to_pylist()
    candidates = find_candidate_matches(sizes, parities, np.arange(80), 80)
    candidate_pairs = {
        (left, right)
        for left, neighbors in candidates
        for right in neighbors
        if left < right
    }
    shingle_sets = [shingles(text, 2) for text in texts]
    duplicate_pairs = {
        (a, b)
        for a, b in combinations(range(80), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    }
    assert duplicate_pairs <= candidate_pairs
    assert len(candidate_pairs) < 2 * len(duplicate_pairs)


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(
        to_sorted_rows(queries.near_duplicates(spark, data_dir))
    ) == deduplicate_brute_force(rows, 2)


def test_transitive_matches_ties_and_skewed_group_at_threshold(
    spark, rng, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(outsiders, "TILE_MEMBERS", 10)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_TASK", 20)
    base_text = random_text(rng, 100)
    chain_words = random_words(rng, 400)
    threshold_words = random_words(rng, 101)
    texts = [
        replace_words(rng, base_text, rng.sample(range(100), rng.randint(2, 5)))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:81]),
        " ".join(threshold_words[21:]),
        *[texts[0]] * 90,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    result_df = near_dedup.find_near_duplicates(
        make_docs_df(spark, rows), SimilarityConfig(2)
    )
    assert Counter(to_sorted_rows(result_df)) == deduplicate_brute_force(rows, 2)


def test_links_duplicates_when_neither_matches_bucket_representative(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(MinHashSketcher, "_buckets", lambda self, shingles: [0])
    originals = [random_text(rng, 80) for _ in range(10)]
    rows = list(enumerate(originals + [text + " more" for text in originals[1:]]))
    result_df = near_dedup.find_near_duplicates(make_docs_df(spark, rows))
    assert Counter(to_sorted_rows(result_df)) == deduplicate_brute_force(rows, 5)


def test_documents_sharing_only_a_passage_are_pruned_before_tiling(
    spark, rng, monkeypatch
):
    tiled_row_counts = []
    original_in_tiles = outsiders._in_tiles

    def spy_in_tiles(members_df):
        tiled_row_counts.append(members_df.count())
        return original_in_tiles(members_df)

    monkeypatch.setattr(outsiders, "_in_tiles", spy_in_tiles)
    monkeypatch.setattr(outsiders, "TILE_MEMBERS", 3)
    passage = random_text(rng, 100)
    texts = [f"{passage} {random_text(rng, 20)}" for _ in range(200)]
    rows = list(enumerate(texts + [text + " more" for text in texts[:50]]))
    result_df = near_dedup.find_near_duplicates(make_docs_df(spark, rows))
    assert Counter(to_sorted_rows(result_df)) == deduplicate_brute_force(rows, 5)
    assert tiled_row_counts[0] < 20


def test_edge_case_rows(spark, rng):
    long_text = random_text(rng, 150_000)
    cases = [
        ((1, None), (0, 1)),
        ((2, ""), (0, 2)),
        ((3, " \n"), (0, 3)),
        ((4, "Few\twords"), (1, 4)),
        ((4, "Few\twords"), (1, 4)),
        ((5, "few WORDS "), (1, 4)),
        ((6, "few\xa0words"), (1, 6)),
        ((6, "É"), (1, 6)),
        ((7, "é"), (1, 7)),
        ((None, "few words"), (1, None)),
        ((8, long_text), (149_996, 8)),
        ((9, f"{random_text(rng, 10_000)} {long_text}"), (159_996, 8)),
        ((10, f"{long_text} {random_text(rng, 50_000)}"), (199_996, 10)),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, [row for row, _ in cases]))
    expected = Counter(
        (row[0], num_shingles, root, row[0] == root)
        for row, (num_shingles, root) in cases
    )
    assert Counter(to_sorted_rows(near_dedup.find_near_duplicates(docs_df))) == expected
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_rows(deduped_df.select("doc_id")) == [
        (n,) for n in (1, 10, 2, 3, 4, 6, 6, 7, 8, None)
    ]


def test_empty_input(spark):
    assert near_dedup.find_near_duplicates(make_docs_df(spark, [])).collect() == []
