"""Tests for passage deduplication using injected passages and an index of all 50-word spans."""

import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import queries, substring_dedup
from tallyard.llm.arrays import (
    GOLDEN_GAMMA,
    build_exact_shingles,
    hash_shingles,
    mix64,
    split_words,
)
from tallyard.llm.compact_windows import (
    PassageConfig,
    find_windows,
    merge_linked_intervals,
    link_windows,
    keep_first_document_per_key,
    assign_relay_partition,
    split_hot_windows,
)
from tallyard.llm.packets import pack_by_hash
from tallyard.llm.substring_dedup import remove_repeated_passages
from tallyard.session import default_settings
from tests.llm.corpora import (
    make_docs_df,
    replace_words,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.shuffles import list_shuffle_files


def assert_exact_duplicates_removed(texts: dict[int, str], result) -> None:
    first_seen = {}
    rows = result.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        is_removed = np.zeros(len(text), bool)
        for passage in row.passages:
            assert passage.source_id < row.doc_id and passage.similarity >= 0.8
            is_removed[passage.start : passage.end] = True
        assert row.removed_chars == is_removed.sum()
        assert row.text == "".join(
            char for char, removed in zip(text, is_removed) if not removed
        )
        word_spans = [word.span() for word in re.finditer(r"\S+", text, re.ASCII)]
        words = text.encode().lower().split()
        for start in range(len(words) - 49):
            span_hash = hash(tuple(words[start : start + 50]))
            if first_seen.setdefault(span_hash, row.doc_id) < row.doc_id:
                assert is_removed[
                    [offset for offset, _ in word_spans[start : start + 50]]
                ].all()


def find_duplicate_word_positions(texts: list[str]) -> set[tuple[int, int]]:
    """Return the ``(doc_id, word_index)`` pairs covered by duplicate 50-word spans.

    A span is a duplicate if a span in an earlier document has the same first and last
    shingles and a Jaccard similarity of at least 0.8.
    """
    seen = defaultdict(set)
    duplicate_positions = set()
    for doc_id, text in enumerate(texts):
        shingles = build_exact_shingles(text.encode().split(), 5)
        spans = [shingles[start : start + 46] for start in range(len(shingles) - 45)]
        for start, span in enumerate(spans):
            current = set(span)
            if any(
                len(current & prior) / len(current | prior) >= 0.8
                for prior in seen[span[0], span[-1]]
            ):
                duplicate_positions.update(
                    (doc_id, word_index) for word_index in range(start, start + 50)
                )
        for span in spans:
            seen[span[0], span[-1]].add(frozenset(span))
    return duplicate_positions


def test_windows_cover_each_span_once_with_its_minhash(rng):
    texts = pa.array(
        [
            random_text(rng, 900),
            "",
            random_text(rng, 49),
            random_text(rng, 50),
            "la la lu " * 400,
        ]
    )
    windows = find_windows(np.arange(5), texts, PassageConfig(hashes=1, votes=1))
    shingle_hashes, offsets = hash_shingles(split_words(texts), 5)
    expected = [
        (doc_id, start, mix64(doc_hashes[start : start + 46].min(keepdims=True))[0])
        for doc_id, doc_hashes in enumerate(
            np.split(mix64(shingle_hashes + GOLDEN_GAMMA), offsets[1:-1])
        )
        for start in range(len(doc_hashes) - 45)
    ]
    spans = [
        (w["doc"], w["first"] + n, w["key"]) for w in windows for n in range(w["count"])
    ]
    assert sorted(spans) == expected
    assert len(windows) < len(spans) / 12


def test_hot_windows_share_one_key_per_span_across_batches(rng):
    texts = pa.array([random_text(rng, 60)] * 100)
    config = PassageConfig()
    batches = [
        find_windows(np.arange(100) + first_id, texts, config) for first_id in (0, 100)
    ]
    split_batches = (
        split_hot_windows(batch, batches[0]["key"], config.span) for batch in batches
    )
    first_batch, second_batch = map(np.concatenate, split_batches)
    assert np.isin(first_batch["key"], second_batch["key"]).sum() == 11 * config.hashes


def test_hot_span_is_spread_across_relay_partitions(rng):
    text = pa.array([random_text(rng, 50)])
    config = PassageConfig(hashes=1, votes=1)
    spans_by_shard = defaultdict(list)
    for doc_id in range(400):
        windows = find_windows(np.array([doc_id]), text, config)
        _, spans = split_hot_windows(windows, windows["key"], config.span)
        (shard,) = pack_by_hash(
            spans, "key", range(10**6), assign_relay_partition(spans, 20)
        )["shard"].to_pylist()
        spans_by_shard[shard].append(spans)
    forwarded = np.concatenate(
        [
            keep_first_document_per_key(np.hstack(batches))
            for batches in spans_by_shard.values()
        ]
    )
    assert max(map(len, spans_by_shard.values())) < 40
    assert len(forwarded) == 20 and 0 in forwarded["doc"]


def test_removes_duplicates_across_relay_partitions(spark, rng, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT_WINDOWS", 10)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_SHARD", 5_000)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_RELAY", 20_000)
    common = random_words(rng, 80)
    snippets = [common[:45], common[20:75], common, common, ["ho"] * 70] * 30
    rng.shuffle(snippets)
    texts = [
        " ".join(random_words(rng, 30) + snippet + random_words(rng, 30))
        for snippet in snippets
    ]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = remove_repeated_passages(make_docs_df(spark, enumerate(texts)))
        assert_exact_duplicates_removed(dict(enumerate(texts)), result)


@pytest.mark.parametrize(
    "hot_windows, relay_bytes", [(20_000, 10**9), (10, 10**9), (10, 20_000)]
)
def test_removes_near_duplicates_of_common_passage(
    spark, rng, monkeypatch, hot_windows, relay_bytes
):
    monkeypatch.setattr(substring_dedup, "HOT_WINDOWS", hot_windows)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_RELAY", relay_bytes)
    common = random_text(rng, 80)
    # Every batch after the first starts with a near-duplicate that has no exact 50-word match.
    texts = [common] * 4
    for position in range(35, 45):
        texts += [replace_words(rng, common, [position]), *[common] * 3]
    docs = (
        make_docs_df(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        rows = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows if row.text] == [0]
    assert rows[0].text == common


def test_candidates_include_min_length_near_duplicates_but_not_shared_phrases(rng):
    texts, config = [], PassageConfig()
    for _ in range(500):
        original = random_text(rng, 50)
        variants = [
            original,
            replace_words(rng, original, [rng.randrange(50)]),
            original[:80],
        ]
        texts += [
            f"{random_text(rng, 60)} {variant} {random_text(rng, 60)}"
            for variant in variants
        ]
    windows = find_windows(np.arange(len(texts)), pa.array(texts), config)
    candidate_ids = np.unique(
        merge_linked_intervals(link_windows(windows, config), config)["doc_id"]
    )
    num_originals, num_near_duplicates, num_phrases = np.bincount(
        candidate_ids % 3, minlength=3
    )
    assert num_originals == 0 and num_near_duplicates >= 495 and num_phrases <= 5


def test_sample_documents(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")[["doc_id", "text"]].collect()
    )
    assert_exact_duplicates_removed(texts, queries.repeated_passages(spark, sample_dir))


def test_removes_only_injected_duplicate_passages(spark, rng):
    source = random_words(rng, 600)

    def get_excerpt(start: int, length: int) -> str:
        return " ".join(source[start : start + length])

    cases = [
        (get_excerpt(10, 50), True),
        (get_excerpt(70, 49), False),
        (get_excerpt(130, 60).replace(" ", "\n ").replace("a", "A"), True),
        (replace_words(rng, get_excerpt(200, 90), [45]), True),
        (f"{get_excerpt(300, 40)} inserted words {get_excerpt(340, 40)}", True),
        (replace_words(rng, get_excerpt(400, 120), range(5, 120, 10)), False),
    ]
    texts = [
        get_excerpt(0, 600),
        *(
            f"{random_text(rng, 70)} {passage} {random_text(rng, 70)}"
            for passage, _ in cases
        ),
    ]
    result = remove_repeated_passages(make_docs_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    removed = [
        [texts[row.doc_id][p.start : p.end] for p in row.passages]
        for row in result.collect()
    ]
    assert removed == [
        [],
        *([passage] if is_duplicate else [] for passage, is_duplicate in cases),
    ]


def test_remaining_text_is_independent_of_source_attribution(spark, rng):
    first = random_text(rng, 60)
    second = random_text(rng, 60)
    texts = [first, second, f"a {first} {second} b", f"c {first} {second} d"]
    rows = (
        remove_repeated_passages(make_docs_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [passage.source_id for passage in rows[2].passages] == [0, 1]
    assert [row.text for row in rows] == [first, second, "a  b", "c  d"]


@pytest.mark.parametrize("hot_windows", [10, 20_000])
def test_partial_duplicates_do_not_mask_source(
    spark, rng, monkeypatch, as_on_a_cluster, hot_windows
):
    monkeypatch.setattr(substring_dedup, "HOT_WINDOWS", hot_windows)
    monkeypatch.setattr(substring_dedup, "WORDS_PER_BUNDLE", 500)
    common = random_words(rng, 80)
    snippets = [common[:45], common[20:65], common[35:], *[common] * 90]
    # Two documents share one extra word after the common passage.
    snippets += [[*common, "further"]] * 2
    texts = [
        " ".join(random_words(rng, 30) + snippet + random_words(rng, 30))
        for snippet in snippets
    ]
    texts += ["ho " * 49 + word for word in random_words(rng, 9)]
    texts += ["ha " * 60 + "ho " * 70, "hi " * 20 + "ho " * 300 + "ha " * 200]
    result = remove_repeated_passages(make_docs_df(spark, enumerate(texts)))
    assert_exact_duplicates_removed(dict(enumerate(texts)), result)


@pytest.mark.parametrize("in_small_parts", [False, True])
def test_partial_duplicates_do_not_mask_near_duplicate(
    spark, rng, monkeypatch, request, in_small_parts
):
    if in_small_parts:
        request.getfixturevalue("as_on_a_cluster")
        monkeypatch.setattr(substring_dedup, "HOT_WINDOWS", 2)
        monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_RELAY", 20_000)
        monkeypatch.setattr("tallyard.llm.hidden_sources.TILE_CONTEXTS", 2)
    texts, edited_positions = [], []
    for i in range(30):
        words = random_words(rng, 120 if i % 3 == 2 else 80)
        passage, middle = " ".join(words), len(words) // 2
        fragments = [" ".join(words[start : start + 45]) for start in (0, 18, 35)]
        heavy_edits = [
            replace_words(rng, passage, range(start, 80, 15)) for start in (0, 5, 10)
        ]
        halves = [" ".join(words[start : start + 60]) for start in (0, 60)]
        snippets = [*(fragments, heavy_edits, halves)[i % 3], passage]
        snippets.append(replace_words(rng, passage, [middle]))
        texts += [
            f"{random_text(rng, 30)} {snippet} {random_text(rng, 30)}"
            for snippet in snippets
        ]
        edited_positions.append((len(texts) - 1, 30 + middle))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        rows = remove_repeated_passages(make_docs_df(spark, enumerate(texts))).collect()
    removed_positions = {
        (row.doc_id, word_index)
        for row in rows
        for word_index, word in enumerate(re.finditer(r"\S+", texts[row.doc_id]))
        if any(passage.start <= word.start() < passage.end for passage in row.passages)
    }
    assert len(rows) == len(texts)
    assert sum(position in removed_positions for position in edited_positions) == len(
        edited_positions
    )
    assert removed_positions == find_duplicate_word_positions(texts)


def test_completed_steps_clean_up_shuffle_files(spark, rng, monkeypatch):
    dataframe_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = dataframe_class.checkpoint
    # Keep references to the DataFrames so garbage collection cannot remove their shuffle files.
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    common = random_text(rng, 80)
    texts = [f"{random_text(rng, 200)} {common}" for _ in range(20)]
    files_before = list_shuffle_files(spark)
    result = remove_repeated_passages(make_docs_df(spark, enumerate(texts)))
    deadline = time.monotonic() + 10
    while (
        leaked_files := list_shuffle_files(spark) - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert checkpointed_dfs and not leaked_files
    assert_exact_duplicates_removed(dict(enumerate(texts)), result)


def test_handles_edge_case_rows(spark, rng):
    passage = random_text(rng, 60)
    intra_doc_repeat = random_text(rng, 60)
    long_text = random_text(rng, 200_000)
    cases = [
        ((None, passage), passage),
        ((1, None), ""),
        ((2, ""), ""),
        *[((3, passage), passage)] * 2,
        ((4, "another text"), "another text"),
        *[((4, passage), "")] * 2,
        (
            (5, f"{intra_doc_repeat} {intra_doc_repeat}"),
            f"{intra_doc_repeat} {intra_doc_repeat}",
        ),
        ((6, f"{long_text} {passage}"), f"{long_text} "),
        ((7, f"new {long_text}"), "new "),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, [row for row, _ in cases]))
    result = remove_repeated_passages(docs).select("doc_id", "text").collect()
    expected = [(doc_id, expected_text) for (doc_id, _), expected_text in cases]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
