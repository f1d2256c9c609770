"""Test the tiled search against a brute-force scan of earlier sources. All texts are synthetic."""

import pyarrow as pa
import pytest

from tallyard.llm import hidden_sources
from tallyard.llm.arrays import build_exact_shingles
from tallyard.llm.compact_windows import PassageConfig
from tallyard.llm.passage_check import similar_ranges
from tests.llm.corpora import replace_words, random_text, random_words


def search(rows: list[tuple], config: PassageConfig) -> list[tuple]:
    """Return the matching ranges in rows of ``(tile, doc_id, start, words, flags, is_source)``."""
    tiles = pa.table(list(map(list, zip(*rows))), schema=hidden_sources._CONTEXTS)
    matches = hidden_sources._search_tiles(tiles, config)
    return sorted(tuple(row.values()) for row in matches.to_pylist())


def find_sources_brute_force(rows: list[tuple], config: PassageConfig) -> list[tuple]:
    matches, width = [], config.shingle_words
    sources = sorted(row[:4] for row in rows if row[5])
    for tile, doc_id, start, text, flags, _ in rows:
        words = text.encode().split()
        unmatched_mask = bytearray(flags or b"")
        for source_tile, source_id, source_start, source_text in sources:
            if source_tile != tile or source_id >= doc_id or 1 not in unmatched_mask:
                continue
            source_words = source_text.encode().split()
            unmatched_before = unmatched_mask.count(1)
            shared_mask = map(
                set(build_exact_shingles(source_words, width)).__contains__,
                build_exact_shingles(words, width),
            )
            if b"\1" * config.shared_run in bytes(shared_mask):
                for low, high, _ in similar_ranges(words, source_words, config):
                    unmatched_mask[low:high] = bytes(high - low)
            if unmatched_mask.count(1) < unmatched_before:
                ranges = (
                    start,
                    start + len(words),
                    source_start,
                    source_start + len(source_words),
                )
                matches.append((doc_id, source_id, *ranges))
    return sorted(matches)


def test_sources_just_below_threshold_skip_word_level_comparison(rng, monkeypatch):
    comparisons = []
    monkeypatch.setattr(
        hidden_sources,
        "similar_ranges",
        lambda *args: comparisons.append(args) or similar_ranges(*args),
    )
    passage = random_text(rng, 60)
    duplicate_ids = range(200, 220)
    # Jaccard similarity is 51/61 when one text has an edit, and 46/66 when both do.
    rows = [
        (0, doc_id, 0, replace_words(rng, passage, [26]), None, True)
        for doc_id in range(150)
    ]
    rows.append((0, 150, 0, passage, None, True))
    rows += [
        (0, doc_id, 0, replace_words(rng, passage, [35]), b"\1" * 60, False)
        for doc_id in duplicate_ids
    ]
    assert search(rows, PassageConfig()) == [
        (doc_id, 150, 0, 60, 0, 60) for doc_id in duplicate_ids
    ]
    assert len(comparisons) == len(duplicate_ids)


@pytest.mark.parametrize(
    "passages", [PassageConfig(), PassageConfig(12, 1, 0.7), PassageConfig(20, 3, 0.6)]
)
def test_sources_covering_unmatched_words_are_not_pruned(rng, passages):
    rows, min_words = [], passages.min_words
    for tile, num_contexts in enumerate([1, 2, 5, 30, 30, 30, 100, 100, 100]):
        vocab = random_words(rng, 3)
        repeated_words = [
            word
            for word in rng.choices(vocab, k=40)
            for _ in range(rng.randint(3, min_words))
        ]
        base_words = [
            random_words(rng, 2 * min_words),
            rng.choices(vocab, k=2 * min_words),
            repeated_words,
        ][tile % 3]
        for _ in range(num_contexts):
            start = rng.randrange(min_words // 2)
            words = base_words[
                start : start + min_words + rng.randint(3, min_words // 2)
            ]
            for position in rng.choices(range(min_words), k=rng.randrange(4)):
                words[position : position + 1] = rng.choices(
                    [*vocab, *random_words(rng, 3)], k=rng.randrange(3)
                )
            unmatched_rate = rng.choice([0, 0.03, 0.3, 1])
            flags = bytes(rng.random() < unmatched_rate for _ in words)
            role_fields = flags if 1 in flags else None, rng.random() < 0.9
            rows.append(
                (
                    tile,
                    rng.randrange(-5, num_contexts),
                    start,
                    " ".join(words),
                    *role_fields,
                )
            )
    expected = find_sources_brute_force(rows, passages)
    assert len(expected) > 100
    assert search(rows, passages) == expected
