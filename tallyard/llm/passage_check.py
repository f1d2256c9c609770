"""Word-level verification of a document's candidate duplicate passages."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, count
from operator import sub
from statistics import mode

import numpy as np

from tallyard.llm.arrays import build_exact_shingles
from tallyard.llm.compact_windows import PassageConfig

_MATCH_RUN_PATTERN = re.compile(b"\1+")


def verify_passages(
    text: str, excerpts: list[dict], config: PassageConfig
) -> list[dict]:
    """Verify word ranges in a text against excerpts from their candidate sources.

    Returns sorted, non-overlapping passages with code point offsets. A passage adjacent to the
    previous one includes the whitespace between them, so the remaining text is the same whether
    a range is attributed to one source or to several.
    """
    words = text.encode().lower().split()
    matches = []
    for excerpt in excerpts:
        offset = excerpt["start"]
        doc_words = words[offset : excerpt["end"]]
        source_words = excerpt["words"].split()
        for start, end, similarity in similar_ranges(doc_words, source_words, config):
            matches.append(
                (offset + start, offset + end, excerpt["source_id"], similarity)
            )

    passages = _resolve_overlaps(matches)
    word_offsets = _get_word_offsets(text if passages else "")
    end_offsets = {
        passage["end"]: int(word_offsets[passage["end"] - 1, 1]) for passage in passages
    }
    for passage in passages:
        start = end_offsets.get(
            passage["start"], int(word_offsets[passage["start"], 0])
        )
        passage.update(start=start, end=end_offsets[passage["end"]])
    return passages


def _get_word_offsets(text: str) -> np.ndarray:
    """Return one ``(start, end)`` row of code point offsets per word."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def _resolve_overlaps(matches: list[tuple[int, int, int, float]]) -> list[dict]:
    """Drop nested ranges, merge same-source overlaps at their minimum similarity, trim the rest."""
    merged, covered_end = [], 0
    for start, end, source_id, similarity in sorted(
        matches, key=lambda m: (m[0], -m[1], m[2], -m[3])
    ):
        if end <= covered_end:
            continue
        if start < covered_end and merged[-1]["source_id"] == source_id:
            merged[-1].update(
                end=end, similarity=min(similarity, merged[-1]["similarity"])
            )
        else:
            start = max(start, covered_end)
            merged.append(
                dict(start=start, end=end, source_id=source_id, similarity=similarity)
            )
        covered_end = end
    return merged


def similar_ranges(
    doc_words: list[bytes], source_words: list[bytes], config: PassageConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield word ranges bounded by shared shingles that meet the length and similarity thresholds.

    Each run of shared shingles is extended to the farthest qualifying run within two spans.
    """
    if len(doc_words) < config.min_words:
        return
    if _join_with_space_padding(doc_words) in _join_with_space_padding(source_words):
        yield 0, len(doc_words), 1.0
        return
    shingle_size = config.shingle_words
    span = config.span
    # A shingle's id is its first position in the source; unmatched shingles get ids past its end.
    get_or_assign_id = {}.setdefault
    id_counter = count()
    source_shingles = list(
        map(
            get_or_assign_id,
            build_exact_shingles(source_words, shingle_size),
            id_counter,
        )
    )
    doc_shingles = list(
        map(get_or_assign_id, build_exact_shingles(doc_words, shingle_size), id_counter)
    )
    source_end = len(source_shingles)
    runs = [
        run.span()
        for run in _MATCH_RUN_PATTERN.finditer(
            bytes([shingle_id < source_end for shingle_id in doc_shingles])
        )
    ]
    match_prefix_sums = [0, *accumulate(end - start for start, end in runs)]
    num_duplicates = len(doc_shingles) - len(set(doc_shingles))
    covered_end, offset_cache = 0, {}

    def get_run_offset(run_idx: int) -> int:
        """Return the most common document-to-source position offset among a run's shingles."""
        if run_idx not in offset_cache:
            start, end = runs[run_idx]
            offsets = list(map(sub, doc_shingles[start:end], range(start, end)))
            offset_cache[run_idx] = (
                offsets[0]
                if 2 * offsets.count(offsets[0]) >= len(offsets)
                else mode(offsets)
            )
        return offset_cache[run_idx]

    for first_run, (start, first_end) in enumerate(runs):
        for last_run in reversed(
            range(first_run, bisect_left(runs, (first_end + 2 * span,)))
        ):
            end, num_matched = (
                runs[last_run][1],
                match_prefix_sums[last_run + 1] - match_prefix_sums[first_run],
            )
            if end <= covered_end or end - start < span:
                break
            # Gaps between runs bound the similarity, pruning most ranges before any set is built.
            if (
                num_matched / max(num_matched, end - start - num_duplicates)
                < config.similarity
            ):
                continue
            doc_set = set(doc_shingles[start:end])
            source_set = set(
                source_shingles[
                    max(0, start + get_run_offset(first_run)) : end
                    + get_run_offset(last_run)
                ]
            )
            overlap = len(doc_set & source_set)
            similarity = overlap / (len(doc_set) + len(source_set) - overlap)
            if similarity >= config.similarity:
                covered_end = end
                yield start, end + shingle_size - 1, similarity
        if covered_end < first_end and first_end - start >= span:
            yield from _find_verbatim_spans(
                doc_words, source_words, range(start, first_end), config
            )


def _find_verbatim_spans(
    doc_words: list[bytes], source_words: list[bytes], run: range, config: PassageConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield exact matches span by span, as a run in repetitive text may have no single offset."""
    source_text = _join_with_space_padding(source_words)
    for start in range(run.start, run.stop - config.span + 1):
        end = start + config.min_words
        if _join_with_space_padding(doc_words[start:end]) in source_text:
            yield start, end, 1.0


def _join_with_space_padding(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])
