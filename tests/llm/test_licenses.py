"""Test license scanning against brute-force containment of every template in every window."""

import re

import pytest

from tallyard.llm import queries
from tallyard.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyard.llm.licenses import MatchConfig, scan_licenses
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    make_docs_df,
    replace_words,
    random_text,
    with_conflicting_columns,
)


def shingles(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def by_brute_force(text: str) -> list[tuple[str, float]]:
    words = re.findall(r"[^\W_]+", text.lower())
    matches = set()
    shingles_by_width = {width: shingles(words, width) for width in range(3, 6)}
    for template in TEMPLATES:
        template_words = re.findall(r"[^\W_]+", template.text.lower())
        template_shingles = shingles(template_words, min(5, len(template_words)))
        doc_shingles = shingles_by_width[len(template_shingles[0])]
        template_set = set(template_shingles)
        stride = MatchConfig().stride(len(template_shingles))
        for start in range(
            0, 0 if template_set.isdisjoint(doc_shingles) else len(doc_shingles), stride
        ):
            containment = len(
                template_set.intersection(doc_shingles[start : start + 2 * stride])
            ) / len(template_set)
            if containment >= 0.8:
                matches.add((template.license, template.family, containment))
    best_by_family = {
        family: max(c for _, f, c in matches if f == family) for _, family, _ in matches
    }
    return sorted(
        (name, containment)
        for name, family, containment in matches
        if containment == best_by_family[family]
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")[["doc_id", "text"]].collect()
    )
    result = queries.document_licenses(spark, sample_dir).collect()
    assert len(result) == len(texts)
    assert len({name for row in result for name in row.licenses}) >= 5
    assert all(row.matches == by_brute_force(texts[row.doc_id]) for row in result)


def test_detects_notices_at_any_offset_and_scores_edits_exactly(spark, rng):
    notices = [template.text.upper().replace(" ", "\n * ") for template in TEMPLATES]
    for template in TEMPLATES * 3:
        num_words = len(template.text.split())
        notices.append(
            replace_words(
                rng, template.text, rng.sample(range(num_words), rng.randint(1, 2))
            )
        )
    texts = [
        f"{random_text(rng, rng.randrange(150))} {notice} {random_text(rng, 9)}"
        for notice in notices
    ]
    result = (
        scan_licenses(make_docs_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in result[: len(TEMPLATES)]] == [
        [t.license] for t in TEMPLATES
    ]
    assert [row.matches for row in result] == list(map(by_brute_force, texts))
    assert any(0.8 <= match.containment < 1 for row in result for match in row.matches)


@pytest.mark.parametrize("band_rows", [1, 2])
def test_uses_fewest_lsh_bands_that_meet_false_negative_bound(band_rows):
    num_bands = MatchConfig(band_rows=band_rows).bands(
        template_shingles=40, window_shingles=128
    )
    band_miss_rate = 1 - (32 / 136) ** band_rows
    assert band_miss_rate**num_bands <= 1e-4 < band_miss_rate ** (num_bands - 1)


def test_edge_case_rows_and_ties(spark, rng):
    dual_license_text = "GNU General Public License v2 or GNU General Public License v3"
    rows = [
        (1, None),
        (2, ""),
        (3, dual_license_text),
        (3, dual_license_text),
        (3, "all rights"),
    ]
    rows += [
        (4, random_text(rng, 200_000) + " under the MIT license"),
        (None, "All rights reserved"),
    ]
    result_df = scan_licenses(with_conflicting_columns(make_docs_df(spark, rows)))
    assert to_sorted_rows(result_df.drop("matches")) == [
        (1, []),
        (2, []),
        *[(3, ["GPL-2.0", "GPL-3.0"])] * 2,
        (3, []),
        (4, ["MIT"]),
        (None, ["all-rights-reserved"]),
    ]
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_custom_license_templates(spark):
    docs_df = make_docs_df(spark, [(1, "Strictly CONFIDENTIAL.")])
    assert scan_licenses(
        docs_df, [LicenseTemplate("ours", "", "confidential")]
    ).first().licenses == ["ours"]
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(docs_df, [LicenseTemplate("blank", "", "...")])
