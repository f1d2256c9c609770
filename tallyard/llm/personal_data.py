"""PII detection using weak supervision, with no manually labelled data.

A single pass extracts candidate spans and collects votes from regex, gazetteer and context
labelers. Spark counts evidence patterns across the corpus; there are at most 3^5 * 2^8 per PII
kind, regardless of corpus size. EM estimates each labeler's accuracy from these counts, and its
posteriors train the span classifier, which runs as a Spark expression on the stored candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.rows import valid_utf8_text
from tallyard.llm.span_labelers import (
    PII_KINDS,
    LABELERS,
    SHAPES,
    CandidateSpan,
    find_candidates,
)
from tallyard.llm.weak_supervision import (
    compute_posteriors,
    estimate_accuracies,
    fit_logistic,
)
from tallyard.scratch import checkpoint

RULE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.rule)

_VOTE_BITS = 2 * len(LABELERS)
_EVIDENCE_BITS = _VOTE_BITS + len(SHAPES)
# Downweight spans where all labelers abstain, so the model generalizes to them from similar spans.
_ABSTAIN_WEIGHT = 0.25


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and span classifier weights for each PII kind."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, sorted by kind and start offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` code point offsets, and a
    ``probability``. Email and IP addresses, card numbers and international phone numbers are
    detected ``by_rule`` and always included; the classifier detects the other kinds. Null and empty
    texts have no spans. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    candidates = checkpoint(label_candidates(docs))
    return classify_spans(candidates, train_span_model(candidates))


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and span ``candidates`` with their labeler votes."""
    field_types = (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int32())
    arrow_type = pa.list_(pa.struct(zip(CandidateSpan._fields, field_types)))

    @F.arrow_udf(
        "array<struct<kind:int, start:int, end:int, passes_rule:boolean, evidence:int>>"
    )
    def extract_candidates(texts: pa.Array) -> pa.Array:
        return pa.array([find_candidates(text.as_py()) for text in texts], arrow_type)

    return docs.select(
        "doc_id", extract_candidates(valid_utf8_text()).alias("candidates")
    )


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Train the span model on the full output of :func:`label_candidates`.

    Labeler accuracies are first estimated across all PII kinds. The pooled estimate is then used as
    the prior for each kind, which stabilizes the estimates for rare kinds.
    """
    pattern_counts = (
        candidates.select(F.inline("candidates")).groupBy("kind", "evidence").count()
    )
    kinds, evidence, counts = (
        np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 3).T
    )
    features = evidence[:, None] >> np.arange(_EVIDENCE_BITS) & 1
    votes = features[:, 0:_VOTE_BITS:2] - features[:, 1:_VOTE_BITS:2]
    sample_weights = counts * np.where(votes.any(axis=1), 1, _ABSTAIN_WEIGHT)
    pooled_accuracies = estimate_accuracies(votes, counts)

    accuracies, weights = {}, {}
    for kind_idx, kind in enumerate(PII_KINDS):
        kind_mask = kinds == kind_idx
        kind_accuracies = estimate_accuracies(
            votes[kind_mask], counts[kind_mask], pooled_accuracies
        )
        soft_labels = compute_posteriors(votes[kind_mask], kind_accuracies)
        accuracies[kind.name] = dict(zip(LABELERS, kind_accuracies.tolist()))
        weights[kind.name] = fit_logistic(
            features[kind_mask], soft_labels, sample_weights[kind_mask]
        ).tolist()
    return SpanModel(accuracies, weights)


def classify_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Keep candidates that pass their rule or, if they have none, have a probability above 0.5."""
    kind_names = F.lit([kind.name for kind in PII_KINDS])
    weights = F.lit([model.weights[kind.name] for kind in PII_KINDS])

    def score_candidate(candidate: Column) -> Column:
        kind_weights = weights[candidate["kind"]]
        passes_rule = candidate["passes_rule"]
        terms = (
            kind_weights[bit] * F.getbit(candidate["evidence"], F.lit(bit))
            for bit in range(_EVIDENCE_BITS)
        )
        model_probability = 1 / (1 + F.exp(-sum(terms, kind_weights[_EVIDENCE_BITS])))
        return F.struct(
            kind_names[candidate["kind"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            passes_rule.isNotNull().alias("by_rule"),
            F.coalesce(passes_rule.cast("double"), model_probability).alias(
                "probability"
            ),
        )

    spans = F.filter(
        F.transform("candidates", score_candidate),
        lambda span: span["probability"] > 0.5,
    )
    return candidates.select("doc_id", spans.alias("spans"))
