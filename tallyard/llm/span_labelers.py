"""Candidate PII span detection and the noisy labeling functions that vote on each span.

A vote is 1 for PII, -1 for not PII and 0 to abstain. Every search in this module runs in time
linear in the length of the text.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

LABELERS = ("format", "gazetteer", "cue", "counter_cue", "boundary")
SHAPES = ("upper", "lower", "space", "separator", "assigned", "quoted", "short", "long")

_CONTEXT_CHARS = 40

# Gazetteers: common top-level domains, role mailboxes, card issuer prefixes, country calling
# codes, well-known access key prefixes, personal titles and common given names.
_DOMAINS = (".com", ".de", ".edu", ".es", ".fr", ".gov", ".io", ".net", ".org", ".uk")
_ROLE_MAILBOXES = (
    "admin",
    "info",
    "no-reply",
    "noreply",
    "postmaster",
    "support",
    "webmaster",
)
_ISSUERS = (
    "30",
    "34",
    "36",
    "37",
    "38",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
_CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+55",
    "+61",
    "+81",
    "+86",
    "+91",
)
_KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")
_TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
)
_GIVEN_NAMES = frozenset(
    """Ahmed Alice Ana Anna Antonio Barbara Carlos Carmen Charles Daniel David Elena Elizabeth Emily
    Emma Fatima Hans James Javier Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda Lucas
    Luis Maria María Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard
    Robert Sarah Sophie Stefan Susan Thomas Wei William""".split()
)

# Context words that indicate a non-personal identifier.
_COUNTER_CUES = frozenset(
    "build checksum commit digest hash invoice isbn order part serial sku tracking version".split()
)

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MASKED_DOMAIN = re.compile(
    r" ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
)
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\W\d_]+")

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]


@dataclass(frozen=True)
class PiiKind:
    """A PII type with its span finder, format check, gazetteer and cue words.

    If a kind has a ``rule``, that rule alone labels its spans. The labelers still vote on them,
    because the label model uses those votes to estimate each labeler's accuracy.
    """

    name: str
    find: SpanFinder
    cues: str
    gazetteer: Callable[[str], int] = lambda span: 0
    form: Callable[[str], int] | None = None
    rule: Callable[[str], bool] | None = None
    needs_digit: bool = True


class CandidateSpan(NamedTuple):
    """A span in code point offsets. ``evidence`` packs two bits per labeler, then one per shape."""

    kind: int
    start: int
    end: int
    passes_rule: bool | None
    evidence: int


def _make_regex_finder(pattern: str) -> SpanFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _make_email_finder(domain_pattern: re.Pattern, *markers: str) -> SpanFinder:
    """Build a finder that matches the domain and then scans backwards, never rescanning a word."""

    def find_emails(text: str) -> Iterator[tuple[int, int]]:
        last_end = scanned_to = 0
        if any(marker in text for marker in markers):
            for match in domain_pattern.finditer(text):
                min_start = max(last_end, scanned_to)
                start = min_start + len(
                    text[min_start : match.start()].rstrip(_LOCAL_PART)
                )
                scanned_to = match.start()
                if start < match.start():
                    last_end = match.end()
                    yield start, last_end

    return find_emails


def _make_labeler(
    accept_pattern: str, reject_pattern: str = "(?!)"
) -> Callable[[str], int]:
    accepts = re.compile(accept_pattern).fullmatch
    rejects = re.compile(reject_pattern).fullmatch
    return lambda span: -1 if rejects(span) else int(bool(accepts(span)))


def _extract_digits(span: str) -> str:
    return "".join(_DIGIT.findall(span))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_valid_octets(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _vote_on_ip_address(span: str) -> int:
    """Return 1 for a public IP address, -1 for an invalid one and 0 for reserved ranges."""
    try:
        return int(ipaddress.ip_address(span).is_global)
    except ValueError:
        return -1


def _vote_on_email(span: str) -> int:
    normalized = re.sub(r" ?[\[(]dot[\])] ?", ".", span.lower())
    return (
        -1
        if normalized.startswith(_ROLE_MAILBOXES)
        else int(normalized.endswith(_DOMAINS))
    )


def _vote_on_card_issuer(span: str) -> int:
    return 1 if _extract_digits(span).startswith(_ISSUERS) else -1


_MAIL_CUES = "contact correo courriel email mail write"
_IP_CUES = "address client host ip ipv login server"
_CARD_CUES = "amex card carte credit kreditkarte mastercard payment tarjeta visa"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_TITLE = rf"(?:{'|'.join(_TITLES)})\.?"
_NAME_WORD = "[A-Z][a-zß-öø-ÿ]++"

PII_KINDS = (
    PiiKind(
        "email",
        _make_email_finder(_MAIL_DOMAIN, "@"),
        _MAIL_CUES,
        _vote_on_email,
        rule=lambda span: True,
        needs_digit=False,
    ),
    PiiKind(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _IP_CUES,
        _vote_on_ip_address,
        rule=_has_valid_octets,
    ),
    PiiKind(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9]){15,}+"),
        _CARD_CUES,
        _vote_on_card_issuer,
        rule=lambda span: len(_extract_digits(span)) <= 19
        and _passes_luhn(_extract_digits(span)),
    ),
    PiiKind(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _PHONE_CUES,
        lambda span: int(span.startswith(_CALLING_CODES)),
        rule=lambda span: 8 <= len(_extract_digits(span)) <= 15,
    ),
    PiiKind(
        "masked_email",
        _make_email_finder(_MASKED_DOMAIN, "[at]", "(at)"),
        _MAIL_CUES,
        _vote_on_email,
        _make_labeler(r".*[\])., ][A-Za-z]{2,6}"),
        needs_digit=False,
    ),
    PiiKind(
        "secret",
        _make_regex_finder(r"(?a)(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+"),
        "apikey authorization bearer credential key passwd password secret token",
        lambda span: int(span.startswith(_KEY_PREFIXES)),
        _make_labeler(
            r"(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d){3}\w*", r"[\d_-]+|(?:[^-]+-){3}.*"
        ),
    ),
    PiiKind(
        "ipv6",
        _make_regex_finder(r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+"),
        _IP_CUES,
        _vote_on_ip_address,
        _make_labeler(r"(?:\w+:){7}\w+|.*::.*"),
    ),
    PiiKind(
        "short_card",
        _make_regex_finder(r"[0-9](?<![0-9.]{2})(?:[ -]?[0-9]){12,14}+"),
        _CARD_CUES,
        _vote_on_card_issuer,
        lambda span: 1 if _passes_luhn(_extract_digits(span)) else -1,
    ),
    PiiKind(
        "national_id",
        _make_regex_finder(r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])"),
        "insurance security social ssn taxpayer",
        form=_make_labeler(".*", r"(?:000|666|9..)-.*|...-00-.*|.*-0000"),
    ),
    PiiKind(
        "local_phone",
        _make_regex_finder(
            r"[(0-9](?<![0-9+.-].)[0-9]{1,4}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
        ),
        _PHONE_CUES,
        form=_make_labeler(r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}"),
    ),
    PiiKind(
        "name",
        _make_regex_finder(
            rf"{_NAME_WORD}(?:(?:{'|'.join(rf'(?<={title})' for title in _TITLES)})\.)?"
            rf"(?: [A-Z]\.)?(?: {_NAME_WORD}){{1,2}}"
        ),
        "author customer dear name named patient regards signed sincerely",
        lambda span: int(not _GIVEN_NAMES.isdisjoint(span.split()[:-1])),
        _make_labeler(rf"{_TITLE} .*", r"(\w+) \1\b.*"),
        needs_digit=False,
    ),
)


def find_candidates(text: str) -> list[CandidateSpan]:
    """Return the candidate spans in ``text``, ordered by kind and start offset.

    For kinds without a rule, spans that overlap an earlier candidate are skipped.
    """
    has_digit = bool(_DIGIT.search(text))
    covered = bytearray(len(text))
    candidates = []
    for kind_id, kind in enumerate(PII_KINDS):
        if kind.needs_digit and not has_digit:
            continue
        for start, end in kind.find(text):
            if kind.rule or covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                candidates.append(
                    CandidateSpan(
                        kind_id, start, end, *_evaluate_span(kind, text, start, end)
                    )
                )
    return candidates


def _evaluate_span(
    kind: PiiKind, text: str, start: int, end: int
) -> tuple[bool | None, int]:
    span = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARS) : start]
    passes_rule = kind.rule(span) if kind.rule else None
    context_words = set(_WORD.findall(left_context.lower()))
    votes = (
        2 * passes_rule - 1 if kind.rule else kind.form(span),
        kind.gazetteer(span),
        int(not context_words.isdisjoint(kind.cues.split())),
        -int(not context_words.isdisjoint(_COUNTER_CUES)),
        -int(left_context[-1:].isalnum() or text[end : end + 1].isalnum()),
    )
    shape_features = (
        span != span.lower(),
        span != span.upper(),
        " " in span,
        "-" in span or "." in span,
        left_context.rstrip(" \"'").endswith((":", "=")),
        left_context.endswith(('"', "'")),
        len(span) < 12,
        len(span) >= 30,
    )
    bits = [*(vote == label for vote in votes for label in (1, -1)), *shape_features]
    return passes_rule, sum(1 << pos for pos, bit in enumerate(bits) if bit)
