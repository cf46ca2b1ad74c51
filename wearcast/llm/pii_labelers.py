"""Cheap, noisy labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain."""

import re
from typing import NamedTuple

from wearcast.llm import pii_lexicon as lexicon
from wearcast.llm.pii_candidates import KINDS, Span, extract_digits, passes_luhn

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Standard format of each kind of PII.
_STANDARD_FORMATS = {
    "email": re.compile(r".{1,64}(?:@|.at.).{1,253}[A-Za-z]{2}"),
    "ip": re.compile(
        r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}|(?:\w+:){7}\w+|[\w:]+::[\w:]+"
    ),
    "card": re.compile(r"\d{15,16}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
    "phone": re.compile(r"\+?(?:\D{0,2}\d){8,15}"),
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "iban": re.compile(r"(?: ?\w){15,34}"),
    "secret": re.compile(r"(?:\D*\d+(?!\d)){3}.*|[A-Z0-9]{20}"),
    "address": re.compile(r"[1-9].*"),
}
# Binary span features (traits) passed to the classifier in addition to the votes.
_TRAIT_PATTERNS = tuple(
    map(re.compile, (r"[A-Z]", r"[a-z]", r" ", r"[_-]", r"^.{17}", r"^.{32}"))
)


class Mention(NamedTuple):
    """A candidate span's kind and text, with the lowercased context words immediately preceding it."""

    kind: str
    value: str
    before: frozenset[str]


def usual_form(mention: Mention) -> int:
    pattern = _STANDARD_FORMATS.get(mention.kind)
    return _vote(pattern.fullmatch(mention.value)) if pattern else 0


def check_digits(mention: Mention) -> int:
    if mention.kind == "card":
        return _vote(passes_luhn(extract_digits(mention.value)))
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return _vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return 0


def listed_as_personal(mention: Mention) -> int:
    value = mention.value.lower()
    match mention.kind:
        case "email":
            return int(re.split(r"\W", value)[-1] in lexicon.TOP_LEVEL_DOMAINS)
        case "card":
            return _vote(value.startswith(lexicon.CARD_PREFIXES))
        case "phone":
            return int(value.startswith(lexicon.CALLING_CODES))
        case "iban":
            return _vote(value[:2] in lexicon.IBAN_COUNTRIES)
        case "secret":
            return int(value.startswith(lexicon.SECRET_PREFIXES))
        case "name":
            given_name, surname = value.split(" ")
            return (
                (given_name in lexicon.GIVEN_NAMES) + (surname in lexicon.SURNAMES) - 1
            )
    return 0


def listed_as_impersonal(mention: Mention) -> int:
    value = mention.value.lower()
    match mention.kind:
        case "email":
            return -(value.partition("@")[0] in lexicon.ROLE_MAILBOXES)
        case "ip":
            return -value.startswith(lexicon.IMPERSONAL_IP_PREFIXES)
        case "name":
            words = set(value.split(" "))
            return -(len(words) == 1 or not words.isdisjoint(lexicon.NON_PERSON_WORDS))
    return 0


def personal_context(mention: Mention) -> int:
    return int(not mention.before.isdisjoint(lexicon.CONTEXT_KEYWORDS[mention.kind]))


def impersonal_context(mention: Mention) -> int:
    return -(not mention.before.isdisjoint(lexicon.IMPERSONAL_KEYWORDS))


LABELERS = (
    usual_form,
    check_digits,
    listed_as_personal,
    listed_as_impersonal,
    personal_context,
    impersonal_context,
)
N_TRAITS = len(_TRAIT_PATTERNS)


def extract_evidence(text: str, span: Span) -> tuple[int, ...]:
    """Return the index of the span's kind, each labeler's vote, and a 0/1 flag for each trait."""
    context_words = _WORD_PATTERN.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )
    mention = Mention(
        span.kind,
        text[span.start : span.end],
        frozenset(context_words[-_CONTEXT_WORDS:]),
    )
    traits = (
        int(pattern.search(mention.value) is not None) for pattern in _TRAIT_PATTERNS
    )
    return KINDS.index(span.kind), *(labeler(mention) for labeler in LABELERS), *traits


def _vote(condition: object) -> int:
    return 1 if condition else -1
