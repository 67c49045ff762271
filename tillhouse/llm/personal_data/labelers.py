"""Candidate generation and labeling functions for PII that patterns alone cannot identify.

A labeler votes 1 for PII, -1 for non-PII, or 0 to abstain. There are three families: regex labelers
check the candidate's format, gazetteer labelers look up its words, and context labelers inspect the
preceding text.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from tillhouse.llm.personal_data.patterns import (
    Span,
    extract_digits,
    has_digit,
    passes_luhn,
)

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers for English, French, German and Spanish: common given names and surnames, titles, street
# types, top-level domains, API key prefixes, and stopwords for person names.
_GIVEN_NAMES = _to_word_set(
    "alice ana andreas anna antonio barbara bob carlos carmen charles daniel david elizabeth emily "
    "emma francisco hans james jane jean jennifer jessica john josé joseph juan julia karen klaus "
    "laura linda lisa luis manuel maria maría marie mark mary michael michel nicolas patricia paul "
    "peter pierre richard robert sabine sarah sophie stefan susan thomas william wolfgang"
)
_SURNAMES = _to_word_set(
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcía garcia "
    "gonzález jackson johnson jones laurent lópez martin martínez meyer miller moreau müller pérez "
    "rodríguez sánchez schmidt schneider smith taylor thompson wagner weber williams wilson"
)
_TITLES = _to_word_set(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
)
_STREET_WORDS = _to_word_set(
    "ave avenida avenue blvd boulevard calle drive lane road rue street"
)
_TOP_LEVEL_DOMAINS = _to_word_set("com de edu es fr gov io net org uk")
_API_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")
_NAME_STOPWORDS = _to_word_set(
    "and bank city commons company county das der des die el foundation general gmbh inc "
    "international la le les license los ltd new north of public software south states street the "
    "this und united university version"
)
# Keywords indicating that the following number or code does not identify a person.
_NON_PII_KEYWORDS = _to_word_set(
    "build checksum commit invoice isbn order serial sha sku tracking version"
)

_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-Ý][a-zß-ÿ]{1,30}+"
_OBFUSCATED_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"


class EntityType(NamedTuple):
    """A PII entity type and its detection rules.

    ``worth_searching`` is a cheap prefilter on the text, ``pattern`` is a high-recall candidate
    regex, ``strict`` is a high-precision regex, and ``cues`` are context keywords.
    """

    name: str
    worth_searching: Callable[[str], bool]
    pattern: str
    strict: str | None
    cues: frozenset[str]


ENTITY_TYPES = (
    EntityType(
        "masked_email",
        lambda text: any(marker in text for marker in ("at]", "at)", " at ")),
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_OBFUSCATED_AT_PATTERN}[\w-]{{1,63}}+(?:(?:{_OBFUSCATED_DOT_PATTERN}|\.)[\w-]{{1,63}}+){{1,5}}",
        r".*[\[(]at[\])].*",
        _to_word_set("contact courriel correo email mail write"),
    ),
    EntityType(
        "account",
        has_digit,
        r"(?<![\w+])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3}"
        r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)(?!\w)",
        r"[3-6][0-9]{3}(?:[ -]?[0-9]){11,12}|[A-Z].*",
        _to_word_set(
            "account carte card compte cuenta iban karte konto mastercard tarjeta visa"
        ),
    ),
    EntityType(
        "national_id",
        has_digit,
        r"(?<![\w-])(?:[0-9]{3}-?[0-9]{2}-?[0-9]{4}|[0-9]{8}[A-Z])(?![\w-])",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _to_word_set("ausweis dni passport security ssn"),
    ),
    EntityType(
        "local_phone",
        has_digit,
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?!\w)",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        _to_word_set(
            "call fax mobile phone tel telefon telephone teléfono tél téléphone"
        ),
    ),
    EntityType(
        "birth_date",
        has_digit,
        r"(?<!\w)(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        None,
        _to_word_set("birth birthday born dob geboren nacida nacido né née"),
    ),
    EntityType(
        "address",
        has_digit,
        rf"(?<![\w.-])[0-9]{{1,5}},?(?: (?:{_CAPITALISED_WORD_PATTERN}|rue|avenue|calle)\b){{2,4}}",
        None,
        _to_word_set("address adresse dirección habite live lives vive wohnt"),
    ),
    EntityType(
        "secret",
        has_digit,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+(?![\w-])",
        None,
        _to_word_set("apikey bearer key passwd password secret token"),
    ),
    EntityType(
        "name",
        bool,
        rf"[A-ZÀ-Ý](?<!\w.)[a-zß-ÿ]{{1,30}}+(?: {_CAPITALISED_WORD_PATTERN}\b){{1,3}}",
        None,
        _TITLES | _to_word_set("dear heiße llamo name regards sincerely"),
    ),
)


class Candidate(NamedTuple):
    """A candidate match with its lowercased words and the preceding text and words."""

    kind: EntityType
    text: str
    words: list[str]
    before: str
    words_before: list[str]


def _vote_strict_format(it: Candidate) -> int:
    return int(bool(it.kind.strict and re.fullmatch(it.kind.strict, it.text)))


def _vote_checksum(it: Candidate) -> int:
    if it.kind.name != "account":
        return 0
    if it.text[0].isdigit():
        return 1 if passes_luhn(extract_digits(it.text)) else -1
    iban = it.text.replace(" ", "")
    return (
        1
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        else -1
    )


def _vote_implausible_number(it: Candidate) -> int:
    if it.kind.name in ("name", "address"):
        return -(len(set(it.words)) < len(it.words))
    digits = extract_digits(it.text)
    too_short = it.kind.name == "local_phone" and len(digits) < 7
    return -bool(too_short or re.fullmatch(r"(.)\1{5,}|0?1234567.*", digits))


def _vote_dictionary_match(it: Candidate) -> int:
    match it.kind.name:
        case "name":
            return int(not _GIVEN_NAMES.isdisjoint(it.words[:-1]))
        case "address":
            return int(not _STREET_WORDS.isdisjoint(it.words))
        case "masked_email":
            return int("dot" in it.words and it.words[-1] in _TOP_LEVEL_DOMAINS)
    return int(it.text.startswith(_API_KEY_PREFIXES))


def _vote_surname(it: Candidate) -> int:
    return int(it.kind.name == "name" and not _SURNAMES.isdisjoint(it.words[1:]))


def _vote_stopword(it: Candidate) -> int:
    return -(it.kind.name == "name" and not _NAME_STOPWORDS.isdisjoint(it.words))


def _vote_context_keyword(it: Candidate) -> int:
    return int(not it.kind.cues.isdisjoint(it.words_before + it.words[:1]))


def _vote_non_pii_context(it: Candidate) -> int:
    return -(not _NON_PII_KEYWORDS.isdisjoint(it.words_before[-2:]))


class Labeler(NamedTuple):
    """A labeling function with its family and prior accuracy."""

    family: str
    vote: Callable[[Candidate], int]
    assumed_accuracy: float


LABELERS = (
    Labeler("regex", _vote_strict_format, 0.85),
    Labeler("regex", _vote_checksum, 0.8),
    Labeler("regex", _vote_implausible_number, 0.98),
    Labeler("gazetteer", _vote_dictionary_match, 0.8),
    Labeler("gazetteer", _vote_surname, 0.62),
    Labeler("gazetteer", _vote_stopword, 0.9),
    Labeler("context", _vote_context_keyword, 0.9),
    Labeler("context", _vote_non_pii_context, 0.95),
)

# Context features used by the classifier alongside the votes: the candidate starts a sentence, is the
# value in a key-value pair, follows a quote or bracket, or closely follows a number or email address.
FEATURE_PATTERNS = (r"(?:^|[.!?\n])\s*$", r"[:=]\W*$", r"[\"'(<]$", r"[0-9@]")


def generate_candidates(text: str) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Yield each span that has a positive vote, with its votes followed by its context features."""
    prefilters = {entity_type.worth_searching for entity_type in ENTITY_TYPES}
    passed_prefilters = {prefilter for prefilter in prefilters if prefilter(text)}
    for entity_type in ENTITY_TYPES:
        for match in (
            re.finditer(entity_type.pattern, text)
            if entity_type.worth_searching in passed_prefilters
            else ()
        ):
            context = text[max(match.start() - _CONTEXT_CHARS, 0) : match.start()]
            words, context_words = (
                _WORD_PATTERN.findall(part.lower()) for part in (match[0], context)
            )
            candidate = Candidate(
                entity_type, match[0], words, context, context_words[-_CONTEXT_WORDS:]
            )
            votes = [labeler.vote(candidate) for labeler in LABELERS]
            if 1 in votes:
                context_features = (
                    int(bool(re.search(pattern, context)))
                    for pattern in FEATURE_PATTERNS
                )
                yield Span(entity_type.name, *match.span()), (*votes, *context_features)
