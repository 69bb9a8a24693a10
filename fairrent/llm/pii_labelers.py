"""Strict rules, candidate patterns and labeling functions for PII detection."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

FOR, AGAINST, ABSTAIN = 1, -1, 0
CONTEXT_CHARACTERS, CONTEXT_WORDS = 48, 3


class Span(NamedTuple):
    """A text span given as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A potential PII span with its text, lowercased words and lowercased context words."""

    span: Span
    text: str
    words: list[str]
    before: list[str]
    after: list[str]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def is_ip_address(text: str) -> bool:
    """Return whether every octet of a dotted-decimal string is at most 255."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_account_number(text: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


class Rule(NamedTuple):
    """A pattern whose valid matches are always PII, with an RE2 prefilter (``hint``) for them."""

    kind: str
    hint: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]

    def spans(self, text: str) -> Iterator[Span]:
        """Return the leftmost non-overlapping matches, excluding those that fail validation."""
        matches = self.pattern.finditer(text)
        return (
            Span(self.kind, *match.span())
            for match in matches
            if self.is_valid(match[0])
        )


# The assertions only skip start positions that already failed, so long runs match in linear time.
RULES = (
    Rule(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    Rule(
        "ip",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        is_ip_address,
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9]){12}",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9]",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
)


class EntityType(NamedTuple):
    """A PII entity type with the patterns and word lists used by the labelers.

    ``loose`` matches candidates, using its ``span`` group if present, and must be valid in both
    ``re`` and RE2. ``usual`` matches the typical format of real values. ``words`` and ``prefixes``
    form the gazetteer, and ``cues`` are context keywords that precede the entity.
    """

    loose: str
    usual: str = ""
    cues: frozenset[str] = frozenset()
    words: frozenset[str] = frozenset()
    prefixes: tuple[str, ...] = ()


def _to_word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Word lists for English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Way"
GIVEN_NAMES = """
    james john robert michael william david richard thomas daniel paul peter mary patricia jennifer
    linda elizabeth susan sarah emma anna laura hans klaus stefan wolfgang andreas ursula sabine
    petra jean pierre michel philippe nicolas marie nathalie isabelle sophie antonio manuel josé
    francisco juan carlos maría carmen ana lucía
"""
COMMON_WORDS = """
    the a an of and in on for to this that new north south east west united general public national
    university company license der die das und le la les de el los las
"""
NEGATIVE_CUES = """
    order invoice serial isbn sku ean part item model version build release tracking ticket
    timestamp checksum hash bestellung rechnung commande facture pedido factura
"""
# Values that documentation and defaults use in place of real ones.
PLACEHOLDERS = """
    0.0.0.0 127.0.0.1 255.255.255.0 123-45-6789 123-456-7890 changeme password redacted required
    your_api_key your_token_here
"""

_NAME = "[A-Z][a-zß-ÿ]{1,30}"
_LOCAL_PART = r"[\w.%+À-ÿ-]{1,64}"
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[.-])\d{3}[.-]\d{4}\b"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

ENTITY_TYPES = {
    "email": EntityType(
        rf"{_LOCAL_PART}{_AT}[\w-]+(?:{_DOT}[\w-]+)+",
        usual=rf".+{_DOT}[A-Za-z]{{2,}}",
        cues=_to_word_set("email mail mailto contact write courriel correo"),
        words=_to_word_set("gmail outlook hotmail yahoo icloud gmx proton"),
    ),
    "ip": EntityType(
        rf"\b(?:\d{{1,3}}(?:\.\d{{1,3}}){{3}}|{_HEXTET}(?:::?{_HEXTET}){{3,7}})\b",
        usual=rf"[\d.]+|{_HEXTET}(?::{_HEXTET}){{7}}|.+::.+",
        cues=_to_word_set("ip ipv host client address addr login"),
    ),
    "card": EntityType(
        r"\b(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        usual=r"\d{4}(?:[ .-]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
        cues=_to_word_set(
            "card visa mastercard amex credit debit kreditkarte carte tarjeta"
        ),
        prefixes=("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    ),
    "phone": EntityType(
        rf"{_PHONE}|\b0\d{{2,4}}[ /-]\d{{5,8}}\b|\b\d{{2,4}}(?:[ .-]\d{{2,4}}){{2,4}}\b",
        usual=rf"{_PHONE}|0\d(?:[ .]\d\d){{4}}",
        cues=_to_word_set(
            "phone tel telephone call mobile cell fax telefon téléphone teléfono móvil"
        ),
    ),
    "iban": EntityType(
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
        cues=_to_word_set("iban account konto compte cuenta"),
        prefixes=(
            "AT",
            "BE",
            "CH",
            "DE",
            "ES",
            "FR",
            "GB",
            "IE",
            "IT",
            "NL",
            "PL",
            "PT",
        ),
    ),
    "ssn": EntityType(
        r"\b\d{3}[ -]\d{2}[ -]\d{4}\b",
        usual=r"[0-8]\d\d-\d\d-\d{4}",
        cues=_to_word_set("ssn social security taxpayer"),
    ),
    "secret": EntityType(
        r"(?i:key|token|secret|password|passwd)[\"']? ?[=:] ?[\"']?(?P<span>[\w+/=-]{8,})"
        rf"|\b(?:{'|'.join(_KEY_PREFIXES)})[\w-]{{16,}}",
        usual=r"(?=.*\d)(?=.*[A-Za-z]).{20,}",
        cues=_to_word_set("api token secret password passwd"),
        prefixes=_KEY_PREFIXES,
    ),
    "name": EntityType(
        rf"\b(?:(?:{TITLES.replace(' ', '|')})\.? ){{0,2}}(?P<span>{_NAME}(?: {_NAME}){{1,2}})",
        cues=_to_word_set(
            f"{TITLES.lower()} name named signed regards sincerely nom nombre"
        ),
        words=_to_word_set(GIVEN_NAMES),
    ),
    "address": EntityType(
        rf"\b\d{{1,5}}(?: {_NAME}){{1,3}} (?:{STREET_TYPES.replace(' ', '|')})\b"
        rf"|\b{_NAME}(?:straße|weg|platz|allee) \d{{1,4}}\b",
        cues=_to_word_set("address lives live resides adresse wohnt"),
        words=_to_word_set(STREET_TYPES.lower()),
    ),
    "birthdate": EntityType(
        r"\b(?:\d\d?[./]\d\d?[./](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)\b",
        cues=_to_word_set(
            "born birth birthday dob geboren geburtsdatum naissance nacido nacimiento"
        ),
    ),
}

_WORD = re.compile(r"[^\W\d_]+")
_COMMON_WORDS = _to_word_set(COMMON_WORDS)
_NEGATIVE_CUES = _to_word_set(NEGATIVE_CUES)
_PLACEHOLDERS = _to_word_set(PLACEHOLDERS)


def find_candidates(text: str, kind: str) -> Iterator[Candidate]:
    """Yield a candidate for each match of the entity type's loose pattern."""
    for match in re.finditer(ENTITY_TYPES[kind].loose, text, re.ASCII):
        start, end = match.span(match.lastgroup or 0)
        before = _WORD.findall(text[max(0, start - CONTEXT_CHARACTERS) : start].lower())
        after = _WORD.findall(text[end : end + CONTEXT_CHARACTERS].lower())
        span_text = text[start:end]
        context = before[-CONTEXT_WORDS:], after[:CONTEXT_WORDS]
        yield Candidate(
            Span(kind, start, end),
            span_text,
            _WORD.findall(span_text.lower()),
            *context,
        )


def usual_form(candidate: Candidate) -> int:
    """Regex labeler: vote for spans that match the entity type's typical format."""
    return (
        FOR
        if re.fullmatch(ENTITY_TYPES[candidate.span.kind].usual, candidate.text)
        else ABSTAIN
    )


def check_digits(candidate: Candidate) -> int:
    """Regex labeler: vote for valid checksums, else abstain, as a mistyped number is still PII."""
    validator = {"card": is_card_number, "iban": is_account_number}.get(
        candidate.span.kind
    )
    return FOR if validator and validator(candidate.text) else ABSTAIN


def implausible_form(candidate: Candidate) -> int:
    """Regex labeler: vote against a single repeated substring or an out-of-range IPv4 address."""
    repeats = re.fullmatch(r"(.{1,32}?)\1+", re.sub(r"\W", "", candidate.text))
    is_ipv4 = candidate.span.kind == "ip" and "." in candidate.text
    return (
        AGAINST
        if repeats or (is_ipv4 and not is_ip_address(candidate.text))
        else ABSTAIN
    )


def listed_value(candidate: Candidate) -> int:
    """Gazetteer labeler: vote for a given name, email provider, street type or issuer prefix."""
    entity = ENTITY_TYPES[candidate.span.kind]
    is_listed = entity.words.intersection(candidate.words) or candidate.text.startswith(
        entity.prefixes
    )
    return FOR if is_listed else ABSTAIN


def harmless_value(candidate: Candidate) -> int:
    """Gazetteer labeler: vote against known placeholders and names containing common words."""
    is_phrase = candidate.span.kind == "name" and _COMMON_WORDS.intersection(
        candidate.words
    )
    return AGAINST if is_phrase or candidate.text.lower() in _PLACEHOLDERS else ABSTAIN


def announced(candidate: Candidate) -> int:
    """Context labeler: vote for spans preceded by a cue word for their entity type."""
    return (
        FOR
        if ENTITY_TYPES[candidate.span.kind].cues.intersection(candidate.before)
        else ABSTAIN
    )


def explained_away(candidate: Candidate) -> int:
    """Context labeler: vote against spans preceded by a cue word for a non-PII number."""
    return AGAINST if _NEGATIVE_CUES.intersection(candidate.before) else ABSTAIN


# Prior reliability of each labeler, before it is re-estimated from the corpus.
LABELERS = {
    usual_form: 0.8,
    check_digits: 0.8,
    implausible_form: 0.9,
    listed_value: 0.7,
    harmless_value: 0.9,
    announced: 0.8,
    explained_away: 0.9,
}
