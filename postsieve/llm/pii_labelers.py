"""Detectors for candidate PII spans, and the weak supervision labelers that vote on them."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import regex

PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1
_CONTEXT_CHARACTERS = 40
_MAX_ENTRY_LENGTH = 100

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    "alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth "
    "emma françois hans isabel james javier jean jennifer john josé joseph juan julia karen klaus "
    "laura linda lucía luis maria marie maría mark mary michael michel monika nathalie olivia "
    "patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas "
    "william".split()
)
FAMILY_NAMES = frozenset(
    "anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález "
    "hoffmann jackson johnson jones lefebvre lópez martin martínez meyer miller moore moreau "
    "müller pérez rodríguez sánchez schmidt schneider smith taylor thompson wagner weber williams "
    "wilson".split()
)
# Words indicating that a capitalised phrase is a place or an organisation.
PLACE_WORDS = frozenset(
    "airport avenue bank city college company county hospital hotel inc institute lake ltd museum "
    "new park river road saint san school station street university".split()
)
# Prefixes of personal values, by kind: card issuers, country codes and mobile networks.
PERSONAL_PREFIXES = {
    "card": ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65"),
    "phone": (
        *("+1", "+33", "+34", "+39", "+44", "+49", "+52", "+62", "+81", "+86", "+91"),
        *("015", "016", "017", "06", "07", "081", "082", "085", "087", "089"),
    ),
    "iban": ("at", "be", "ch", "de", "es", "fr", "gb", "ie", "it", "nl", "pl", "pt"),
}
# Prefixes of non-personal values, by kind: role mailboxes, local addresses, toll-free numbers.
SHARED_PREFIXES = {
    "email": ("admin", "info", "no-reply", "noreply", "postmaster", "sales", "support"),
    "ip": ("0.", "10.", "127.", "192.168.", "255.", "2001:db8:", "fe80:"),
    "phone": ("(800)", "(888)", "0800", "800", "888"),
}
# Context keywords that typically precede each kind of PII.
CUES = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "login"},
    "card": {
        "amex",
        "card",
        "carte",
        "credit",
        "karte",
        "mastercard",
        "tarjeta",
        "visa",
    },
    "phone": {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "address": {"address", "home", "live", "lives", "ship"},
    "ssn": {"security", "social", "ssn"},
    "iban": {"account", "compte", "cuenta", "iban", "konto"},
    "birthdate": {
        "birth",
        "birthday",
        "born",
        "dob",
        "geboren",
        "nacida",
        "nacido",
        "né",
        "née",
    },
}
# Context keywords that typically precede a non-PII number.
NEGATIVE_CUES = frozenset(
    "build doi invoice isbn order part published released serial sku tracking updated "
    "version".split()
)
KINDS = (*CUES, "name")

# Cues that directly precede a name: greetings and introductions, titles, and letter sign-offs.
_INTRODUCTIONS = (
    "dear|hello|hi|i am|i'm|name is|named|miss|frau|heiße|herr|lieber?|name ist|ch[eè]re?|madame|"
    "m'appelle|monsieur|estimad[ao]|me llamo|señora?|bapak|ibu|nama saya"
)
_TITLES = "dr|mme|mr|mrs|ms|prof|sr|sra|yth"
_CLOSINGS = "name|regards|signed|sincerely"
_NAME_CUE = rf"(?i:{_INTRODUCTIONS}|(?:{_TITLES})\.?|(?:{_CLOSINGS})[,:])"
# Stopwords that can follow a cue but are not names, and particles allowed within a name.
_NAME_STOPWORDS = (
    "All|Colleagues?|Customers?|Everyone|Friends?|Hiring|Madam|Members?|Readers?|Sirs?|Support|"
    "Team|There|Users?|Valued|World"
)
_PARTICLES = "al|bin|binti|da|de|de la|del|di|van|van der|von"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++|-\p{Ll}++)?\b"
_NAME_PREFIX_PATTERN = (
    rf"\b{_NAME_CUE}(?: |(?<=,)\n)(?!{_NAME_CUE} |(?:{_NAME_STOPWORDS})\b)"
)
_NAME_PREFIX_LOOKBEHIND = regex.compile(rf"(?<={_NAME_PREFIX_PATTERN})")


@dataclass(frozen=True)
class Gazetteer:
    """A lookup of lower-case name tokens and value prefixes, keyed by ``(kind, is_personal)``."""

    entries: Mapping[tuple[str, bool], frozenset[str]]

    def extended(self, rows: Iterable[tuple[str, str, bool]]) -> "Gazetteer":
        """Return a copy with the given ``kind, entry, is_personal`` rows added."""
        entries = {key: set(values) for key, values in self.entries.items()}
        for kind, entry, is_personal in rows:
            entries.setdefault((kind, is_personal), set()).add(entry.lower())
        return Gazetteer({key: frozenset(values) for key, values in entries.items()})

    def lists(self, kind: str, value: str, is_personal: bool) -> bool:
        value = value[:_MAX_ENTRY_LENGTH].lower()
        parts = (
            value.split(" ")
            if kind == "name"
            else (value[:end] for end in range(len(value)))
        )
        return not self.entries.get((kind, is_personal), frozenset()).isdisjoint(
            [value, *parts]
        )


DEFAULT_GAZETTEER = Gazetteer(
    {
        ("name", True): GIVEN_NAMES | FAMILY_NAMES,
        ("name", False): PLACE_WORDS,
        **{
            (kind, True): frozenset(prefixes)
            for kind, prefixes in PERSONAL_PREFIXES.items()
        },
        **{
            (kind, False): frozenset(prefixes)
            for kind, prefixes in SHARED_PREFIXES.items()
        },
    }
)


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = _digits(value)[::-1]
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_VALIDATORS = {"card": _is_card, "phone": _is_phone, "iban": _is_iban, "ssn": _is_ssn}
# Standard formats for each kind.
_FORMAT_PATTERNS = {
    "email": regex.compile(r".*\W[A-Za-z]{2,6}"),
    "ip": regex.compile(r"\d{1,3}(\.\d{1,3}){3}|(?=.*\w{3})[\w:]+"),
    "card": regex.compile(
        r"\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"
    ),
    "phone": regex.compile(r"[+(0].*|\d{3}([.-])\d{3}\1\d{4}"),
    "address": regex.compile(r"[1-9].*"),
}


@dataclass(frozen=True)
class PiiDetector:
    """A regex detector for one kind of PII.

    If ``is_certain`` is set, only matches that pass it are returned, and they count as PII
    regardless of votes. The candidate is the ``span`` group if the pattern has one, otherwise the
    whole match. Texts are prefiltered with RE2, using ``screen`` if RE2 cannot run the pattern.
    """

    kind: str
    pattern: str
    is_certain: Callable[[str], bool] | None = None
    screen: str | None = None

    def find(
        self, text: str, gazetteer: Gazetteer = DEFAULT_GAZETTEER
    ) -> Iterator["Candidate"]:
        for match in regex.finditer(self.pattern, text):
            if self.is_certain is None or self.is_certain(match[0]):
                span = match.span(match.lastgroup or 0)
                yield Candidate(
                    self.kind, *span, self.is_certain is not None, text, gazetteer
                )


# ``(*SKIP)`` skips the whole run on failure, which keeps matching linear on very long words.
PII_DETECTORS = (
    PiiDetector(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        "@",
    ),
    PiiDetector(
        "ip", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip, r"[0-9]\.[0-9]+\.[0-9]"
    ),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9])+", _is_card, r"(?:[0-9][ -]?){12}"),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    PiiDetector(
        "email",
        r"\b[\w.]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+",
        screen=r"[\[(]at[\])]",
    ),
    PiiDetector("ip", r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b"),
    PiiDetector(
        "ip",
        r"(?<![\w:])(?=[a-fA-F:]{0,38}[0-9])(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}\b",
        screen="[0-9A-Fa-f]::[0-9A-Fa-f]",
    ),
    PiiDetector(
        "card",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4} [0-9]{6} [0-9]{5})\b",
    ),
    PiiDetector(
        "phone",
        r"(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
    ),
    PiiDetector("phone", r"\b0[1-9][0-9]{7,11}\b"),
    # After a cue, match the full name; elsewhere, match any two adjacent capitalised words.
    PiiDetector(
        "name",
        rf"{_NAME_PREFIX_PATTERN}(?P<span>{_NAME_WORD}(?: (?:(?:{_PARTICLES}) )?{_NAME_WORD}){{0,3}})"
        rf"|\b(?=(?P<span>{_NAME_WORD} (?!{_NAME_CUE} ){_NAME_WORD})){_NAME_WORD}",
        screen=rf"\p{{Lu}}[\p{{Ll}}-]+ \p{{Lu}}|{_NAME_CUE}\s\p{{Lu}}",
    ),
    PiiDetector(
        "address",
        r"\b[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Avenue|Drive|Lane|Road|Street)\b",
    ),
    PiiDetector("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    PiiDetector("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    PiiDetector(
        "birthdate",
        r"\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    ),
)


@dataclass(frozen=True)
class Candidate:
    """A span of ``text`` that a detector matched as possible PII."""

    kind: str
    start: int
    end: int
    is_certain: bool
    text: str
    gazetteer: Gazetteer

    @cached_property
    def value(self) -> str:
        return self.text[self.start : self.end]

    @cached_property
    def before(self) -> str:
        return self.text[max(0, self.start - _CONTEXT_CHARACTERS) : self.start]

    @cached_property
    def after(self) -> str:
        return self.text[self.end : self.end + _CONTEXT_CHARACTERS]

    @cached_property
    def words_before(self) -> list[str]:
        return regex.findall(r"\p{L}+", self.before.lower())[-4:]

    @cached_property
    def is_announced(self) -> bool:
        if self.kind == "name":
            return bool(_NAME_PREFIX_LOOKBEHIND.match(self.text, self.start))
        return not CUES[self.kind].isdisjoint(self.words_before)

    @cached_property
    def is_listed(self) -> bool:
        return self.gazetteer.lists(self.kind, self.value, is_personal=True)

    @property
    def needs_cue(self) -> bool:
        """Whether a context cue is required, since most dates and bare numbers are not PII."""
        return self.kind == "birthdate" or (
            self.kind == "phone" and self.value.isdigit()
        )

    def votes(self) -> list[int]:
        return [labeler(self) for labeler in LABELERS]


def _vote(is_personal: object) -> int:
    return PERSONAL if is_personal else HARMLESS


def by_checksum(candidate: Candidate) -> int:
    """Pattern labeler: vote on whether the value passes the validator for its kind."""
    if candidate.is_certain:
        return PERSONAL
    validator = _VALIDATORS.get(candidate.kind)
    return (
        _vote(validator(candidate.value))
        if validator and not candidate.needs_cue
        else ABSTAIN
    )


def by_layout(candidate: Candidate) -> int:
    """Pattern labeler: vote on whether the value matches a standard format for its kind."""
    pattern = None if candidate.needs_cue else _FORMAT_PATTERNS.get(candidate.kind)
    return _vote(pattern.fullmatch(candidate.value)) if pattern else ABSTAIN


def by_placeholder(candidate: Candidate) -> int:
    """Pattern labeler: vote harmless on placeholders with runs of repeated or sequential digits."""
    digits = regex.sub(r"\D", "", candidate.value)
    return HARMLESS if regex.search(r"(\d)\1{6}|1234567", digits) else ABSTAIN


def by_personal_gazetteer(candidate: Candidate) -> int:
    """Gazetteer labeler: vote personal on known names, issuers and codes.

    Abstains on a miss, because no gazetteer is exhaustive.
    """
    return PERSONAL if candidate.is_listed else ABSTAIN


def by_shared_gazetteer(candidate: Candidate) -> int:
    """Gazetteer labeler: vote harmless on places, organisations, and role or shared addresses."""
    is_shared = candidate.gazetteer.lists(
        candidate.kind, candidate.value, is_personal=False
    )
    return HARMLESS if is_shared else ABSTAIN


def by_cue(candidate: Candidate) -> int:
    """Context labeler: vote personal after a cue, or harmless if a required cue is missing."""
    if candidate.is_announced:
        return PERSONAL
    return HARMLESS if candidate.needs_cue else ABSTAIN


def by_doubt(candidate: Candidate) -> int:
    """Context labeler: treat unknown names, dates and bare numbers as personal only after a cue."""
    is_unknown_name = candidate.kind == "name" and not candidate.is_listed
    is_ambiguous = is_unknown_name or candidate.needs_cue
    return _vote(candidate.is_announced) if is_ambiguous else ABSTAIN


def by_counter_cue(candidate: Candidate) -> int:
    """Context labeler: vote harmless after a negative cue such as "version" or "order"."""
    return (
        ABSTAIN if NEGATIVE_CUES.isdisjoint(candidate.words_before[-2:]) else HARMLESS
    )


def by_setting(candidate: Candidate) -> int:
    """Context labeler: vote on whether an identifier is standalone or part of a path or decimal.

    A sentence-initial name without a cue is voted harmless, since any word is capitalised there.
    """
    before, after = candidate.before, candidate.after
    if candidate.kind == "name":
        starts_sentence = regex.search(r"(?:^|\n|[.!?] )$", before)
        return HARMLESS if starts_sentence and not candidate.is_announced else ABSTAIN
    is_embedded = regex.search(r"(?:[/_=]|\w[.-])$", before) or regex.match(
        r"[/_]|[.,-]\d", after
    )
    return (
        ABSTAIN if candidate.needs_cue and not is_embedded else _vote(not is_embedded)
    )


LABELERS = (
    by_checksum,
    by_layout,
    by_placeholder,
    by_personal_gazetteer,
    by_shared_gazetteer,
    by_cue,
    by_doubt,
    by_counter_cue,
    by_setting,
)
