"""Candidate patterns and labeling rules for each PII kind.

Conditions are SQL expressions over ``c.value`` (the candidate), ``c.digits`` (its digits only) and
``c.before`` (up to 40 preceding characters, lowercased). Patterns match only at the start of a run
of their characters and don't backtrack into repeated groups, so they run in linear time without
growing the stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from ridgebeam.functions import sql

LABELERS = ("regex", "gazetteer", "context")

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    alejandro alice ana andreas andrew anna anne anthony antonio barbara camille carlos carmen
    catherine charles christopher claire daniel david elena elizabeth emily emma francisco hans
    isabel jacques james jane javier jean jennifer jessica john jose joseph juan julia karen klaus
    laura linda lisa lucia luis lukas manuel margaret maria marie mary matthew michael miguel monika
    nancy nicolas olivia patricia paul peter philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown clark davis doe dubois durand fernandez fischer garcia gonzalez
    harris hernandez hoffmann jackson johnson jones lefebvre leroy lewis lopez martin martinez meyer
    miller moore moreau müller perez robinson rodriguez sanchez schmidt schneider schulz smith
    taylor thompson wagner walker weber williams wilson
"""
TITLES = "Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
# Final words that indicate a place, organization or title of a work rather than a person.
NON_PERSON_WORDS = """
    airport avenue bank center city college company foundation hall hospital institute license
    museum park prize river road school square street university version
"""
STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
EMAIL_TLDS = "com de edu es eu fr gov info io net org uk"
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind.

    ``pattern`` extracts candidates, and those satisfying ``certain`` are accepted regardless of the
    votes. ``only_if`` is a cheap prefilter that skips texts that can't match.
    """

    name: str
    pattern: str
    regex: str
    gazetteer: str
    context: str
    certain: str = "false"
    only_if: str = "true"


def _vote_expr(positive: str, negative: str = "false") -> str:
    return f"CASE WHEN {negative} THEN -1 WHEN {positive} THEN 1 ELSE 0 END"


def _field_matches(field: str, pattern: str) -> str:
    return f"c.{field} RLIKE {sql.text(pattern)}"


def _any_of(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _ends_with(words: str) -> str:
    return _field_matches("value", rf"(?iu)[ .]{_any_of(words)}$")


def _context_vote_expr(positive: str, negative: str) -> str:
    """Build a vote expression from cue words preceding the candidate, with at most two words between."""
    gap = r"\W+(?:\w+\W+){0,2}$"
    return _vote_expr(
        *(
            _field_matches("before", rf"\b{_any_of(cues)}{gap}")
            for cues in (positive, negative)
        )
    )


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IS_IP = _field_matches("value", rf"^(?>{_OCTET}\.){{3}}{_OCTET}$")
_LUHN_TERM = "if(i % 2 = 0, int(digit), int(digit) * 2 - if(digit >= '5', 9, 0))"
_PASSES_LUHN = (
    f"aggregate(transform(split(reverse(c.digits), ''), (digit, i) -> {_LUHN_TERM}), "
    "0, (total, term) -> total + term) % 10 = 0"
)
_REFERENCE_CUES = "invoice isbn order part serial sku tracking"
_KEY_FORMATS = (
    r"(?:AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}+)"
)
_KNOWN_NAME_CHECKS = (
    _field_matches("value", f"(?iu)^{_any_of(GIVEN_NAMES)} "),
    _ends_with(SURNAMES),
)

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=_vote_expr(
            _field_matches("value", r"\.[A-Za-z]{2,}+$"),
            _field_matches("value", r"\.[0-9]++$"),
        ),
        gazetteer=_vote_expr(_ends_with(EMAIL_TLDS), _ends_with(FILE_EXTENSIONS)),
        context=_context_vote_expr(
            "contact email mail mailto write", "install npm src"
        ),
        certain="true",
        only_if="contains(text, '@')",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        regex=_vote_expr("true", f"NOT {_IS_IP}"),
        gazetteer=_vote_expr(
            _field_matches("value", r"^(?:10|172|192)\."),
            _field_matches("value", r"^(?:0|127|255)\."),
        ),
        context=_context_vote_expr(
            "address client host ip server", "build release section version"
        ),
        certain=_IS_IP,
        only_if="has_digit",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        regex=_vote_expr("true", f"length(c.digits) > 19 OR NOT {_PASSES_LUHN}"),
        gazetteer=_vote_expr(
            "true", "NOT " + _field_matches("digits", "^(?:3[046-9]|4|5[1-5]|6[05])")
        ),
        context=_context_vote_expr(
            "amex card credit debit mastercard visa", _REFERENCE_CUES
        ),
        certain=f"{_field_matches('digits', '^.{16,19}$')} AND {_PASSES_LUHN}",
        only_if="has_digit",
    ),
    PiiKind(
        "phone",
        r"(?=[+(0-9])(?:\+[0-9][ ().0-9-]+[0-9]"
        r"|(?<![0-9.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]))",
        regex=_vote_expr(
            _field_matches("value", "[+(-]"),
            "NOT " + _field_matches("digits", "^.{8,15}$"),
        ),
        gazetteer=_vote_expr(
            _field_matches(
                "value", r"^(?:\+(?:1|33|34|44|49)|\(?[2-9][0-8][0-9][).-])"
            ),
            _field_matches("digits", "^(?:0|8(?:00|33|44|55|66|77|88))"),
        ),
        context=_context_vote_expr(
            "call cell fax mobile phone tel telefon telephone", _REFERENCE_CUES
        ),
        certain=f"startswith(c.value, '+') AND {_field_matches('digits', '^.{8,15}$')}",
        only_if="has_digit",
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        regex=_vote_expr("true", _field_matches("value", "-00-|-0000")),
        gazetteer=_vote_expr("true", _field_matches("value", "^(?:000|666|9)")),
        context=_context_vote_expr("security ssn taxpayer", _REFERENCE_CUES),
        only_if="has_digit",
    ),
    PiiKind(
        "secret",
        rf"""\b(?:{_KEY_FORMATS}|(?<=[=:] ?["']?)[A-Za-z0-9_+/-]{{12,}}+)""",
        regex=_vote_expr(
            _field_matches("value", "[A-Za-z]"),
            "NOT " + _field_matches("value", "[0-9]|^AKIA"),
        ),
        gazetteer=_vote_expr(_field_matches("value", f"^{_KEY_FORMATS}")),
        context=_vote_expr(
            _field_matches(
                "before", r"(?:key|password|passwd|pwd|secret|token)\W{1,5}$"
            ),
            _field_matches(
                "before",
                r"(?:checksum|commit|hash|\bid|md5|sha1|sha256|version)\W{1,5}$",
            ),
        ),
        only_if=" OR ".join(
            f"contains(text, '{s}')" for s in ("=", ":", "_", "AKIA", "xox")
        ),
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w[0-9])[0-9]{{0,4}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_any_of(STREET_SUFFIXES)}\b",
        regex=_vote_expr("true", _field_matches("value", "^0")),
        gazetteer=_vote_expr("NOT " + _ends_with("court drive place square way")),
        context=_context_vote_expr(
            "address at deliver lives resides ship", "chapter page since year"
        ),
        only_if="has_digit",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b{_any_of(TITLES)})"
        r" (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        regex=_vote_expr(
            " AND ".join(_KNOWN_NAME_CHECKS), _field_matches("value", r"^(\S++) \1$")
        ),
        gazetteer=_vote_expr(
            " OR ".join(_KNOWN_NAME_CHECKS), _ends_with(NON_PERSON_WORDS)
        ),
        context=_vote_expr(
            _field_matches(
                "before",
                rf"\b(?:{_any_of(TITLES.lower())}|name(?: is)?|regards|signed)\W+$",
            ),
            _field_matches("before", r"\b(?:a|an|in|the) $"),
        ),
    ),
)
