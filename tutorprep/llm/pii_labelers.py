"""Patterns for candidate PII spans, and the weak supervision labeling functions that vote on them.

A labeling function returns 1 for PII, -1 for non-PII, and 0 to abstain. The patterns use
possessive quantifiers and look-behinds, so that long runs of letters or digits take linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

# Gazetteers: common English, French, German and Spanish names, non-person words and street suffixes.
GIVEN_NAMES = """Alice Ana Andreas Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel
    David Elizabeth Emily Emma Hans James Jane Javier Jean Jennifer John Jose Joseph Juan Julia
    Karen Klaus Laura Linda Lisa Lucia Luis Maria Marie Mary Michael Michel Monika Nathalie Patricia
    Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William Wolfgang"""
FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernandez Fischer
    Garcia Gonzalez Johnson Jones Lopez Martin Martinez Meyer Miller Moore Moreau M\u00fcller Perez
    Rodriguez Sanchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"""
NON_PERSON_WORDS = """Airport Avenue Bank Church College Commons Company Foundation Hospital Hotel Inc
    Institute License Museum Public Road School Street University"""
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road Street"


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?<![\p{{L}}])(?:{'|'.join(keywords.split())})(?![\p{{L}}])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 14 to 19 digits and passes the Luhn check."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _regex_predicate(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiPattern:
    """A regex for one format of a PII type (``kind``), with the rules the labeling functions apply.

    Every match contains one of the substrings in ``needs``, so texts without any are skipped. If
    ``certain`` is set, valid matches are classified as PII regardless of the other votes.
    """

    kind: str
    pattern: str
    cues: str
    needs: Sequence[str] = ("",)
    is_valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    harmless: str | None = None
    certain: bool = False


_DIGITS = tuple("0123456789")
_EMAIL_CUES = "contact correo courriel email mail mailto reach write"
_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone tel\u00e9fono t\u00e9l\u00e9phone"
)
_NEGATIVE_CUES = (
    "build checksum commit doi invoice isbn order ref release serial sha sku version"
)

PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        needs=["@"],
        is_valid=_regex_predicate("@"),
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
        harmless=r"(?i)^(?:info|no-?reply|support|webmaster)@",
        certain=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "address client host ip login server",
        needs=_DIGITS,
        is_valid=_regex_predicate(
            r"^(?:(?>0*(?=[0-9]))(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
        ),
        harmless=r"^(?:0|127|255)\.",
        certain=True,
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "amex card carte credit kreditkarte mastercard tarjeta visa",
        needs=_DIGITS,
        is_valid=_is_card_number,
        listed=r"^(?:3[47]|4[0-9]|5[1-5]|6[05])(?:[\x20-]?[0-9]){13,14}$",
        certain=True,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        needs=["+"],
        is_valid=lambda value: length(_extract_digits(value)).between(10, 15),
        listed=r"^\+(?:1|33|34|44|49)",
        certain=True,
    ),
    PiiPattern(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
        needs=_DIGITS,
        is_valid=_regex_predicate(r"^(?:\([2-9]|[2-9][0-9]{2}[.-])"),
        harmless=r"^\(?8(?:00|66|77|88)",
    ),
    PiiPattern(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _EMAIL_CUES,
        needs=["(at", "[at"],
        listed=r"(?i)\W(?:com|de|edu|es|fr|gov|net|org|uk)$",
    ),
    PiiPattern(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "security ssn",
        needs=_DIGITS,
        is_valid=_regex_predicate(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiPattern(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z_-]*+[0-9])[\w-]++",
        "apikey bearer key passwd password secret token",
        needs=_DIGITS,
        listed=r"^(?:AKIA|AIza|gh[pos]_|sk[_-]|xox[bp]-)",
    ),
    PiiPattern(
        "address",
        rf"(?<![\w.])[0-9]{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} {_build_keyword_pattern(STREET_SUFFIXES)}",
        "address adresse direcci\u00f3n live lives resides",
        needs=_DIGITS,
        listed=_build_keyword_pattern(STREET_SUFFIXES),
    ),
    PiiPattern(
        "name",
        r"[A-Z](?<!\p{L}.)(?!(?:ear|err|rau|r|rs|s) )\p{Ll}++(?: [A-Z]\p{Ll}++){1,2}+",
        "dear dr frau herr madame mme monsieur mr mrs ms name prof se\u00f1or se\u00f1ora",
        listed=rf"^{_build_keyword_pattern(GIVEN_NAMES)}|{_build_keyword_pattern(FAMILY_NAMES)}$",
        harmless=_build_keyword_pattern(NON_PERSON_WORDS),
    ),
)


def _vote_if_matches(vote: int, text: Column, pattern: str | None) -> Column:
    return when(text.rlike(pattern), vote).otherwise(0) if pattern else lit(0)


def checks_format(form: PiiPattern, match: Column) -> Column:
    return (
        when(form.is_valid(match["value"]), 1).otherwise(-1)
        if form.is_valid
        else lit(0)
    )


def checks_borders(form: PiiPattern, match: Column) -> Column:
    """Vote non-PII if the match is a substring of a longer word or number."""
    return least(
        _vote_if_matches(-1, match["before"], r"(?:\p{Alnum}|[0-9][.,])\z"),
        _vote_if_matches(-1, match["after"], r"^(?:\p{Alnum}|[.,][0-9])"),
    )


def knows_value(form: PiiPattern, match: Column) -> Column:
    return _vote_if_matches(1, match["value"], form.listed)


def knows_harmless(form: PiiPattern, match: Column) -> Column:
    return _vote_if_matches(-1, match["value"], form.harmless)


def sees_cue(form: PiiPattern, match: Column) -> Column:
    return _vote_if_matches(
        1,
        match["before"],
        rf"(?iu){_build_keyword_pattern(form.cues)}(?:\W+\w+){{0,2}}\W*\z",
    )


def sees_counter_cue(form: PiiPattern, match: Column) -> Column:
    return _vote_if_matches(
        -1,
        match["before"],
        rf"(?iu){_build_keyword_pattern(_NEGATIVE_CUES)}(?:\W+\w+)?\W*\z",
    )


# Two labeling functions of each type: regex-based, gazetteer-based and context-based.
LABELING_FUNCTIONS = (
    checks_format,
    checks_borders,
    knows_value,
    knows_harmless,
    sees_cue,
    sees_counter_cue,
)
