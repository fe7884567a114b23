"""PII candidate recognizers, and the regex, gazetteer and context labelers that vote on their matches.

All patterns use Java regex syntax. Unbounded quantifiers are possessive or anchored to the start of a run, so no input
can cause quadratic backtracking or a stack overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import null_to_false

# Common English, German, French and Spanish given names and surnames.
GIVEN_NAMES = """
    alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma
    francisco hans isabel jacques james jane javier jean jennifer john jose josé joseph juan julia karl klaus laura
    linda louis lucia luis manuel maria marie maría mary michael michel monika nicolas patricia paul pedro peter petra
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown davis dubois durand fernandez fernández fischer garcia garcía gomez gonzalez gonzález
    hoffmann jackson johnson jones laurent leroy lopez lópez martin martinez martínez meyer miller moore moreau müller
    perez pérez rodriguez rodríguez sanchez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams
    wilson
"""
# Words indicating that a capitalized phrase names an organization, product or place rather than a person.
INSTITUTION_WORDS = """
    agency association avenue bank city college commons company corporation county department foundation gmbh hospital
    inc institute licence license ltd museum public road school society software street university version
"""
STREET_WORDS = "allee avenida avenue boulevard calle court drive lane place platz road rue square strasse straße street"
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo"
)
ROLE_ACCOUNTS = "abuse admin info noreply postmaster sales support webmaster"
# Preceding words that mark a number as a reference, and trailing units that mark it as a measurement.
REFERENCE_CUES = (
    "build invoice isbn model order part ref release serial sku ticket tracking version"
)
UNITS = "bytes cm eur gb kb kg km mb mm ms px usd"
NAME_CUES = "author contact dear dr frau hello herr hi madame monsieur mr mrs ms name patient prof señor señora signed"

CONTEXT_CHARS = 32
LABELERS = ("format", "gazetteer", "surname", "context_before", "context_after")


@dataclass(frozen=True)
class CandidateRecognizer:
    """A regex for one kind of PII candidate, with the validator and keyword lists that the labelers use.

    `is_valid` returns true, false or null for a well-formed, malformed or undetermined value. If `is_base` is set, a
    valid candidate is PII regardless of the other votes. The pattern only runs on texts matching the `needs` prefilter.
    """

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(None).cast("boolean")
    is_base: bool = False
    listed: str = ""
    unlisted: str = ""
    cues: str = ""
    counter_cues: str = REFERENCE_CUES
    cues_after: str = ""


def any_word_pattern(words: str) -> str:
    """Build a case-insensitive, whole-word regex that matches any of the whitespace-separated `words`."""
    return (
        rf"(?iu:(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}}))"
        if words
        else "(?!)"
    )


def passes_luhn(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)

    def luhn_term(digit: Column, index: Column) -> Column:
        number = digit.cast("int")
        return (
            F.when(index % 2 == 0, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(f"^(?:{pattern})$"), True)


_DIGIT = "[0-9]"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"
_CAPITALIZED = r"\p{Lu}\p{Ll}{1,30}+"
_EMAIL_KEYWORDS = {
    "listed": MAIL_PROVIDERS,
    "unlisted": ROLE_ACCOUNTS,
    "cues": "contact correo courriel email mail write",
}
_CARD_KEYWORDS = {
    "cues": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "cues_after": "cvc cvv exp expires",
}
_TEN_DIGIT_PHONE = r"(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}"
_GROUPED_DIGITS = r"\(?[0-9]{2,5}\)?[ ./-][0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}+"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

RECOGNIZERS = (
    CandidateRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=lambda value: F.lit(True),
        is_base=True,
        **_EMAIL_KEYWORDS,
    ),
    CandidateRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        is_valid=lambda value: value.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
        ),
        is_base=True,
        cues="address client host ip login server",
    ),
    CandidateRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        needs=_DIGIT,
        is_valid=passes_luhn,
        is_base=True,
        **_CARD_KEYWORDS,
    ),
    CandidateRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        is_base=True,
        cues=_PHONE_CUES,
    ),
    CandidateRecognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+){1,8}",
        needs=r"[\[(]at[\])]",
        is_valid=lambda value: F.lit(True),
        **_EMAIL_KEYWORDS,
    ),
    # The base patterns greedily consume a trailing number and then fail validation. These two match only common formats.
    CandidateRecognizer(
        "card",
        r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?!\w)",
        needs=_DIGIT,
        is_valid=passes_luhn,
        **_CARD_KEYWORDS,
    ),
    CandidateRecognizer(
        "phone",
        rf"(?<![\w+.(-])(?:{_TEN_DIGIT_PHONE}|{_GROUPED_DIGITS})(?![\w-])",
        needs=_DIGIT,
        is_valid=_regex_validator(_TEN_DIGIT_PHONE),
        cues=_PHONE_CUES,
        cues_after="ext extension",
    ),
    CandidateRecognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs=_DIGIT,
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="security social ssn taxpayer",
    ),
    CandidateRecognizer(
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w-])",
        needs=_DIGIT,
        cues="birth birthday born dob geboren nacimiento naissance",
        counter_cues="posted published released updated",
    ),
    CandidateRecognizer(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}",
        needs=_DIGIT,
        listed=STREET_WORDS,
        cues="address adresse deliver dirección lives resides ship",
        counter_cues="copyright",
        cues_after="apartment apt floor suite",
    ),
    CandidateRecognizer(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+ \p{{Lu}})(?<!\p{{L}})(?!{any_word_pattern(NAME_CUES)})"
        rf"{_CAPITALIZED}(?: \p{{Lu}}\.)?(?: {_CAPITALIZED}){{1,3}}(?!\p{{L}})",
        needs="",
        listed=GIVEN_NAMES,
        unlisted=INSTITUTION_WORDS,
        cues=NAME_CUES,
        counter_cues="",
        cues_after="born replied said says wrote",
    ),
)
KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.is_base)


def compute_labeler_votes(
    recognizer: CandidateRecognizer,
    value: Column,
    context_before: Column,
    context_after: Column,
) -> Column:
    """Return a candidate's votes in `LABELERS` order: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote(is_negative: Column, is_positive: Column) -> Column:
        return F.when(is_negative, -1).otherwise(null_to_false(is_positive).cast("int"))

    def is_preceded_by(words: str, max_words_between: int) -> Column:
        return context_before.rlike(
            rf"{any_word_pattern(words)}(?:{_NON_ALPHANUMERIC}++\p{{L}}++){{0,{max_words_between}}}{_NON_ALPHANUMERIC}*\z"
        )

    def is_followed_by(words: str) -> Column:
        return context_after.rlike(rf"^[ ,]*{any_word_pattern(words)}")

    is_valid = recognizer.is_valid(value)
    is_denylisted = value.rlike(any_word_pattern(recognizer.unlisted))
    is_name = recognizer.kind == "name"
    return F.array(
        vote(~is_valid, is_valid),
        vote(is_denylisted, value.rlike(any_word_pattern(recognizer.listed))),
        vote(
            F.lit(False),
            value.rlike(rf"{any_word_pattern(SURNAMES if is_name else '')}\z"),
        ),
        vote(
            is_preceded_by(recognizer.counter_cues, 1),
            is_preceded_by(recognizer.cues, 0 if is_name else 2),
        ),
        vote(
            is_followed_by("" if is_name else UNITS),
            is_followed_by(recognizer.cues_after),
        ),
    )
