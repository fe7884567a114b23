"""Regex patterns for well-known secrets, and synthetic credentials for training a tagger on the formats they miss."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Each pattern's last capture group is the secret value, which must have at least `MIN_VALUE_CHARS` characters.
BASE_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
MIN_VALUE_CHARS = 8

# Publicly documented credential formats: a prefix, an alphabet, and the lengths of the dot-separated random parts.
_ALPHANUMERIC = ascii_letters + digits
_HEX = "0123456789abcdef"
_SECRET_FORMATS = (
    ("", _ALPHANUMERIC, (20,)),
    ("", _ALPHANUMERIC, (32,)),
    ("", _ALPHANUMERIC + "+/", (40,)),
    ("", ascii_lowercase + digits, (28,)),
    ("", _HEX, (32,)),
    ("", _HEX.upper(), (40,)),
    ("AIza", _ALPHANUMERIC + "_-", (35,)),
    ("ASIA", ascii_uppercase + digits, (16,)),
    ("eyJ", _ALPHANUMERIC + "_-", (33, 48, 43)),
    ("ghp_", _ALPHANUMERIC, (36,)),
    ("glpat-", _ALPHANUMERIC, (20,)),
    ("sk_live_", _ALPHANUMERIC, (24,)),
    ("xoxb-", _ALPHANUMERIC + "-", (48,)),
)
_SECRET_TEMPLATES = (
    "{}",
    "{},",
    "key {}.",
    "Authorization: Bearer {}",
    "--auth {}",
    "ACCESS_KEY={}",
    'credential = "{}"',
    '"private_key": "{}",',
    "passphrase: {}",
    "login('{}')",
)
# Passwords are as short as ordinary identifiers, so only the preceding words distinguish them.
_PASSWORD_FORMATS = tuple(
    ("", alphabet, (length,))
    for alphabet in (_ALPHANUMERIC, ascii_lowercase + digits, _HEX)
    for length in (10, 14, 16)
)
_PASSWORD_TEMPLATES = (
    "password={}",
    "the password is {}",
    "--password {}",
    "pwd: {}",
    'passwd = "{}"',
    "DB_PASS={}",
    "client secret {}",
)
# Hard negatives that resemble secrets; each # becomes a random digit and each ? a random hex digit.
_NON_SECRET_TEMPLATES = (
    "################",
    "####-##-##T##:##:##Z",
    "###.##.###.##",
    "+# (###) ###-####",
    "version = #.##.#",
    "timeout: ###",
    "commit ???????",
    "JavaScript and PostgreSQL",
    "McCartney",
    "id = ????????-????-????-????-????????????",
    'handler = "AbstractConnectionPoolFactory"',
    "MAX_RETRY_COUNT=##",
    "https://example.org/docs/####/index.html",
    "user.##@mail#.example.com",
    "the key is under the mat",
    "Donaudampfschifffahrtsgesellschaft",
)


def find_base_matches(text: str) -> list[tuple[str, re.Match]]:
    """Return the leftmost, non-overlapping matches of each kind whose value has at least `MIN_VALUE_CHARS` characters."""
    matches = (
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
    )
    return [
        (kind, match) for kind, match in matches if len(match[1]) >= MIN_VALUE_CHARS
    ]


def inject_random_credential(
    text: str, rng: Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert a random credential and hard negatives between words; return the new text and all secret value ranges."""
    alphabets = {"#": digits, "?": _HEX}
    hard_negative = "".join(
        rng.choice(alphabets.get(char, char))
        for char in rng.choice(_NON_SECRET_TEMPLATES)
    )
    identifier = _random_value(_PASSWORD_FORMATS, rng)
    formats, templates = rng.choice(
        [
            (_PASSWORD_FORMATS, _PASSWORD_TEMPLATES),
            *[(_SECRET_FORMATS, _SECRET_TEMPLATES)] * 2,
        ]
    )
    secret = _random_value(formats, rng)
    words = text.split(" ")
    for snippet in (hard_negative, identifier, rng.choice(templates).format(secret)):
        words.insert(rng.randint(0, len(words)), snippet)
    text = " ".join(words)
    start = text.index(secret)
    return text, [
        (start, start + len(secret)),
        *(match.span(1) for _, match in find_base_matches(text)),
    ]


def _random_value(
    formats: Sequence[tuple[str, str, tuple[int, ...]]], rng: Random
) -> str:
    prefix, alphabet, lengths = rng.choice(formats)
    return prefix + ".".join(
        "".join(rng.choices(alphabet, k=length)) for length in lengths
    )
