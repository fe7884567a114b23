"""Brute-force reference implementations for checking the operators on small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, width: int) -> frozenset[tuple]:
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_components(
    texts: Mapping[int, str | None], width: int, threshold_pct: int
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component, using exact pairwise Jaccard similarity."""
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    parents = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in texts}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the base PII spans, ordered by kind and then start offset."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the base secret spans, ordered by start offset and then kind."""
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
