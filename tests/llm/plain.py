"""Naive Python reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter

import xxhash

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        i + j
        for i, ngram in enumerate(windows(tokens, 3))
        if counts[ngram] > 1
        for j in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fingerprint(text: str | None) -> int:
    tokens = words((text or "").translate(_LOWER))
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    roots = {}
    for root in range(len(fingerprints)):
        stack = [] if root in roots else [root]
        while stack:
            roots[node := stack.pop()] = root
            distances = (
                (other ^ fingerprints[node]).bit_count() for other in fingerprints
            )
            neighbours = (
                i for i, distance in enumerate(distances) if distance <= max_distance
            )
            stack += [i for i in neighbours if i not in roots and i not in stack]
    return [roots[node] for node in range(len(fingerprints))]


def benchmark_hits(text: str | None, items: list[tuple], window: int = 13) -> tuple:
    """Return the word count, the matched word count and the ids of the matched benchmark items."""

    def tokenize(content: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").translate(_LOWER)
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        if width := min(window, len(tokenize(item))):
            item_ngrams = set(windows(tokenize(item), width))
            for start in (
                i
                for i, ngram in enumerate(windows(tokens, width))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(start, start + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(tokens), len(matched_positions), sorted(matched_ids)


def remove_duplicate_windows(
    texts: list[str | None], window: int = 20
) -> list[list[str]]:
    """Return the words of each text after removing previously seen n-grams."""
    seen, results = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start, ngram in enumerate(windows(tokens, window)):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            [token for i, token in enumerate(tokens) if i not in removed_positions]
        )
    return results


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    return _find_matching_spans(
        text,
        assign=(f"(?ai){assignment_pattern}", lambda match: len(match[2]) >= 8),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 32),
    )


def certain_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(digits: list[int]) -> bool:
        weighted = "".join(
            str(digit << i % 2) for i, digit in enumerate(reversed(digits))
        )
        return sum(map(int, weighted)) % 10 == 0

    return _find_matching_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        card=(
            r"[0-9]([ -]?[0-9])+",
            lambda m: 11 < len(get_digits(m)) < 20 and passes_luhn(get_digits(m)),
        ),
        phone=(r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(get_digits(m)) <= 15),
    )


def _find_matching_spans(
    text: str | None, **rules: tuple
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    ]
    return sorted(spans, key=lambda span: span[1])
