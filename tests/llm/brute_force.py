"""Brute-force, in-memory reference implementations of the operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_matches(text: str | None, detectors: dict) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


def personal_data(text: str | None) -> list[tuple]:
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(_extract_digits(m)) <= 19
            and _passes_luhn(_extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(_extract_digits(m)) <= 15,
        ),
    }
    if "@" not in (text or ""):
        del detectors["email"]
    return _find_matches(text, detectors)


def secrets(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    return sorted(_find_matches(text, detectors), key=lambda span: span[1])


def compute_text_metrics(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def simhash(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", _ascii_lower(text))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes))
    return int("".join(majority_bits) or "0", 2)


def min_id_per_component(
    fingerprints: list[tuple[int | None, int]], max_distance: int = 2
) -> dict:
    """Map each fingerprint to the minimum document id in its connected component."""
    components: list[set[int]] = []
    for value in {value for _, value in fingerprints}:
        adjacent = [
            component
            for component in components
            if any((value ^ other).bit_count() <= max_distance for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{value}.union(*adjacent)]
    min_ids = {}
    for component in components:
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        min_ids |= dict.fromkeys(component, min(ids, default=None))
    return min_ids


def compute_benchmark_overlap(
    text: str | None, benchmark: list[tuple], ngram_size: int = 13
) -> dict:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ngram_index: dict[tuple, set] = {}
    for item_id, item_text in benchmark:
        words = pattern.findall(_ascii_lower(item_text))
        for pos in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[pos : pos + ngram_size]), set()).add(
                item_id
            )
    tokens = list(pattern.finditer(_ascii_lower(text)))
    words, hit_positions, matched_ids = [token[0] for token in tokens], set(), set()
    for size in set(map(len, ngram_index)):
        for pos in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[pos : pos + size])):
                hit_positions.update(range(pos, pos + size))
                matched_ids |= item_ids
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "items": sorted(str(item_id) for item_id in matched_ids - {None}),
        "spans": [
            {"start": tokens[a].start(), "end": tokens[b - 1].end()}
            for a, b in runs(hit_positions)
        ],
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


def repeats(
    docs: list[tuple], min_length: int = 50
) -> dict[tuple, list[tuple[int, int]]]:
    """Map each (doc_id, text) to the byte spans duplicated from documents with a smaller id."""
    first_doc_ids: dict[bytes, int] = {}
    spans_by_doc = {doc: [] for doc in docs}
    for doc_id, text in sorted(doc for doc in spans_by_doc if None not in doc):
        data = text.encode()
        spans = spans_by_doc[doc_id, text]
        for pos in range(len(data) - min_length + 1):
            if first_doc_ids.setdefault(data[pos : pos + min_length], doc_id) < doc_id:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + min_length))
    return spans_by_doc


def remove_spans(data: bytes | str, spans: list[tuple[int, int]]) -> bytes | str:
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data
