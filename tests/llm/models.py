"""Brute-force reference implementations of the operators, for tables that fit in memory."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (id, byte count, removed spans, remaining bytes) for each (id, text) row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [m.span() for m in re.finditer(b"\1+", removal_mask)],
                remaining,
            )
        )
    return results


def reference_components(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    """Return (id, shingle count, minimum id in its connected component) for each (id, text) row."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({" ".join(words[i : i + width]) for i in starts})
    labels = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (row[0], shingles)
        for row, shingles in zip(rows, shingle_sets)
        if shingles and row[0] is not None
    ]
    for (id_a, a), (id_b, b) in combinations(candidates, 2):
        overlap = len(a & b)
        if (
            100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
            and labels[id_a] != labels[id_b]
        ):
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: low if root == high else root for doc_id, root in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def reference_contamination(
    rows: list[tuple], items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return (id, word count, matched word count, sorted item ids) for each (id, text) row."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index[tuple(words[i : i + width])].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in ngram_index:
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= ngram_index[ngram] - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return results


def personal_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each email, IP address, card number and phone number."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card(match):
        doubled = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
        ]
        return (
            12 <= len(doubled) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        )

    def is_ip(match):
        return max(map(float, match[0].split("."))) <= 255

    return _find_spans(
        text,
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )


def secret_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each credential assignment, AWS access key and hex secret."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    return _find_spans(
        text,
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 8),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 32),
    )


def reference_peak_entropy(value: str, width: int) -> float:
    """Return the maximum Shannon entropy over all sliding windows, computing each independently."""
    windows = (sorted(value[i : i + width]) for i in range(len(value) - width + 1))
    distributions = (
        [len(list(run)) / width for _, run in groupby(window)] for window in windows
    )
    return max(
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    )


def reference_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    """Return (query id, rank, vector id, score) for each query's top k, excluding self-matches."""
    results = []
    for query_id, query in queries.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def _find_spans(text: str | None, *rules: tuple) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
