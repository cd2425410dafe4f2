"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_groups(
    texts: Mapping[int, str | None], percent: int = 80, width: int = 5
) -> dict[int, tuple[int, int]]:
    """Cluster documents by Jaccard similarity, and return each one's shingle count and component id."""
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in connected_components(shingle_sets, edges).items()
    }


def remove_repeated_passages(
    texts: Mapping[int, str | None], window: int = 50
) -> dict[int, list[str]]:
    """Return each document's words, excluding any window that also occurs in a document with a smaller id."""
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        ngrams = [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen.update(ngrams)
    return retained_words


def _is_valid(kind: str, matched_text: str) -> bool:
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 14 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return valid PII matches as (kind, start, end), sorted by start offset and then by pattern order."""
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if _is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]
