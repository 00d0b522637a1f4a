"""Plain versions of the text operators: slow, obvious, and without Spark or numpy."""

from __future__ import annotations

import re

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def fingerprint(text: str | None, shingle_words: int) -> int:
    words = words_of((text or "").translate(A_TO_Z))
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = [" ".join(words[at: at + size]) for at in range(len(words) - size + 1)]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def roots(nodes: list, linked) -> dict:
    """The smallest node of each node's component, from a test of every pair."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    ordered = sorted(nodes)
    for at, a in enumerate(ordered):
        for b in ordered[at + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {node: find(node) for node in nodes}


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, list[str]]]:
    """Per document: its number of words, and the words that stay."""
    first: dict[tuple, int] = {}
    words = {doc_id: words_of(text) for doc_id, text in texts.items()}
    for doc_id in sorted(words):
        for at in range(len(words[doc_id]) - window + 1):
            first.setdefault(tuple(words[doc_id][at: at + window]), doc_id)
    left = {}
    for doc_id, found in words.items():
        gone = set()
        for at in range(len(found) - window + 1):
            if first[tuple(found[at: at + window])] < doc_id:
                gone.update(range(at, at + window))
        left[doc_id] = (len(found), [word for at, word in enumerate(found) if at not in gone])
    return left


def base_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    words = words_of(text)
    windows = [tuple(words[at: at + 5]) for at in range(len(words) - 4)]
    times: dict[tuple, int] = {}
    for window in windows:
        times[window] = times.get(window, 0) + 1
    repeated = {at + step for at, window in enumerate(windows) if times[window] > 1
                for step in range(5)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
