"""Brute-force reference implementations for validating the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BOUNDARY = " "


def split_words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall(text or "")


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Return the five metrics used by the quality rules."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (window_bytes := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(window_bytes)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def classes(ids, edges) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {doc_id: doc_id for doc_id in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {doc_id: find_root(doc_id) for doc_id in parent}


def cluster_near_duplicates(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    shingles_by_doc = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if weighted_jaccard(shingles_by_doc[a], shingles_by_doc[b]) >= threshold
    ]
    return classes(shingles_by_doc, edges)


class KatzBackoffModel:
    """An in-memory Katz back-off model. ``discount`` returns r* for each n-gram order's low counts."""

    def __init__(self, texts, order: int, min_count: int, discount):
        self.order = order
        self.counts = Counter()
        self.after = defaultdict(dict)
        for tokens in map(self.tokens, texts):
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tokens[end - n : end] for n in range(1, min(order, end) + 1)
                )
        for n in range(1, order + 1):
            ngram_counts = {
                ngram: count for ngram, count in self.counts.items() if len(ngram) == n
            }
            discounted_counts = discount(
                Counter(ngram_counts.values()), min_count if n > 1 else 1
            )
            for ngram, count in ngram_counts.items():
                if adjusted_count := (
                    discounted_counts[count]
                    if count < len(discounted_counts)
                    else count
                ):
                    self.after[ngram[:-1]][ngram[-1]] = adjusted_count
        self.counts[()] = sum(self.counts[word,] for word in self.after[()])
        self.total, self.weight = cache(self.total), cache(self.weight)

    @staticmethod
    def tokens(text: str | None) -> tuple[str, ...]:
        return (
            BOUNDARY,
            *split_words((text or "").translate(_LOWERCASE_TABLE)),
            BOUNDARY,
        )

    def total(self, context: tuple) -> int:
        return max(self.counts[context] + (self.counts[context] > 5), 1)

    def weight(self, context: tuple) -> float:
        leftover_mass = 1 - sum(self.after[context].values()) / self.total(context)
        if not context:
            return leftover_mass
        return leftover_mass / (
            1 - sum(self.chance(context[1:], word) for word in self.after[context])
        )

    def chance(self, context: tuple, word: str) -> float:
        if word in self.after[context]:
            return self.after[context][word] / self.total(context)
        return self.weight(context) * (self.chance(context[1:], word) if context else 1)

    def score(self, text: str | None) -> float:
        tokens = self.tokens(text)
        contexts = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        return sum(map(math.log10, map(self.chance, contexts, tokens[1:])))
