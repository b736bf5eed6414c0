"""Brute-force reference implementations of the corpus operators, on `{doc_id: text}` dictionaries."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict

Texts = dict[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def remove_repeated_windows(texts: Texts, window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            ngram = " ".join(tokens[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
    return deduplicated


def shingles(text: str | None, size: int) -> frozenset[str]:
    tokens = lowercase_words(text)
    starts = range(max(1, len(tokens) - size + 1)) if tokens else []
    return frozenset(" ".join(tokens[start : start + size]) for start in starts)


def near_duplicate_components(texts: Texts, size: int, percent: int) -> dict[int, int]:
    """Find connected components using the exact Jaccard similarity of all pairs sharing a shingle."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter()
        for shingle in doc_shingles:
            overlaps.update(inverted_index[shingle])
            inverted_index[shingle].append(doc_id)
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in shingle_sets}


def unigram_scores(
    texts: Texts, training_ids: set[int]
) -> dict[int, tuple[int, int, int, float]]:
    """Return (tokens, known tokens, training tokens, smoothed log10 probability) per document."""
    tokens_by_doc = {
        doc_id: [*lowercase_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in training_ids for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def phrase_counts(texts: list[str | None], max_words: int) -> Counter:
    counts = Counter()
    for text in texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            tokens = lowercase_words(segment)
            for size in range(1, max_words + 1):
                counts.update(
                    " ".join(tokens[i : i + size])
                    for i in range(len(tokens) - size + 1)
                )
    return counts


def collocations(
    texts: list[str | None], max_words: int, min_count: int, absorbed_percent: int
) -> list[tuple[str, int, int, int, int, int]]:
    """Return (phrase, a, l, r, n, score) tuples, sorted by descending score."""
    counts = phrase_counts(texts, max_words)
    total = sum(count for phrase, count in counts.items() if " " not in phrase)
    candidates = {
        phrase: count
        for phrase, count in counts.items()
        if " " in phrase and count >= min_count
    }
    results = []
    for phrase, count in candidates.items():
        containing_phrases = (
            other
            for other in candidates.keys() - {phrase}
            if f" {phrase} " in f" {other} "
        )
        if any(
            100 * counts[other] >= absorbed_percent * count
            for other in containing_phrases
        ):
            continue
        tokens = phrase.split(" ")
        split_counts = [
            (counts[" ".join(tokens[:k])], counts[" ".join(tokens[k:])])
            for k in range(1, len(tokens))
        ]
        scores = [
            1000 * count * total // (left * right) for left, right in split_counts
        ]
        results.append(
            (
                phrase,
                count,
                *split_counts[scores.index(min(scores))],
                total,
                min(scores),
            )
        )
    return sorted(results, key=lambda row: (-row[5], -row[1], row[0].encode()))


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def best_matches(
    texts: Texts, queries: Texts, k: int
) -> list[tuple[int, int, int, int]]:
    """Score all documents with BM25; return each query's top `k` as (query id, rank, doc id, score)."""
    term_freqs_by_doc = {
        doc_id: term_freqs
        for doc_id, text in texts.items()
        if (term_freqs := Counter(terms(text)))
    }
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )
    total_terms = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())

    def score_document(query_terms: set[str], term_freqs: Counter) -> int:
        length_norm = (
            10 + 90 * term_freqs.total() * len(term_freqs_by_doc) // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(term_freqs_by_doc) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query_terms
        )

    results = []
    for query_id, text in queries.items():
        ranked = sorted(
            (-score_document(set(terms(text)), term_freqs), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )
        results += [
            (query_id, i + 1, doc_id, -neg_score)
            for i, (neg_score, doc_id) in enumerate(ranked[:k])
            if neg_score
        ]
    return sorted(results)
