"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import struct
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def shingles(text, width):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_jaccard_edges(sets, threshold):
    """Return the intersection size for each pair of ids whose Jaccard similarity is at least ``threshold``."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    edges = {}
    for a, b in combinations(sorted(sets), 2):
        min_size, max_size = sorted([len(sets[a]), len(sets[b])])
        if min_size and min_size * denominator >= max_size * numerator:
            overlap = len(sets[a] & sets[b])
            if overlap * denominator >= (min_size + max_size - overlap) * numerator:
                edges[a, b] = overlap
    return edges


def find_cosine_edges(vectors, threshold):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return [
        (int(a), int(b))
        for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    ]


def compute_quality_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def find_base_secrets(text, whole_match=False):
    """Return ``(kind, start, end)`` for each secret, sorted by start offset with ties in detector order."""
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])
