"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations

import xxhash

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_base_secrets(text):
    text = text or ""
    matches = {
        "assign": [
            match
            for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    return sorted(
        [(kind, *match.span()) for kind in matches for match in matches[kind]],
        key=lambda span: span[1],
    )


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        start + i
        for start, window in enumerate(windows(tokens, 3))
        if counts[window] > 1
        for i in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    }


def remove_repeated_spans(texts, window_size):
    """Yield the words of each text that are not in a previously seen window. `texts` must be in document order."""
    seen = set()
    for tokens in map(words, texts):
        removed = set()
        for start, window in enumerate(windows(tokens, window_size)):
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        yield [word for position, word in enumerate(tokens) if position not in removed]


def simhash(text, shingle_size=4):
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints, distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]
    return connected_components(fingerprints, edges)


def shingles(line, size):
    return {line[start : start + size] for start in range(max(len(line) - size + 1, 1))}


def jaccard(a, b):
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def remove_near_duplicate_lines(texts, shingle_size, threshold):
    """Keep only the first line of each connected component of similar lines. `texts` must be in document order."""
    lines = {
        (row, i): line
        for row, text in enumerate(texts)
        for i, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        key: shingles(line, shingle_size) for key, line in lines.items() if words(line)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= threshold
    ]
    roots = connected_components(lines, edges)
    retained_keys = [key for key in lines if roots[key] == key]
    return [
        "\n".join(lines[key] for key in retained_keys if key[0] == row)
        for row in range(len(texts))
    ]


def has_window_overlap(text, item_text, window=13, max_substitutions=2):
    """Return whether any alignment of the two texts has `window - max_substitutions` matching tokens in one window."""
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item_text)
    )
    min_matches = window - max_substitutions
    for shift in range(-len(doc_tokens), len(item_tokens)):
        aligned = range(max(0, -shift), min(len(doc_tokens), len(item_tokens) - shift))
        matches = [
            position
            for position in aligned
            if doc_tokens[position] == item_tokens[position + shift]
        ]
        if any(
            last - first < window
            for first, last in zip(matches, matches[min_matches - 1 :])
        ):
            return True
    return False
