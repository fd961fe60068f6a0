"""Plain Python versions of what the corpus operators compute, for comparison in tests."""

from __future__ import annotations

import hashlib
import re

UPPER = {c: c + 32 for c in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def contamination(docs, items, window=10):
    """{doc_id: (n_words, n_hit, sorted item ids)} for (id, text) pairs."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(UPPER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + window]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(UPPER)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (items_of := windows.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_of
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def known_secrets(text):
    """[(start, kind, stop)] of the known forms."""
    found = []
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", re.A)
    for kind, pattern, group, least in ((0, assign, 2, 6), (1, re.compile("AKIA[A-Z0-9]+"), 0, 20),
                                        (2, re.compile("[0-9a-f]+"), 0, 24)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text or "")
                  if len(m.group(group)) >= least]
    return sorted(found)


def capped_shares(sizes, weights, budget, max_epochs):
    """Shares of a budget by repeated capping: {source: target}."""
    caps = {s: max_epochs * n for s, n in sizes.items()}
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), budget
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * level > caps[s]}
        if not over:
            return target | {s: weights[s] * level for s in open_}
        target |= {s: float(caps[s]) for s in over}
        left -= sum(caps[s] for s in over)
        open_ -= over
    return target


def shingles(text, k=5):
    """Distinct runs of k words, or the whole sequence if it is shorter."""
    words = SPACED.findall((text or "").translate(UPPER))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(docs, share=80):
    """{doc_id: smallest doc_id reachable by links} by comparing all pairs."""
    sets = {d: shingles(t) for d, t in docs}
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    by_shingle: dict = {}
    for d in ids:
        seen = set()
        for s in sets[d]:
            seen |= set(by_shingle.setdefault(s, []))
            by_shingle[s].append(d)
        for e in seen:
            common = len(sets[d] & sets[e])
            if 100 * common >= share * (len(sets[d]) + len(sets[e]) - common):
                a, b = sorted((root(d), root(e)))
                parent[b] = a
    return {d: (len(sets[d]), root(d)) for d in ids}


def byte_repeats(docs, length=50):
    """{doc_id: (n_bytes, removed, spans, kept bytes)}, bytes seen in smaller ids removed."""
    first: dict[bytes, int] = {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], doc)
    out = {}
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def word_repeats(docs, length=20):
    """{doc_id: (n_words, removed, kept text)}, every repeat but the first removed."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = SPACED.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        out[doc] = (len(words), sum(gone), " ".join(kept))
    return out
