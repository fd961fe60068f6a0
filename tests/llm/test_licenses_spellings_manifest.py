"""Licence scan, spelling groups and dataset manifest on made-up rows against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import plain
import pytest
from pyspark.sql import functions as F

from starforge.llm import license_scan, merkle_manifest, spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words, min_length=6, min_count=5, ratio=5):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


@pytest.fixture(scope="module")
def occurrences():
    rng = random.Random(11)
    syllables = ["an", "ber", "é", "to", "ri", "lo", "ß", "na"]
    words = {"".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(150)}
    for w in list(words)[:60]:
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1:], w[:at] + "x" + w[at:], w[:at] + "y" + w[at + 1:]}
    out = [w for w in sorted(words) for _ in range(rng.choice([1, 4, 5, 6, 30, 200]))]
    # Very long words, one letter more often than a count can tell, and ties.
    long = "a" * 40 + "b" * 3000
    out += [long] * 30 + [long[1:]] * 5 + [long + "b"] * 6 + ["tieword"] * 50 + ["tieworb"] * 50
    return out + ["tiewor"] * 5 + ["tieworbd"] * 10 + ["chaina"] * 5 + ["chainb"] * 25 + ["chainbc"] * 125


@pytest.mark.parametrize("block", [200_000, 40])
def test_spelling_groups(spark, occurrences, monkeypatch, block):
    monkeypatch.setattr(spelling_groups, "BLOCK_WORDS", block)
    rows = spark.createDataFrame([(w, 1) for w in [*occurrences, None, ""]], "word string, n int")
    found = spelling_groups.group_spellings(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = [tuple(r) for r in found.collect()]
    want = plain_groups(occurrences)
    assert len(found) == len(want) and set(found) == want
    assert ("chaina", "chainb", "chainbc", 5, 1, 25) in want


def test_letter_runs(spark):
    texts = spark.createDataFrame([(None,), ("",), ("Abc-ÀÉz1x×÷ŁB",)], "text string")
    runs = [r[0] for r in texts.select(spelling_groups.letter_runs(F.col("text"))).collect()]
    assert runs == [[], [], ["abc", "ÀÉz", "x×÷", "b"]]


def plain_blocks(text, phrases, notices, percent):
    """Places of phrases, and for each notice the best share of any block."""
    words = plain.ALPHANUMERIC.findall((text or "").translate(plain.UPPER))
    places, shares = set(), {}
    for phrase, label in phrases.items():
        p = phrase.split()
        places |= {(label, phrase, i) for i in range(len(words)) if words[i:i + len(p)] == p}
    for label, notice in notices.items():
        t = plain.ALPHANUMERIC.findall(notice.translate(plain.UPPER))
        blocks = [words[i:i + len(t)] for i in range(max(1, len(words) - len(t) + 1))]
        best = max(len(set(t) & set(b)) for b in blocks)
        if 100 * best >= percent * len(set(t)):
            shares[label] = best / len(set(t))
    return len(words), places, shares


def test_licenses_equal_a_scan_of_all_blocks(spark):
    rng = random.Random(2)
    notices = license_scan.NOTICES
    pool = sorted({w for t in notices.values() for w in t.split()}) + ["other", "words"] * 20
    texts = [None, "", "...", "MIT License", "the mit\nlicense, CC-BY; gnu general public license cc by",
             "cc by cc by cc", "word " * 20_000 + notices["mit"]]
    for text in notices.values():
        words = text.split()
        for changes in (0, 2, len(words) // 5, len(words) // 4, len(words) // 2):
            edited = list(words)
            for at in rng.sample(range(len(words)), changes):
                edited[at] = rng.choice(["", "changed"])
            texts.append(" ".join(rng.choices(pool, k=30) + edited + rng.choices(pool, k=rng.randint(0, 30))))
    texts += [" ".join(rng.choices(pool, k=200)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, blocks int")
    phrases = license_scan.COMMON_PHRASES | license_scan.MORE_PHRASES
    seen = 0
    for r in license_scan.find_licenses(docs, phrases, notices).collect():
        n_words, places, shares = plain_blocks(texts[r.doc_id], phrases, notices, 80)
        assert r.n_words == n_words
        assert {(b.label, b.phrase, b.start) for b in r.blocks if b.phrase} == places
        best = {}
        for b in r.blocks:
            if not b.phrase:
                best[b.label] = max(best.get(b.label, 0), b.share)
        assert best == pytest.approx(shares)
        seen += len(shares)
    assert seen > 2 * len(notices)


def test_licensed_documents(spark, tmp_path):
    rows = [(1, "Under CC BY-NC 4.0, not the MIT license. MIT License"), (2, None), (3, "no licence")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in license_scan.licensed_documents(spark, str(tmp_path)).collect()}
    assert found == {1: (12, 3, 1, 10, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
                     2: (0, 0, None, None, "", "", 0.0), 3: (2, 0, None, None, "", "", 0.0)}


def plain_tree(hashes):
    """All levels of a tree."""
    levels = [hashes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([plain.digest("".join(last[i:i + 16])) for i in range(0, len(last), 16)])
    return levels


def plain_proof(levels, place):
    out = ""
    for level in levels[:-1]:
        first = place // 16 * 16
        out += "".join(h for i, h in enumerate(level[first:first + 16], first) if i != place)
        place //= 16
    return out


def test_manifest(spark):
    rng = random.Random(4)
    sizes = {None: 17, "a": 1, "b": 5000, "é": 300, **{f"s{i}": 2 for i in range(20)}}
    rows = [(source, n) for source, size in sizes.items() for n in range(size)]
    rng.shuffle(rows)
    # Ids below zero, one missing id, and rows that are equal to others.
    rows = [(i - 100 if i else None, s, "x" * (n % 7) if n % 5 else None) for i, (s, n) in enumerate(rows)]
    rows += [r for r in rows if r[1] == "é"][:3]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaf = merkle_manifest.row_hash(docs["doc_id"], docs["text"])
    changed = F.when(docs["doc_id"] % 3 == 0, F.sha2(F.lit("other"), 256)).otherwise(leaf)
    manifest = merkle_manifest.build_manifest(docs.select("*", leaf.alias("leaf"), changed.alias("presented")))

    def printed(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    want, trees, places = {}, {}, {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((r[0] is not None, r[0] or 0, plain.digest(printed(r[0]) + printed(r[2])))
                      for r in rows if r[1] == source))
        trees[source] = plain_tree([h for *_, h in own])
        places |= {(d if known else None): (source, i) for i, (known, d, _) in enumerate(own)}
    top = plain_tree([t[-1][0] for t in trees.values()])
    assert manifest.root == top[-1][0]
    for doc, (source, place) in places.items():
        proof = plain_proof(trees[source], place) + plain_proof(top, list(trees).index(source))
        want[doc] = (trees[source][0][place], trees[source][-1][0], plain.digest(proof))

    repeated = {r[0] for r in rows if rows.count(r) > 1}
    for some in (manifest.leaves, manifest.leaves.where("doc_id % 7 = 0")):
        found = merkle_manifest.prove(manifest, some).collect()
        assert len(found) == some.count()
        for r in found:
            leaf_hash, subroot, proof = want[r.doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaf_hash, subroot, top[-1][0])
            assert r.proof == proof or r.doc_id in repeated
            tampered = r.doc_id is not None and r.doc_id % 3 == 0
            assert r.verified == (not tampered) == (r.folded_root == r.root)


def test_row_hash_of_nulls_and_text(spark):
    rows = spark.createDataFrame([(7, None, "é:1")], "a int, b string, c string")
    assert rows.select(merkle_manifest.row_hash(*map(F.col, "abc"))).first()[0] == plain.digest("1:7-4:é:1")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string, leaf string, word string")
    manifest = merkle_manifest.build_manifest(docs)
    assert manifest.root is None and merkle_manifest.prove(manifest, manifest.leaves).isEmpty()
    assert spelling_groups.group_spellings(docs).isEmpty()
    assert license_scan.find_licenses(docs, license_scan.COMMON_PHRASES, license_scan.NOTICES).isEmpty()
