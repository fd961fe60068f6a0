"""Fingerprint texts by order min-hash, which reacts to edits and to reordering.

A text is read as k-mers of short tokens. Equal k-mers are numbered by place, and k-mer
and number are hashed together, so that a passage that comes often does not look like one
that comes once. The hashes fall into a fixed number of bins; each bin keeps its smallest
few, puts them back into text order and hashes that tuple. Two texts agree in a bin only
if they share its smallest k-mers and have them in the same order, so the share of
agreeing bins falls with the edit distance.

Everything happens inside the row with built-in functions: one sort of 64-bit integers
per text, a second one if k-mers repeat, no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.llm.text import let

#: White-space separated words, long ones cut into pieces, so that texts without spaces
#: have tokens too.
TOKENS = r"[^\x20\x09-\x0D]{1,8}"
#: A k-mer is one integer: its bin and hash in the upper bits, its place in the lower.
PLACE_BITS, BIN_BITS, KEPT_BITS = 28, 6, 16
_PLACE = (1 << PLACE_BITS) - 1


def signature(text: Column, k: int = 2, kept: int = 2) -> Column:
    """At most 64 integers (bin and 16-bit tuple hash), in order of the bins.

    ``k`` tokens make a k-mer and ``kept`` k-mers a tuple. A text without tokens, such as
    a null or blank one, has an empty signature; equal texts have equal signatures.
    """
    def kmers(tokens: Column) -> Column:
        return F.sort_array(F.transform(tokens, lambda t, i: F.xxhash64(
            t, *[F.get(tokens, i + j) for j in range(1, k)])
            .bitwiseAND(~_PLACE).bitwiseOR(i.cast("long"))))

    def numbered(ordered: Column) -> Column:
        # Equal k-mers stand together, by place. The first of each keeps its hash.
        starts = F.filter(F.transform(ordered, lambda v, i: F.when(
            (i == 0) | (v.bitwiseAND(~_PLACE) != F.get(ordered, i - 1).bitwiseAND(~_PLACE)), i)),
            lambda i: i.isNotNull())

        def number(first: Column) -> Column:
            def run(at: Column, i: Column) -> Column:
                n = F.coalesce(F.get(first, i + 1), F.size(ordered)) - at
                return F.transform(F.slice(ordered, at + 1, n), lambda v, nth: F.when(
                    nth == 0, v).otherwise(F.xxhash64(v.bitwiseAND(~_PLACE), nth)
                                           .bitwiseAND(~_PLACE).bitwiseOR(v.bitwiseAND(_PLACE))))

            return F.when(F.size(first) == F.size(ordered), ordered).otherwise(
                F.sort_array(F.flatten(F.transform(first, run))))

        return let(starts, number)

    def bin_of(value: Column) -> Column:
        return F.shiftright(value, 64 - BIN_BITS)

    def bins(ordered: Column) -> Column:
        def in_text_order(first: Column, at: Column) -> Column:
            smallest = F.filter(F.slice(ordered, at + 1, kept), lambda v: bin_of(v) == bin_of(first))
            placed = F.sort_array(F.transform(smallest, lambda v: F.struct(
                v.bitwiseAND(_PLACE).alias("place"), v.bitwiseAND(~_PLACE).alias("kmer"))))
            return F.xxhash64(F.transform(placed, lambda v: v["kmer"]))

        firsts = F.transform(ordered, lambda v, i: F.when(
            (i == 0) | (bin_of(v) != bin_of(F.get(ordered, i - 1))),
            F.shiftleft(F.pmod(bin_of(v), F.lit(1 << BIN_BITS)), KEPT_BITS)
            .bitwiseOR(F.pmod(in_text_order(v, i), F.lit(1 << KEPT_BITS))).cast("int")))
        return F.filter(firsts, lambda v: v.isNotNull())

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKENS), F.lit(0))
    return let(tokens, lambda t: let(kmers(t), lambda o: let(numbered(o), bins)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either signature in which both agree, from 0 to 1.

    Two empty signatures are alike (1), an empty one is unlike any other (0).
    """
    used = F.size(F.array_distinct(F.transform(
        F.concat(a, b), lambda v: F.shiftright(v, KEPT_BITS))))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def printed(sig: Column) -> Column:
    """A signature as text: six hexadecimal digits for each bin used."""
    return F.array_join(F.transform(sig, lambda v: F.lpad(F.lower(F.hex(v)), 6, "0")), "")
