"""Find licence texts in documents by an exact set-similarity join with licence templates.

A template is a short text. It matches a block of a document (as many consecutive words as
the template has) if the block holds at least a given share of the template's distinct
words. The words of all templates are ordered by how rare they are in the whole corpus, and
that order rules out nearly everything without comparing words:

- prefix: a matching block holds one of the template's rarest words, of which there are as
  many as it may lack, and one more;
- length: a document with fewer words than a match needs has none;
- position: if the rarest template word of a document stands late in the order, too few
  words come after it.

What is left is counted exactly for all blocks of the document. Phrases are templates that
must match in full; their words must also stand in order.

Only the counts of the templates' own words leave the executors. Texts stay where they are:
each is read once to count words and once to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import PUNCTUATION, lower_ascii, read_table, split_words

#: The phrases that name the most common licences.
COMMON_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that name one licence.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
}
#: Passages that licences ask to be copied into files, often without the licence's name.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files, to deal in the Software without "
           "restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software",
    "apache": "you may not use this file except in compliance with the License. You may obtain a "
              "copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
           "terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
           "or without fee is hereby granted, provided that the above copyright notice and this "
           "permission notice appear in all copies",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy "
           "of the MPL was not distributed with this file, You can obtain one at "
           "http://mozilla.org/MPL/2.0/",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone "
                 "is free to copy, modify, publish, use, compile, sell, or distribute this software",
}

_AS_SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                      for b in range(256))
BLOCKS = "array<struct<label: string, phrase: string, start: int, stop: int, share: double>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_AS_SEPARATED).split()


@dataclass(frozen=True)
class Template:
    """Words of a template, and the numbers of its distinct words from the rarest on."""

    label: str
    phrase: str | None
    words: list[bytes]
    ranked: np.ndarray
    needed: int


def rank_templates(phrases: Mapping[str, str], notices: Mapping[str, str], percent: int,
                   uses: Mapping[bytes, int]) -> tuple[dict[bytes, int], list[Template]]:
    """Number the words of all templates from the rarest on, and the templates themselves."""
    texts = [(label, phrase, words_of(phrase)) for phrase, label in phrases.items()]
    texts += [(label, None, words_of(text)) for label, text in notices.items()]
    order = sorted({w for *_, words in texts for w in words}, key=lambda w: (uses.get(w, 0), w))
    number = {w: i for i, w in enumerate(order)}
    templates = []
    for label, phrase, words in texts:
        ranked = np.array(sorted({number[w] for w in words}), np.int64)
        share = percent if phrase is None else 100
        if len(ranked):
            templates.append(Template(label, phrase, words, ranked, -(-len(ranked) * share // 100)))
    return number, templates


def common_words(template: Template, found: np.ndarray) -> np.ndarray:
    """For each block of a document, how many distinct words it shares with the template.

    ``found`` has the number of each word of the document, -1 for those of no template. A
    block starts at every word that leaves room for the template, or at the first one only.
    """
    length, blocks = len(template.words), max(1, len(found) - len(template.words) + 1)
    at = np.flatnonzero(np.isin(found, template.ranked))
    at = at[np.argsort(found[at], kind="stable")]
    again = np.concatenate([[False], found[at[1:]] == found[at[:-1]]])
    # A word counts for the blocks that hold it and not its previous place.
    first = np.maximum(at - length + 1, np.where(again, np.roll(at, 1) + 1, 0))
    change = np.zeros(blocks + 1, np.int64)
    np.add.at(change, np.minimum(np.maximum(first, 0), blocks), 1)
    np.add.at(change, np.minimum(at + 1, blocks), -1)
    return np.cumsum(change[:-1])


def matching_blocks(words: list[bytes], number: Mapping[bytes, int], templates: Iterable[Template]
                    ) -> list[tuple[str, str | None, int, int, float]]:
    """All places of phrases, and of neighbouring blocks that match a notice the best one."""
    found = np.array([number.get(w, -1) for w in words], np.int64)
    present, out = np.unique(found[found >= 0]), []
    for t in templates:
        shared = t.ranked[np.isin(t.ranked, present)]
        rarest = np.searchsorted(t.ranked, shared[0]) if len(shared) else len(t.ranked)
        if len(t.ranked) - rarest < t.needed or len(shared) < t.needed:
            continue
        common = common_words(t, found)
        hits = np.flatnonzero(common >= t.needed)
        if t.phrase is not None:
            hits = [s for s in hits.tolist() if words[s:s + len(t.words)] == t.words]
        elif len(hits):
            runs = np.split(hits, np.flatnonzero(np.diff(hits) > len(t.words)) + 1)
            hits = [int(run[np.argmax(common[run])]) for run in runs]
        out += [(t.label, t.phrase, s, min(s + len(t.words), len(words)),
                 float(common[s] / len(t.ranked))) for s in hits]
    return sorted(out, key=lambda b: (b[2], b[3], b[0]))


def find_licenses(docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str],
                  percent: int = 80) -> DataFrame:
    """The licence texts in each document: ``doc_id, n_words, blocks``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``phrases`` maps
    phrases to labels, ``notices`` labels to texts of which a block must hold ``percent``
    per cent of the distinct words. ``blocks`` are in text order, each with its ``label``,
    the ``phrase`` (null for a notice), the first word, the word after the last and the
    share of words found. A null or empty text has no words and no blocks, repeated rows
    give repeated results, and an empty table gives an empty one.
    """
    vocabulary = {w.decode() for text in (*phrases, *notices.values()) for w in words_of(text)}
    spark = docs.sparkSession
    wanted = spark.createDataFrame([(w,) for w in sorted(vocabulary)], "word string")
    counts = (docs.select(F.explode(split_words(lower_ascii(F.col("text")), PUNCTUATION)).alias("word"))
              .join(F.broadcast(wanted), "word").groupBy("word").count().collect())
    number, templates = rank_templates(phrases, notices, percent,
                                       {r["word"].encode(): r["count"] for r in counts})

    @F.pandas_udf(f"n_words long, blocks {BLOCKS}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        split = [words_of(t) for t in texts]
        return pd.DataFrame({"n_words": list(map(len, split)),
                             "blocks": [matching_blocks(w, number, templates) for w in split]})

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its licence phrases, its labels and the best share of a template."""
    found = find_licenses(read_table(spark, data_dir, "documents"),
                          COMMON_PHRASES | MORE_PHRASES, NOTICES)
    common = F.filter("blocks", lambda b: F.coalesce(b["phrase"].isin(*COMMON_PHRASES), F.lit(False)))

    def labels(blocks):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")

    starts = F.transform("common", lambda b: b["start"].cast("long"))
    return found.withColumn("common", common).select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("common").alias("base_labels"), labels("blocks").alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0)).alias("score"))
