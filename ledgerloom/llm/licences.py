"""Licence scans: stretches of text compared with licence notices and texts.

A stretch of text and a notice are compared by the Dice coefficient of their
sets of word pairs, on normalised text: letters only, lower case.  So line
breaks, comment signs and version numbers do not matter, and a stretch may
begin and end anywhere.

Two bounds save work and lose nothing.  A stretch can only reach the
coefficient if its number of pairs is near enough to the notice's.  And it must
hold some of the notice's ``rare pairs``: so few pairs may be missing that any
choice of more than these includes shared ones.  Texts without enough rare
pairs are not searched.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.8
#: Notices of up to so many words are compared with every stretch of a fitting
#: length, longer ones with those that their rare pairs suggest.
SHORT_WORDS = 30

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_CC = {"CC-BY": "", "CC-BY-SA": "-ShareAlike", "CC-BY-NC": "-NonCommercial", "CC-BY-ND": "-NoDerivatives",
       "CC-BY-NC-SA": "-NonCommercial-ShareAlike", "CC-BY-NC-ND": "-NonCommercial-NoDerivatives"}

#: Wordings of short licence notices by SPDX-like name; version numbers drop
#: out.  What may stand before any licence's name, such as "This project is",
#: is left out: it must never be enough for a match.
WORDINGS = {
    **{name: [f"{done} under the {title} License" for done in ("Licensed", "Released", "Distributed")] + [
        f"terms of the {title} License", f"Licensed under {title}", f"License-Identifier: {title}", f"governed by a {title}-style license",
        f"governed by an {title}-style license"] for name, title in {"MIT": "MIT", "Apache": "Apache", "BSD": "BSD", "ISC": "ISC"}.items()},
    **{name: [f"This work is licensed under the GNU {title} Public License, version 3", f"Licensed under the GNU {title} Public License, version 3",
              f"under the terms of the GNU {title} Public License", f"Licensed under the GNU {name}", f"under the {name}", f"under {name}", f"under {name}v3",
              f"under the {name}v3", f"License-Identifier: {name}-3.0"] for name, title in _GNU.items()},
    "GFDL": ["Licensed under the GNU Free Documentation License", "under the terms of the GNU Free Documentation License"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License",
            "terms of the Mozilla Public License", "under the MPL", "License-Identifier: MPL-2.0"],
    **{name: [f"Licensed under {name.replace('-', ' ', 1)} 4.0", f"under a Creative Commons Attribution{more} 4.0 International License",
              f"under the Creative Commons Attribution{more} License", f"License-Identifier: {name}-4.0"] for name, more in _CC.items()},
    "CC0": ["This work has been dedicated to the public domain", "has been released into the public domain", "Licensed under CC0 1.0", "License-Identifier: CC0-1.0"],
    "Proprietary": ["All rights reserved"],
}
WORDINGS["Apache"].append("Licensed under the Apache License, Version 2.0")
WORDINGS["BSD"] += ["Licensed under the BSD 3-Clause License", "License-Identifier: BSD-3-Clause", "Use of this source code is governed by a BSD-style license"]


def _with_texts(wordings: Mapping[str, Sequence[str]]) -> dict[str, list[str]]:
    """Adds the licence texts and standard headers kept beside this module."""
    found = {name: list(known) for name, known in wordings.items()}
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        found[path.stem.split("_")[0]].append(path.read_text())
    return found


NOTICES = _with_texts(WORDINGS)


def _words(text: str) -> list[str]:
    return "".join(c if c.isalpha() else " " for c in text).lower().split()


class _Notice:
    """A notice's pairs in order and as a set, how many a similar stretch must
    share, and rare pairs of which it must hold ``hints`` at least."""

    def __init__(self, licence: str, text: str, threshold: float):
        words = _words(text)
        self.licence = licence
        self.order = [f"{a} {b}" for a, b in zip(words, words[1:])]
        self.pairs = sorted(set(self.order))
        self.short = len(words) <= SHORT_WORDS
        self.shared = math.ceil(len(self.pairs) * threshold / (2 - threshold) - 1e-9)
        self.longest = math.floor(len(self.pairs) * (2 - threshold) / threshold + 1e-9)
        self.hints = 1 if self.short else max(1, len(self.pairs) // 10)
        first = {p: i for i, p in reversed([*enumerate(self.order)])}
        # Pairs that the notice has once tell where it begins.
        times = {p: 0 for p in self.pairs}
        for p in self.order:
            times[p] += 1
        ranked = sorted(self.pairs, key=lambda p: (times[p] > 1 and not self.short, -len(p), p))
        self.rare = {p: first[p] for p in ranked[:len(self.pairs) - self.shared + self.hints]}


def _text_pairs(text: Column) -> Column:
    words = F.split(F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}]+", " "))), " ")
    return F.filter(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``.  As the element of an array, a value used many times is
    made only once, wherever Spark moves the expression."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _strings(values: Sequence[str]) -> Column:
    return F.split(F.lit(",".join(values)), ",")


def _places(own: Column, pairs: set[str]) -> Column:
    """(pair, place) of those of a text's pairs that are among ``pairs``."""
    placed = F.transform(own, lambda p, i: F.when(p.isin(pairs), F.struct(p.alias("pair"), i.alias("place"))))
    return F.filter(placed, lambda x: x.isNotNull())


def _scored(own: Column, start: Column, stop: Column, pairs: Column, n_pairs: Column, rank: Column, threshold: float) -> Column:
    """A stretch from pair ``start`` to ``stop``.  ``excess`` is by how much it
    shares more than the threshold asks for; so a licence text outweighs the
    notices that it quotes."""
    def score(part: Column) -> Column:
        both = F.size(F.array_distinct(part)) + n_pairs
        common = 2 * F.size(F.array_intersect(part, pairs))
        return F.struct(F.round(common - threshold * both, 6).alias("excess"), (-rank).alias("rank"), (-start).alias("start"), (-stop).alias("stop"),
                        (common / both).alias("similarity"))

    return _once(F.slice(own, start + 1, stop - start + 1), score)


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  notices: Mapping[str, Sequence[str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per stretch of text that resembles a notice: the document's id,
    ``segment`` (number of the line or sentence in which it begins, from 0),
    ``licence``, ``similarity`` and ``notice`` (the stretch as written).

    Of stretches that overlap, the one that shares most beyond the threshold
    is taken, of equal ones that of the notice listed first.  Sentences end at
    a full stop, question or exclamation mark before white space.  NULL and
    empty texts have no stretches; repeated rows and rows with NULL ids are
    scanned like any other.  Notices need two words at least.
    """
    known = [_Notice(name, text, threshold) for name, texts in notices.items() for text in texts]
    short = [(i, n) for i, n in enumerate(known) if n.short]
    long = [(i, n) for i, n in enumerate(known) if not n.short]
    short_rare, long_rare = ({p for _, n in some for p in n.rare} for some in (short, long))
    least = min((n.hints for _, n in long), default=0)

    def likely(hits: Column) -> Column:
        return F.exists(hits, lambda p: p.isin(short_rare)) | ((F.size(hits) >= least) if long else F.lit(False))

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    source = source.where(_once(F.filter(_text_pairs(F.col("text")), lambda p: p.isin(short_rare | long_rare)), likely))

    def short_stretches(own: Column, near: Column, notice: Column) -> Column:
        """The best stretch from each shared pair on, if any."""
        def search(at: Column) -> Column:
            def best(start: Column, i: Column) -> Column:
                stops = F.filter(F.slice(at, i + notice["shared"], notice["longest"]), lambda stop: stop - start < notice["longest"])
                return F.array_max(F.transform(stops, lambda stop: _scored(own, start, stop, notice["pairs"], F.size(notice["pairs"]), notice["rank"], threshold)))
            return F.transform(at, best)

        at = F.transform(F.filter(near, lambda x: F.array_contains(notice["pairs"], x["pair"])), lambda x: x["place"])
        return F.flatten(F.transform(F.array(at), search))

    def long_stretches(own: Column, far: Column, notice: Column) -> Column:
        """Stretches placed by the rare pairs.  Each pair found tells where the
        whole notice would begin and end.  Where words are missing in the middle,
        the pairs before it give the true beginning and those after it the true
        end.  A notice cut short begins or ends with the pairs that are there."""
        last, length = F.size(own) - 1, notice["length"]

        def spans(mine: Column) -> Column:
            begins = F.transform(mine, lambda x: x["place"] - F.element_at(notice["offsets"], F.array_position(notice["rare"], x["pair"]).cast("int")))
            starts = F.array_distinct(F.transform(begins, lambda b: F.greatest(F.lit(0), b)))
            stops = F.array_distinct(F.transform(begins, lambda b: F.least(last, b + length - 1)))
            places = F.transform(mine, lambda x: x["place"])
            span = lambda start, stop: F.struct(start.alias("start"), stop.alias("stop"))

            def from_start(start: Column) -> Column:
                cut = F.array_max(F.filter(places, lambda p: p < start + length))
                fitting = F.filter(F.concat(stops, F.array(F.least(last, start + length - 1), cut)), lambda e: (e > start) & (e - start < notice["longest"]))
                return F.transform(fitting, lambda e: span(start, e))

            cut_off = F.transform(stops, lambda e: span(F.array_min(F.filter(places, lambda p: p > e - length)), e))
            return F.array_distinct(F.concat(F.flatten(F.transform(starts, from_start)), F.filter(cut_off, lambda s: s["start"] < s["stop"])))

        def search(mine: Column) -> Column:
            found = F.transform(spans(mine), lambda s: _scored(own, s["start"], s["stop"], notice["pairs"], F.size(notice["pairs"]), notice["rank"], threshold))
            return F.when(F.size(F.array_distinct(F.transform(mine, lambda x: x["pair"]))) >= notice["hints"], found)

        return F.when(F.size(far) >= notice["hints"], _once(F.filter(far, lambda x: F.array_contains(notice["rare"], x["pair"])), search))

    def stretches(own: Column, near: Column, far: Column) -> Column:
        parts = []
        if long:
            table = F.array(*[F.struct(
                F.lit(i).alias("rank"), F.lit(len(n.order)).alias("length"), F.lit(n.longest).alias("longest"), F.lit(n.hints).alias("hints"),
                _strings(n.pairs).alias("pairs"), _strings([*n.rare]).alias("rare"), _strings([str(x) for x in n.rare.values()]).cast("array<int>").alias("offsets"))
                for i, n in long])
            parts.append(F.flatten(F.filter(F.transform(table, lambda notice: long_stretches(own, far, notice)), lambda x: x.isNotNull())))
        if short:
            table = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(n.shared).alias("shared"), F.lit(n.longest).alias("longest"), _strings(n.pairs).alias("pairs"))
                              for i, n in short])
            parts.append(F.flatten(F.transform(table, lambda notice: short_stretches(own, near, notice))))
        found = F.flatten(F.filter(F.array(*parts), lambda x: x.isNotNull()))
        return F.sort_array(F.filter(found, lambda x: x["excess"] >= 0), asc=False)

    short_pairs = {p for _, n in short for p in n.pairs}
    found = _once(_text_pairs(F.col("text")), lambda own: _once(_places(own, short_pairs), lambda near: _once(
        _places(own, long_rare), lambda far: stretches(own, near, far))))

    # Places count pairs: a stretch has one word more, and may share no word with another.
    apart = lambda a, b: (-a["stop"] + 1 < -b["start"]) | (-b["stop"] + 1 < -a["start"])
    taken = _once(found, lambda some: F.aggregate(some, F.slice(some, 1, 0), lambda kept, x: F.when(
        F.forall(kept, lambda k: apart(k, x)), F.concat(kept, F.array(x))).otherwise(kept)))
    pieces = F.split("text", r"(?<=\P{L})(?=\p{L})")
    skipped = F.col("text").rlike(r"^\P{L}").cast("int")
    rows = source.select("id", pieces.alias("pieces"), skipped.alias("skipped"), F.explode(taken).alias("best"))
    start, stop = -F.col("best.start") + F.col("skipped"), -F.col("best.stop") + F.col("skipped")
    before = F.array_join(F.slice("pieces", 1, start), "")
    written = F.array_join(F.slice("pieces", start + 1, stop - start + 2), "")
    return rows.select(F.col("id").alias(id_column), (F.size(F.split(before, r"\n|(?<=[.!?])\s+")) - 1).alias("segment"),
                       F.element_at(_strings([n.licence for n in known]), 1 - F.col("best.rank")).alias("licence"),
                       "best.similarity", F.regexp_replace(written, r"\s+$", "").alias("notice"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
