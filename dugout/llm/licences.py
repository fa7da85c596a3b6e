"""Licence scan: a trained classifier of notices, confirmed by template comparison.

The lines of a paragraph are joined, so wrapped notices are whole. Places that
share enough word pairs with a known notice are candidates. A multinomial
logistic regression over sparse word n-grams names the licence family of each.
It is trained on variations of the notices and on ordinary paragraphs of the
corpus, the "unknown" class. The probability needed to leave that class is
calibrated on ordinary paragraphs that training did not see, and a prediction
counts only if the place also resembles a notice of the family.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _gnu(name: str, short: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"You may redistribute it under the terms of the GNU {short} version {version} or later.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
        f"You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.",
        name, f"{name} Version {version}", f"{short} License", f"License: {short}", f"{short} v{version}", f"License: {short}v{version}",
        f"Licensed under {short}v{version}.",
        f"SPDX-License-Identifier: {short}-{version}.0-or-later", f"SPDX-License-Identifier: {short}-{version}.0-only"]


def _creative_commons(short: str, name: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"Creative Commons {name} 4.0 International", f"Creative Commons {name} License", f"CC {short} 4.0",
            f"License: CC {short}", f"SPDX-License-Identifier: CC-{short}-4.0"]


# Titles, usual notices, standard headers, permission texts and SPDX forms of each licence family.
NOTICES: dict[str, list[str]] = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.", "Distributed under the terms of the Apache License 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License", "Apache License Version 2.0", "License: Apache 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.", "This software is available under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        "MIT License", "License: MIT", "SPDX-License-Identifier: MIT"],
    "gpl": _gnu("GNU General Public License", "GPL", "3") + _gnu("GNU General Public License", "GPL", "2"),
    "lgpl": _gnu("GNU Lesser General Public License", "LGPL", "3") + _gnu("GNU Lesser General Public License", "LGPL", "2.1"),
    "agpl": _gnu("GNU Affero General Public License", "AGPL", "3"),
    "bsd": [
        "Use of this source code is governed by a BSD-style license.", "Distributed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        "BSD License", "License: BSD", "BSD 3-Clause License", "BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause"],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "ISC License", "License: ISC", "SPDX-License-Identifier: ISC"],
    "mpl": [
        "This source code form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License", "Mozilla Public License Version 2.0", "License: MPL 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
        "is available at https://www.eclipse.org/legal/epl-2.0/",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
        "Licensed under the Eclipse Public License.", "Eclipse Public License", "Eclipse Public License v 2.0", "License: EPL 2.0",
        "SPDX-License-Identifier: EPL-2.0", "SPDX-License-Identifier: EPL-1.0"],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0.", "Licensed under CC0 1.0.", "CC0 1.0 Universal",
        "Creative Commons Zero", "License: CC0", "SPDX-License-Identifier: CC0-1.0"],
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-sa": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nc": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nd": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc-sa": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
# A notice that names its licence is only confirmed where one of the family's names stands.
NAMES = {
    "apache": {"apache"}, "mit": {"mit"}, "gpl": {"gpl", "gplv2", "gplv3", "gnu general"},
    "lgpl": {"lgpl", "lgplv2.1", "lgplv3", "lesser"}, "agpl": {"agpl", "agplv3", "affero"}, "bsd": {"bsd"}, "isc": {"isc"},
    "mpl": {"mpl", "mozilla"}, "epl": {"epl", "eclipse"}, "cc0": {"cc0", "commons zero"},
} | {f: {f.replace("-", " ")[:5], "commons attribution"} for f in NOTICES if f.startswith("cc-")}
# Every notice holds one of these, so a text without them needs no closer look.
ANCHORS = ("licen", "commons", "gpl", "bsd", "cc by", "cc-by", "cc\nby", "cc0", "mozilla", "redistribut", "permission", "warranty", "waived")
# Ordinary paragraphs for the unknown class; half train the model and half calibrate it.
MAX_BACKGROUND = 4_000
MIN_RESEMBLANCE = 0.6
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def _grams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass
class LicenceModel:
    """Weights of the known n-grams for each family; the last class is "unknown"."""

    families: list[str]
    index: dict[str, int]
    weights: np.ndarray
    intercept: np.ndarray
    least: float = 0.5

    def __post_init__(self) -> None:
        self.notices = {f: [_grams(_WORD.findall(t.lower())) for t in NOTICES[f]] for f in self.families}
        # Each notice's length, the word pairs that a place resembling it shares at least, and the notices of each pair.
        self.sizes, self.least_pairs, self.pairs = [], [], defaultdict(list)
        for family in self.families:
            for text, grams in zip(NOTICES[family], self.notices[family]):
                single = sum(" " not in g for g in grams)
                # No more three-word than two-word sequences can be shared.
                self.least_pairs.append(max(1, math.ceil((MIN_RESEMBLANCE * len(grams) - single) / 2)))
                for gram in grams:
                    if gram.count(" ") == 1:
                        self.pairs[gram].append(len(self.sizes))
                self.sizes.append(len(_WORD.findall(text)))

    @staticmethod
    def may_hold(text: str) -> bool:
        """Whether one of the words stands in the text that every notice has one of."""
        low = text.lower()
        return any(word in low for word in ANCHORS)

    def probabilities(self, grams: set[str]) -> np.ndarray:
        known = [self.index[g] for g in grams if g in self.index]
        logits = self.intercept + self.weights[known].sum(axis=0) / max(1, len(known)) ** 0.5
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def family_of(self, words: list[str]) -> tuple[str, float, float] | None:
        """(family, probability, resemblance to its nearest notice), or None for ordinary words."""
        grams = _grams(words)
        chances = self.probabilities(grams)
        best = int(chances[:-1].argmax())
        if chances[best] < self.least:
            return None
        family = self.families[best]
        names = NAMES[family]
        alike = max(len(grams & notice) / len(notice) if names & grams or not names & notice else 0.0
                    for notice in self.notices[family])
        return (family, float(chances[best]), alike) if alike >= MIN_RESEMBLANCE else None

    def places(self, words: list[str]) -> list[tuple[int, int]]:
        """Where the words share enough pairs with a notice, as (start, end), the longest and closest first."""
        hits = defaultdict(list)
        for i in range(len(words) - 1):
            for notice in self.pairs.get(f"{words[i]} {words[i + 1]}", ()):
                hits[notice].append(i)
        found: dict[tuple[int, int], int] = {}
        for notice, at in hits.items():
            size = self.sizes[notice]
            # The notice's own length, and a quarter more for words put in.
            for width in {size, size + size // 4} if len(at) >= self.least_pairs[notice] else ():
                end = 0
                for first, start in enumerate(at):
                    while end < len(at) and at[end] + 2 <= start + width:
                        end += 1
                    if end - first >= self.least_pairs[notice]:
                        place = (start, at[end - 1] + 2)
                        found[place] = max(found.get(place, 0), end - first)
        return sorted(found, key=lambda p: (p[1] - p[0] - 2 * found[p], p))

    def notices_in(self, text: str) -> list[tuple[int, str, float, float]]:
        """(line number, family, probability, resemblance) of each notice; blank lines end a paragraph."""
        out = []
        words: list[str] = []
        lines: list[int] = []
        for number, line in enumerate([*text.split("\n"), ""]):
            more = _WORD.findall(line.lower())
            if more:
                words += more
                lines += [number] * len(more)
                continue
            taken = np.zeros(len(words), bool)
            for start, end in self.places(words):
                if not taken[start:end].any() and (found := self.family_of(words[start:end])):
                    taken[start:end] = True
                    out.append((lines[start], *found))
            words, lines = [], []
        return sorted(out)


def _variations(rng: random.Random, background: list[str], per_notice: int = 16) -> list[tuple[set[str], str]]:
    """Licence notices inside ordinary words, now and then with a word missing."""
    out = []
    for family, notices in NOTICES.items():
        for notice in notices:
            for k in range(per_notice):
                words = _WORD.findall(notice.lower())
                if k % 4 == 3:
                    words.pop(rng.randrange(len(words)))
                around = _WORD.findall(rng.choice(background).lower())[:rng.choice([0, 0, 5, 20])] if background else []
                out.append((_grams(around + words), family))
    return out


def train(documents: DataFrame, max_background: int = MAX_BACKGROUND, steps: int = 300) -> LicenceModel:
    """Fit the classifier; ordinary paragraphs come from at most ``max_background`` documents."""
    # The texts with the lowest hashes, about as many as wanted, and one paragraph of each; copies count once.
    lines, mark = F.split("text", "\n"), F.xxhash64("text")
    share = min(1.0, max_background / max(1, documents.count()))
    rows = (documents.where((F.length("text") > 0) & (mark <= min(int((share - 0.5) * 2 ** 64), 2 ** 63 - 1)))
            .select(mark.alias("mark"), F.get(lines, F.pmod(mark, F.size(lines)).cast("int")).alias("line"))
            .groupBy("mark").agg(F.first("line").alias("line")).orderBy("mark").limit(max_background).select("line").collect())
    model = LicenceModel(list(NOTICES), {}, np.zeros((0, len(NOTICES) + 1)), np.zeros(len(NOTICES) + 1))
    index = {g: i for i, g in enumerate(sorted({g for notices in model.notices.values() for n in notices for g in n}))}
    # A line with three words in a row from a notice may be a piece of a wrapped one.
    triples = {g for g in index if g.count(" ") == 2}
    ordinary = sorted({r["line"] for r in rows if r["line"] and not model.may_hold(r["line"])
                       and triples.isdisjoint(_grams(_WORD.findall(r["line"].lower())))})
    rng = random.Random(7)
    rng.shuffle(ordinary)
    half = len(ordinary) // 2
    examples = _variations(rng, ordinary[:half]) + [(_grams(_WORD.findall(t.lower())), "unknown") for t in ordinary[:half]]
    classes = [*NOTICES, "unknown"]
    x = np.zeros((len(examples), len(index)), np.float32)
    for i, (grams, _) in enumerate(examples):
        known = [index[g] for g in grams if g in index]
        x[i, known] = 1 / max(1, len(known)) ** 0.5
    y = np.eye(len(classes), dtype=np.float32)[[classes.index(c) for _, c in examples]]
    weights, intercept = np.zeros((len(index), len(classes)), np.float32), np.zeros(len(classes), np.float32)
    push, push_all = np.zeros_like(weights), np.zeros_like(intercept)
    for _ in range(steps):
        logits = x @ weights + intercept
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - y
        push = 0.9 * push + x.T @ error / len(x) + 1e-6 * weights
        push_all = 0.9 * push_all + error.mean(axis=0)
        weights -= 2.0 * push
        intercept -= 2.0 * push_all
    fitted = LicenceModel(list(NOTICES), index, weights, intercept)
    unseen = [fitted.probabilities(_grams(_WORD.findall(t.lower())))[:-1].max() for t in ordinary[half:]]
    fitted.least = float(min(0.95, max(0.5, np.quantile(unseen, 0.999)))) if unseen else 0.5
    return fitted


def scan(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices in documents: ``doc_id``, ``paragraph`` (the line it starts on), ``family``, ``probability``, ``resemblance``.

    Every paragraph of the whole text is judged. NULL, empty and licence-free texts
    give no row; repeated rows give their notices again.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"]):
                if text and model.may_hold(text):
                    rows += [(doc, *found) for found in model.notices_in(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability", "resemblance"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        find, "doc_id long, paragraph int, family string, probability double, resemblance double")


def scan_licences(documents: DataFrame) -> DataFrame:
    """Train on the documents' own ordinary paragraphs, then scan all of them."""
    return scan(documents, train(documents))
