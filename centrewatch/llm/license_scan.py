"""Finding licence notices in documents with a trained paragraph classifier."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.toxicity import words_of
from centrewatch.session import materialize

# Notices as the licences' own texts recommend them, by family. Braces mark the
# words that name the licence: related licences differ in these alone.
NOTICES = {
    "Apache": ["Licensed under the {Apache License}, Version 2.0.",
               "Licensed under the {Apache License}, Version 2.0 (the License); you may not use this file except in compliance with the License.",
               "SPDX-License-{Identifier: Apache}"],
    "MIT": ["Released under the {MIT License}.", "This project is licensed under the terms of the {MIT license}.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "SPDX-License-{Identifier: MIT}"],
    "BSD": ["Released under the {BSD 3-Clause} License.", "Released under the {BSD 2-Clause} License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "SPDX-License-{Identifier: BSD}"],
    "ISC": ["Released under the {ISC License}.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
            "SPDX-License-{Identifier: ISC}"],
    "GPL": ["This work is licensed under the {GNU General Public License}, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License}.",
            "SPDX-License-{Identifier: GPL}"],
    "LGPL": ["This work is licensed under the {GNU Lesser General Public License}, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License}.",
             "SPDX-License-{Identifier: LGPL}"],
    "AGPL": ["This work is licensed under the {GNU Affero General Public License}, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Affero General Public License}.",
             "SPDX-License-{Identifier: AGPL}"],
    "MPL": ["This Source Code Form is subject to the terms of the {Mozilla Public License}, v. 2.0.", "SPDX-License-{Identifier: MPL}"],
    "CC BY": ["Licensed under {CC BY 4}.0.", "This work is licensed under a Creative Commons {Attribution 4}.0 International License.",
              "SPDX-License-{Identifier: CC-BY-4}.0"],
    "CC BY-NC": ["Licensed under {CC BY-NC 4}.0.", "This work is licensed under a Creative Commons {Attribution-NonCommercial 4}.0 International License.",
                 "SPDX-License-{Identifier: CC-BY-NC-4}.0"],
    "CC BY-SA": ["Licensed under {CC BY-SA 4}.0.", "This work is licensed under a Creative Commons {Attribution-ShareAlike 4}.0 International License.",
                 "SPDX-License-{Identifier: CC-BY-SA-4}.0"],
    "CC BY-ND": ["Licensed under {CC BY-ND 4}.0.", "This work is licensed under a Creative Commons {Attribution-NoDerivatives 4}.0 International License.",
                 "SPDX-License-{Identifier: CC-BY-ND-4}.0"],
}
FAMILIES = sorted(NOTICES)
GRAM = 3  # longest word n-gram used as a feature
PARAGRAPHS = 4000  # corpus paragraphs that teach the classifier what no notice is
CONFIRMED = 0.75  # of a notice's word pairs that a paragraph must hold
_VARIANTS = 60


def _grams(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + n]) for n in range(1, GRAM + 1) for i in range(len(words) - n + 1)}


def _pairs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(words, words[1:]))


def _name(notice: str) -> list[bytes]:
    """The words between a notice's braces."""
    return words_of(notice[notice.find("{"):notice.find("}")]) if "{" in notice else []


class LicenceModel:
    """Multinomial logistic regression over the word n-grams of known notices.

    N-grams that no notice holds have no weight, so a paragraph's score is a
    short sum. The last class is "no notice".
    """

    def __init__(self, background: list[str], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.notices = {family: [_pairs(words_of(t)) for t in texts] for family, texts in NOTICES.items()}
        self.names = {family: [_pairs(_name(t)) for t in texts] for family, texts in NOTICES.items()}
        self.holders: dict[tuple[bytes, ...], list[tuple[str, int]]] = {}  # of each word pair: family and place in its list
        for family, known in self.notices.items():
            for n, notice in enumerate(known):
                for pair in notice:
                    self.holders.setdefault(pair, []).append((family, n))
        notices = [(k, words_of(t), set(_name(t))) for k, family in enumerate(FAMILIES) for t in NOTICES[family]]
        self.features = {g: i for i, g in enumerate(sorted(set().union(*[_grams(w) for _, w, _ in notices])))}
        plain = [w for w in map(words_of, background) if w and self.confirm(w) < 0.3] or [[b"text"]]
        rows, classes = [], []
        for k, words, name in notices:
            for _ in range(_VARIANTS):
                # A notice as found in texts: a few words lost, but not its name, other words before and after.
                kept = [w for w in words if w in name or rng.random() > 0.08]
                around = plain[rng.integers(len(plain))][:rng.integers(0, 12)]
                rows.append(around + kept + around[::-1])
                classes.append(k)
            # Loose words of a notice are none.
            rows.append([words[i] for i in rng.permutation(len(words))[:4]])
            classes.append(len(FAMILIES))
        rows += plain
        classes += [len(FAMILIES)] * len(plain)
        x = np.zeros((len(rows), len(self.features)), np.float32)
        for i, words in enumerate(rows):
            x[i, [self.features[g] for g in _grams(words) if g in self.features]] = 1
        y, held = np.eye(len(FAMILIES) + 1, dtype=np.float32)[classes], np.arange(len(rows)) % 4 == 0
        self.weights, self.bias = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
        self.threshold = 0.5
        train, target = x[~held], y[~held]
        for _ in range(300):
            wrong = self._probabilities(train) - target
            self.weights -= 2.0 * (train.T @ wrong / len(train) + 1e-5 * self.weights)
            self.bias -= 2.0 * wrong.mean(axis=0)
        # Calibrated on held-out paragraphs: at most one in a thousand without a notice may pass.
        clean = self._probabilities(x[held & (y[:, -1] == 1)])[:, :-1].max(axis=1, initial=0)
        self.threshold = float(max(0.5, np.quantile(clean, 0.999))) if len(clean) else 0.5

    def _probabilities(self, x: np.ndarray) -> np.ndarray:
        logits = x @ self.weights + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def confirm(self, words: list[bytes], family: str | None = None) -> float:
        """The largest part of a notice's word pairs among ``words``; a ``family``'s notice must be there with its name."""
        pairs = _pairs(words)
        return max((len(pairs & notice) / len(notice) for name, notices in self.notices.items() if family in (None, name)
                    for notice, named in zip(notices, self.names[name]) if family is None or named <= pairs), default=0.0)

    def classify(self, words: list[bytes]) -> tuple[str, float, float] | None:
        """(family, probability, part of the notice found), or None if it is no known notice."""
        known = [self.features[g] for g in _grams(words) if g in self.features] if any(
            p in self.features for p in zip(words, words[1:])) else []
        if not known:
            return None
        logits = self.weights[known].sum(axis=0) + self.bias
        e = np.exp(logits - logits.max())
        k = int(e.argmax())
        probability = float(e[k] / e.sum())
        if k == len(FAMILIES) or probability < self.threshold:
            return None
        part = self.confirm(words, FAMILIES[k])
        return (FAMILIES[k], probability, part) if part >= CONFIRMED else None

    def find(self, text: str) -> list[tuple[str, float, float]]:
        """`classify`'s result for every notice in a text, however its lines are broken."""
        found, words, ends = [], [], [0]
        for line in [*text.split("\n"), ""]:
            if line.strip():
                words += words_of(line)
                ends.append(len(words))
            elif words:
                found += self._find_in_paragraph(words, ends)
                words, ends = [], [0]
        return found

    def _find_in_paragraph(self, words: list[bytes], ends: list[int]) -> list[tuple[str, float, float]]:
        """Notices in neighbouring lines, which end at ``ends``.

        Each passage that holds enough of a notice is classified, then each
        whole line, whose notice may have many words in between.
        """
        places: dict[tuple[str, int], list[int]] = {}
        for i, pair in enumerate(zip(words, words[1:])):
            for holder in self.holders.get(pair, ()):
                places.setdefault(holder, []).append(i)
        passages = []
        for (family, n), at in places.items():
            notice = self.notices[family][n]
            if len({(words[i], words[i + 1]) for i in at}) >= CONFIRMED * len(notice):
                passages.append(_passages(words, at, len(notice)))
        if not passages:
            return []
        found, taken = [], set()
        longest_first = sorted((p for some in passages for p in some), key=lambda p: (p[0] - p[1], p))
        for start, end in longest_first + list(zip(ends, ends[1:])):
            notice = self.classify(words[start:end])
            # A family's shorter notice may be a part of its longer one.
            if notice and taken.isdisjoint(own := {(notice[0], i) for i in range(start, end)}):
                taken |= own
                found.append(notice)
        return found


def _passages(words: list[bytes], at: list[int], size: int) -> list[tuple[int, int]]:
    """Where ``words`` hold enough of a notice of ``size`` word pairs, found at ``at``, within twice its length."""
    def passage(k: int) -> tuple[int, int, int]:
        pairs, end = set(), at[k]
        for i in at[k:bisect_left(at, at[k] + 2 * size)]:
            if (words[i], words[i + 1]) not in pairs:
                pairs.add((words[i], words[i + 1]))
                end = i + 2
        return -len(pairs), end - at[k], at[k]

    found, k = [], 0
    while k < len(at):
        count, length, start = passage(k)
        if -count < CONFIRMED * size:
            k += 1
            continue
        # Loose words of the notice may stand before it: the fullest, then shortest passage counts.
        _, length, start = min(map(passage, range(k, bisect_left(at, start + length))))
        found.append((start, start + length))
        k = bisect_left(at, start + length)
    return found


def train_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = PARAGRAPHS) -> LicenceModel:
    """Train with at most ``sample`` short documents, chosen by a hash of the key, as background."""
    order = [F.xxhash64(key), F.col(key)]
    docs = docs.select(key, text).where(F.length(text) <= 2000)
    keys = materialize(docs.select(key).orderBy(*order).limit(sample // 2), "licences")
    rows = docs.join(F.broadcast(keys), key).orderBy(*order).select(text).collect()
    return LicenceModel([p for row in rows for p in row[0].split("\n")][:sample])


def scan_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, families, notices, probability, confirmed.

    Notices are found within a line and across neighbouring lines, up to a
    blank one, so hard-wrapped text counts too. ``families`` lists the licence
    families found, in name order; the other columns tell how many notices
    there are and the weakest probability and template match among them (null
    without a notice). Null and empty texts have none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("families", pa.list_(pa.string())), ("notices", pa.int64()), ("probability", pa.float64()), ("confirmed", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.find
        for batch in batches:
            rows = []
            for value in batch.column(1):
                found = find(value.as_py() or "")
                rows.append({"families": sorted({x[0] for x in found}), "notices": len(found),
                             "probability": min((x[1] for x in found), default=None), "confirmed": min((x[2] for x in found), default=None)})
            out = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *out.columns], ["id", *schema.names])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text)).mapInArrow(
        scanned, f"id {kind}, families array<string>, notices long, probability double, confirmed double").withColumnRenamed("id", key)
