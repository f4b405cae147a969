"""Licence texts and notices in documents, with the spans they cover.

Templates are cut into runs of words, and winnowing keeps the least hash of every
few neighbouring runs as fingerprints. A document that shares fingerprints with a
template is a candidate; a banded alignment of its words with the template's then
tells how much of the template it holds, and where.
"""

from __future__ import annotations

from collections import defaultdict
from importlib.resources import files

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.memory import frugal
from paddock.sources.tables import load

# Fingerprints are runs of this many words; every WINDOW neighbouring runs keep at least one.
RUN_WORDS, WINDOW = 3, 2
# Share of a template's words, in order, that a document must hold.
LEAST_COVERAGE = 0.8
# How far the alignment may stray from the diagonal on which fingerprints agree, in words.
BAND = 12

# One-line notices that name a licence, and the openings by which some are quoted. The whole licences are
# text files in the folder ``license_texts``.
NOTICES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "BSD-3-Clause notice": "Released under the BSD 3-Clause License.",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT opening": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
           "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
           "conditions:",
    "ISC opening": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD opening": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "Apache-2.0 file notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "GPL file notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.",
}


def known_templates() -> dict[str, str]:
    """The notices and the complete licence texts, by name."""
    texts = sorted((f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")),
                   key=lambda f: f.name)
    return NOTICES | {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in texts}


def _word_hashes(text: str) -> np.ndarray:
    for block in arrays.text_blocks(pa.array([text])):
        words = arrays.words_of(block)
        return arrays.span_hashes(block.rolling(folded=True), words.starts, words.ends)
    return np.zeros(0, dtype=np.uint64)


def fingerprints(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Winnowed ``(hash, place)`` of word runs: the least of every ``WINDOW`` neighbours."""
    runs = arrays.run_hashes(hashes, RUN_WORDS)
    if not len(runs):
        return []
    kept = {min(range(i, min(i + WINDOW, len(runs))), key=lambda j: (runs[j], j))
            for i in range(max(len(runs) - WINDOW + 1, 1))}
    return [(int(runs[i]), i) for i in sorted(kept)]


def aligned(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most template words found in order near a diagonal, and the document words they span.

    Longest common subsequence in which template word i meets document words
    ``i + shift - BAND`` to ``i + shift + BAND`` only. Returns (matches, first, end), or no
    match where too few template words occur within reach at all.
    """
    reach, begin = 2 * BAND + 1, shift - BAND
    inside = np.arange(begin, begin + len(template) + reach - 1)
    known = (inside >= 0) & (inside < len(words))
    near = words[np.where(known, inside, 0)]
    equal = (sliding_window_view(near, reach) == template[:, None]) & sliding_window_view(known, reach)
    if equal.any(axis=1).sum() < LEAST_COVERAGE * len(template):
        return 0, 0, 0
    # A cell packs matches, first word and how early the last word ends, so the greatest is the best.
    one, field = np.int64(1) << 40, (1 << 20) - 1
    row, column = np.zeros(reach + 1, dtype=np.int64), np.arange(reach)
    for i, same in enumerate(equal):
        before, end = row[:-1], field - (column + i + 1)
        found = np.where(before > 0, before & ~field, (column + i) << 20) + one + end
        row[:-1] = np.maximum.accumulate(np.maximum(np.where(same, found, 0), row[1:]))
    best = int(row.max())
    return best >> 40, (best >> 20 & field) + begin, field - (best & field) + begin


def license_matches(documents: DataFrame, templates: dict[str, str] | None = None, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``(doc_id, license, coverage, start, end)``: one row per place that holds a licence text.

    ``start`` and ``end`` count characters of the text, the end excluded. Where templates
    overlap, the one that covers more words is reported. Null and empty texts hold none;
    ids are passed through, so null and repeated ones are allowed. Templates of fewer than
    ``RUN_WORDS`` or more than a million words cannot be found. Other columns are ignored. ``templates`` are texts
    by name, ``known_templates`` by default.
    """
    names, parts = zip(*(templates or known_templates()).items())
    hashes = [_word_hashes(p) for p in parts]
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for t, known in enumerate(hashes):
        for run, place in fingerprints(known):
            index[run].append((t, place))
    wanted = np.sort(np.array(list(index), dtype=np.uint64))

    def places(words: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Accepted ``(matches, template, first, end)`` of one document, largest first."""
        diagonals = {(t, round((int(at) - place) / BAND)) for at in hits for t, place in index[int(runs[at])]}
        found = []
        for t, diagonal in sorted(diagonals):
            matches, first, end = aligned(hashes[t], words, diagonal * BAND)
            if matches >= LEAST_COVERAGE * len(hashes[t]):
                found.append((matches, t, first, end))
        chosen: list[tuple[int, int, int, int]] = []
        for match in sorted(found, key=lambda m: (-m[0], m[2], m[1])):
            if all(match[3] <= c[2] or c[3] <= match[2] for c in chosen):
                chosen.append(match)
        return sorted(chosen, key=lambda m: m[2])

    def scan(batches):
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for block in arrays.text_blocks(batch.column("text")):
                words = arrays.words_of(block)
                own = arrays.span_hashes(block.rolling(folded=True), words.starts, words.ends)
                runs = arrays.run_hashes(own, RUN_WORDS)
                if not len(runs) or not len(wanted):
                    continue
                at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
                hits = np.flatnonzero((wanted[at] == runs)
                                      & (words.document[:len(runs)] == words.document[RUN_WORDS - 1:]))
                for d in np.unique(words.document[hits]):
                    a, b = words.splits[d], words.splits[d + 1]
                    inside = hits[(hits >= a) & (hits < b)] - a
                    begin = block.offsets[d]
                    for matches, t, first, end in places(own[a:b], runs[a:b], inside):
                        character = lambda byte: len(block.data[begin:byte].tobytes().decode("utf-8", "replace"))
                        rows.append((int(d) + block.first_row, names[t], matches / len(hashes[t]),
                                     character(words.starts[a + first]), character(words.ends[a + end - 1])))
            if rows:
                row, name, coverage, start, end = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), pa.array(name), pa.array(coverage), pa.array(start, pa.int64()),
                     pa.array(end, pa.int64())], names=["doc_id", "license", "coverage", "start", "end"])

    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(frugal(scan), "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return license_matches(load(spark, root, "documents"))
