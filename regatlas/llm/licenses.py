"""Find licence notices in texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regatlas.llm.words import LETTERS_LOWER, chunks, combine, word_hashes

_GNU = "as published by the Free Software Foundation, either version"
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _granted(*names: str) -> list[str]:
    """The usual sentences that put a work under a licence."""
    starts = ("Licensed", "Released", "Distributed", "Available", "Published", "Provided")
    return [f"{start} under the {name}" for name in names for start in starts] + [f"under the terms of the {name}" for name in names]


def _gnu(name: str, short: str, *versions: str) -> dict[str, list[str]]:
    return {f"{short}-{v if '.' in v else v + '.0'}": [
        f"GNU {name} {_GNU} {v} of the License", f"GNU {name}, version {v}", f"GNU {name} v{v}", f"under the GNU {short} v{v}",
    ] for v in versions}


#: Wordings by which a licence is named or granted; five words at least.
NOTICES = {
    "MIT": [
        *_granted("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0", "under the Apache 2.0 License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        *_granted("BSD License"), "under the BSD 2-Clause License", "under the BSD 3-Clause License",
    ],
    "ISC": _granted("ISC License"),
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    **_gnu("General Public License", "GPL", "2", "3"),
    **_gnu("Lesser General Public License", "LGPL", "2.1", "3"),
    **_gnu("Affero General Public License", "AGPL", "3"),
    **{f"CC-{code}-4.0": [f"Licensed under CC {code} 4.0", f"under CC {code} 4.0", f"Creative Commons {name} 4.0 International"]
       for code, name in _CREATIVE.items()},
}
for _file in sorted(files("regatlas.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
    NOTICES.setdefault(_file.name.removesuffix(".txt"), []).append(_file.read_text(encoding="utf-8"))
WORDS = 5
CONTAINED = 0.8
MISSED = 1e-6
SHORT = 40  # shingles; in a notice below this length a version number must not differ


class Template:
    """A notice as a shingle set, with the windows and MinHash bands that find it.

    Windows start every ``step`` shingles and are long enough that each run of
    the notice's length lies in one.  Even the least containment that counts
    then gives window and notice a known Jaccard similarity, and there are as
    many bands, of one minimum each, as keep the chance that none agrees below
    ``MISSED``.
    """

    def __init__(self, license_name: str, text: str, contained: float = CONTAINED) -> None:
        hashes, _ = word_hashes(pa.array([text]), LETTERS_LOWER)
        self.license, self.shingles = license_name, np.unique(combine(hashes, WORDS))
        n = len(self.shingles)
        if not n:
            raise ValueError(f"a notice needs {WORDS} words: {text!r}")
        exact = n < SHORT and any(c.isdigit() for c in text)
        self.needed = n if exact else math.ceil(contained * n)
        self.step = max(1, n // 4)
        self.blocks = -(-(n + self.step - 1) // self.step)
        likeness = self.needed / (self.blocks * self.step + n - self.needed)
        self.bands = 1 if likeness >= 1 else math.ceil(math.log(MISSED) / math.log(1 - likeness))
        self.minima = [_band(self.shingles, band).min() for band in range(self.bands)]

    def windows(self, runs: np.ndarray, bands: dict[int, np.ndarray]) -> np.ndarray:
        """Starts of the windows over ``runs`` that agree with the notice in some band; ``bands`` keeps their hashes."""
        at = np.arange(0, len(runs), self.step)
        found = np.zeros(len(at), bool)
        for band, minimum in enumerate(self.minima):
            if band not in bands:
                bands[band] = _band(runs, band)
            low = np.minimum.reduceat(bands[band], at) if self.step > 1 else bands[band]
            # A window agrees if one of its blocks has the notice's minimum and no block has less.
            for block in np.flatnonzero(low == minimum).tolist():
                for first in range(max(0, block - self.blocks + 1), block + 1):
                    if not found[first] and low[first:first + self.blocks].min() == minimum:
                        found[first] = True
        return at[found]


def _band(shingles: np.ndarray, band: int) -> np.ndarray:
    """The shingles' hashes for one band."""
    offset, factor = np.random.default_rng(band).integers(0, 1 << 63, 2, dtype=np.uint64)
    return (shingles ^ offset) * (factor * np.uint64(2) + np.uint64(1))


def _own_notices(found: set[tuple], quoted: np.ndarray, templates: list[Template]) -> list[tuple]:
    """Without the finds that are part of another licence's text, which names or repeats them itself."""
    return [f for f in found if not any(
        quoted[g[3], f[3]] and g[0] <= (f[0] + f[1]) // 2 < g[1]
        and g[2] * len(templates[g[3]].shingles) > f[2] * len(templates[f[3]].shingles) for g in found)]


def _scan(batches: Iterator[pa.RecordBatch], notices: Mapping[str, list[str]], contained: float) -> Iterator[pa.RecordBatch]:
    templates = [Template(name, text, contained) for name, texts in notices.items() for text in texts]
    quoted = np.array([[a.license != b.license and np.isin(b.shingles, a.shingles).sum() >= b.needed for b in templates]
                       if len(a.shingles) >= SHORT else [False] * len(templates) for a in templates])
    for batch in chunks(batches):
        hashes, at = word_hashes(batch.column("text"), LETTERS_LOWER)
        runs = combine(hashes, WORDS)
        places: dict[int, set[tuple[int, int, float, int]]] = {}
        bands: dict[int, np.ndarray] = {}
        for number, template in enumerate(templates if len(runs) else ()):
            for start in template.windows(runs, bands).tolist():
                window = runs[start:start + template.blocks * template.step]
                hits = start + np.flatnonzero(np.isin(window, template.shingles))
                doc = np.searchsorted(at, hits, side="right") - 1
                inside = hits + WORDS <= at[doc + 1]
                hits, doc = hits[inside], doc[inside]
                for row in np.unique(doc).tolist():
                    own = hits[doc == row]
                    share = len(np.unique(runs[own])) / len(template.shingles)
                    if share * len(template.shingles) >= template.needed:
                        places.setdefault(row, set()).add((int(own[0] - at[row]), int(own[-1] + WORDS - at[row]), share, number))
        spans: dict[tuple[int, str], list[tuple[int, int, float]]] = {}
        for row, found in places.items():
            for *span, number in _own_notices(found, quoted, templates):
                spans.setdefault((row, templates[number].license), []).append(tuple(span))
        rows = []
        for (row, license_name), found in sorted(spans.items()):
            merged: list[tuple[int, int, float]] = []
            for begin, end, share in sorted(found):
                if merged and begin < merged[-1][1]:
                    begin, last, best = merged.pop()
                    end, share = max(last, end), max(best, share)
                merged.append((begin, end, share))
            rows += [(row, license_name, *span) for span in merged]
        if rows:
            row, name, begin, end, share = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(name), pa.array(begin, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(share, pa.float64())],
                ["doc_id", "license", "start_word", "end_word", "containment"])


def find_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """Every place where a text carries a licence notice.

    ``docs`` has ``doc_id`` and ``text``.  Words are runs of letters and digits,
    lower-cased.  Overlapping windows of each text are compared with the notices
    by MinHash; where a band agrees, the place counts if it holds at least
    ``contained`` of the notice's distinct five-word shingles, or all of them if
    it is a short notice with a version number.  What a licence's full text says
    of other licences is no notice of those.

    Returns one row per place: ``doc_id``, ``license``, ``start_word``,
    ``end_word`` (exclusive) and ``containment``.  Overlapping finds of one
    licence are merged.  Null, empty and unlicensed texts give no row; repeated
    rows give theirs each.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        partial(_scan, notices=dict(notices), contained=contained),
        "doc_id long, license string, start_word long, end_word long, containment double")
