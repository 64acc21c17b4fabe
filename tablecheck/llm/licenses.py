"""Finding license notices inside documents.

Texts are cut into overlapping windows, sized so that a notice lies whole in at least
one.  MinHash signatures of the windows retrieve the license templates that could be in
them: the number of bands follows from the chance that a true match may be missed.  Each
retrieved template is then compared exactly, by how many of its word shingles the window holds.

Words and shingles are hashed for a whole text at once, with numpy.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _said(*names: str) -> tuple[str, ...]:
    """The usual short notices for the names of a license."""
    return tuple(f"{how} {name}" for name in names for how in (
        "Released under the", "Licensed under the", "Distributed under the", "Available under the", "Published under the", "under the terms of the"))


def _gnu(name: str, version: str, dated: str, what: str = "program") -> tuple[str, ...]:
    """Notices and title of a GNU license."""
    return (*_said(f"GNU {name}, version {version}", f"GNU {name} v{version}"), f"This work is licensed under the GNU {name}, version {version}",
            f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
            f"GNU {name} Version {version}, {dated}")


def _creative_commons() -> dict[str, tuple[str, ...]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {f"CC-{short}-{version}": (f"Licensed under CC {short} {version}", f"Licensed under a Creative Commons {name} {version} {area} License",
                                      f"Creative Commons {name} {version} {area}")
            for short, name in kinds.items() for version, area in (("4.0", "International"), ("3.0", "Unported"))}


#: Notices, titles and opening words of well-known licenses, by SPDX identifier.  A whole
#: license text is found by its title or opening words.
TEMPLATES = {
    "Apache-2.0": (*_said("Apache License, Version 2.0", "Apache License 2.0"), "Apache License Version 2.0, January 2004"),
    "MIT": (*_said("MIT License"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "MPL-2.0": (*_said("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"), "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    "EPL-2.0": (*_said("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"), "Eclipse Public License - v 2.0"),
    "ISC": (*_said("ISC License"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", *_said("BSD License")),
    "BSL-1.0": (*_said("Boost Software License, Version 1.0"), "Boost Software License - Version 1.0 - August 17th, 2003"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"),
    **_creative_commons(),
}
#: Letters and digits, with A-Z in lower case; other ASCII characters separate words.
WORDS = np.frombuffer(bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 0
                            for b in range(256)), dtype=np.uint8)
PRIME = np.uint64(0x9E3779B97F4A7C15)
MISSED = 1e-4  # chance that the bands miss a window that holds a license
LOW_BITS = (1 << 20) - 1  # of a signature, to pass over most windows at once
SLAB = 1 << 15  # shingles looked at together; a multiple of each step


def _mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    values = (values + np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)) * PRIME
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of a text."""
    raw = WORDS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.concatenate([[False], raw > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    return _mix(np.add.reduceat(_mix(raw.astype(np.uint64), 1) * _mix(place.astype(np.uint64), 2) * (raw > 0), starts)
                + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it is shorter."""
    size = min(size, len(words))
    found = np.zeros(len(words) - size + 1 if size else 0, dtype=np.uint64)
    for k in range(size):
        found = _mix(found + words[k: k + len(found)], 3)
    return found


class Templates:
    """License templates by length, with the signatures that retrieve them."""

    def __init__(self, notices: Mapping[str, Iterable[str]], least: float, size: int = 5):
        self.least, self.size, self.classes, self.versions = least, size, {}, {}
        for name, texts in notices.items():
            for text in texts:
                words = word_hashes(text)
                if len(words) < size:
                    raise ValueError(f"a template needs {size} words at least: {text!r}")
                own = np.unique(shingles(words, size))
                # Windows step by the class's number of shingles and hold two steps.
                step = 1 << math.ceil(math.log2(len(words) - size + 1))
                self.classes.setdefault(step, []).append((name, own))
                runs = shingles(words, size)
                numbers = [k for k, word in enumerate(re.findall(r"[a-z0-9]+", text.lower())) if word.isdigit()]
                self.versions.setdefault(step, []).append([runs[max(0, k - size + 1): k + 1] for k in numbers])
        self.bands = {}
        for step, members in self.classes.items():
            held = [math.ceil(least * len(own)) for _, own in members]
            similar = min(n / (2 * step + len(own) - n) for n, (_, own) in zip(held, members))
            factors = _mix(np.arange(math.ceil(math.log(MISSED) / math.log(1 - similar)), dtype=np.uint64), 4) | np.uint64(1)
            marked, holders = np.zeros(LOW_BITS + 1, dtype=bool), {}
            for k, (_, own) in enumerate(members):
                for band, signature in enumerate((own * factors[:, None]).min(axis=1).tolist()):
                    marked[signature & LOW_BITS] = True
                    holders.setdefault((band, signature), []).append(k)
            self.bands[step] = factors[:, None], marked, holders

    def candidates(self, found: np.ndarray, step: int) -> Iterator[tuple[int, int]]:
        """(first shingle of a window, template) wherever a band of their signatures agrees."""
        factors, marked, holders = self.bands[step]
        for at in range(0, len(found), SLAB):
            slab = found[at: at + SLAB + step]
            least = np.minimum.reduceat(slab * factors, np.arange(0, len(slab), step), axis=1)
            window = np.minimum(least, np.concatenate([least[:, 1:], least[:, -1:]], axis=1))
            bands, blocks = np.nonzero(marked[(window & np.uint64(LOW_BITS)).astype(np.intp)])
            found_here = {(block, k) for band, block, signature in zip(bands.tolist(), blocks.tolist(), window[bands, blocks].tolist())
                          for k in holders.get((band, signature), ())}
            yield from ((at + block * step, k) for block, k in sorted(found_here))

    def find(self, text: str | None) -> list[dict]:
        """Licenses in a text: name, first and last word, and how much of the template is there.

        Numbers of a template, such as its version, must all be there.  Of templates that
        match the same place, the one with the largest share counts, then the longest.
        """
        found = shingles(word_hashes(text), self.size)
        best: dict[tuple[str, int], dict] = {}
        for step, members in self.classes.items():
            for at, k in self.candidates(found, step):
                name, own = members[k]
                hits = np.flatnonzero(np.isin(found[at: at + 2 * step], own)) + at
                share = len(np.unique(found[hits])) / len(own)
                if share >= self.least and all(np.isin(runs, found[hits]).any() for runs in self.versions[step][k]):
                    match = {"license": name, "start": int(hits[0]), "end": int(hits[-1]) + self.size, "share": share}
                    key = name, match["start"]
                    if key not in best or best[key]["share"] < share:
                        best[key] = match
        kept: list[dict] = []
        for match in sorted(best.values(), key=lambda m: (-m["share"], m["start"] - m["end"], m["start"], m["license"])):
            if all(match["end"] <= other["start"] or other["end"] <= match["start"] for other in kept):
                kept.append(match)
        return sorted(kept, key=lambda m: m["start"])


def find_licenses(docs: DataFrame, notices: Mapping[str, Iterable[str]] = TEMPLATES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``licenses``, an array of (license, start, end, share), for every row.

    ``share`` is the part of a template's five-word shingles that the window holds, ``least``
    or more; ``start`` and ``end`` count words.  Null and empty texts hold no license; null
    ids and repeated rows are kept; other columns of ``docs`` are left out.
    """
    templates = Templates(notices, least)
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([templates.find(text) for text in batch.column(1).to_pylist()], kind)],
                names=[id_col, "licenses"])

    given = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return given.mapInArrow(scan, f"`{id_col}` {given.schema[0].dataType.simpleString()}, "
                                  "licenses array<struct<license: string, start: int, end: int, share: double>>")
