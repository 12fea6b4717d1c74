"""Find licence names and notices in texts by the rarest licence words of each.

An index holds the places of every word in every phrase and notice. Of the
licence words in a document, those that fewest documents hold are looked up in
it. A word's place in the text minus its place in a notice says where the notice
would start. Where several words agree on a start, the notice is compared with
the text there, and it counts only if its key phrases stand in that place.
"""

import math
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns, text_bytes

# Licence names and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of licence notices: label, words, and key phrases that must stand in the notice.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["license version 2 0"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["public license version 3"]),
    (
        "gpl-2.0-or-later",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 2 of the license",
        ["gnu general public license", "either version 2 of the license"],
    ),
    (
        "gpl-3.0-or-later",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 3 of the license",
        ["gnu general public license", "either version 3 of the license"],
    ),
    (
        "lgpl-2.1-or-later",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
        "general public license as published by the free software foundation either version 2 1 of the license",
        ["gnu lesser general public license", "either version 2 1 of the license"],
    ),
    (
        "agpl-3.0-or-later",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
        "general public license as published by the free software foundation either version 3 of the license",
        ["gnu affero general public license", "either version 3 of the license"],
    ),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files",
        ["permission is hereby granted free of charge"],
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        ["source and binary forms"],
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ["for any purpose with or without fee"],
    ),
    (
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ["mozilla public license v 2 0"],
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ["unencumbered software released into the public domain"],
    ),
]

_SEPARATORS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of a-z (after lower-casing A-Z), digits and characters beyond ASCII."""
    return text.lower().translate(_SEPARATORS).split()


class Template(NamedTuple):
    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    base: bool


def templates() -> list[Template]:
    base = [Template(label, phrase.encode().split(), [], True) for phrase, label in PHRASES.items()]
    notices = [
        Template(label, text.encode().split(), [key.encode().split() for key in keys], False)
        for label, text, keys in NOTICES
    ]
    return base + notices


class Match(NamedTuple):
    label: str
    start: int
    share: float
    base: bool


class LicenseIndex:
    """Places of all words in all phrases and notices.

    A phrase needs all its words side by side. A notice may differ in some:
    two of the document's `rare` rarest words in it must agree on its start
    up to `slack` words, and at least `min_share` of its IDF weight must
    follow there in order.
    """

    def __init__(self, document_counts: dict[bytes, int], n_docs: int, rare: int = 4, min_share: float = 0.8, slack: int = 5):
        self.templates, self.rare, self.min_share, self.slack = templates(), rare, min_share, slack
        self.postings = defaultdict(lambda: defaultdict(list))
        for number, template in enumerate(self.templates):
            for place, word in enumerate(template.words):
                self.postings[word][number].append(place)
        self.idf = {word: math.log((n_docs + 2) / (document_counts.get(word, 0) + 1)) for word in self.postings}
        self.known = frozenset(self.postings)
        self.needed = [
            frozenset(template.words if template.base else (word for key in template.keys for word in key))
            for template in self.templates
        ]

    def find(self, words: list[bytes]) -> list[Match]:
        """Every place of a phrase and every verified notice, in order of start."""
        present = self.known.intersection(words)
        open_ = [number for number, needed in enumerate(self.needed) if needed <= present]
        if not open_:
            return []
        rarest = sorted(present, key=lambda word: (-self.idf[word], word))
        chosen = {number: [word for word in rarest if number in self.postings[word]][: self.rare] for number in open_}
        places = {word: [] for some in chosen.values() for word in some}
        for at, word in enumerate(words):
            if word in places:
                places[word].append(at)
        found = []
        for number, some in chosen.items():
            template = self.templates[number]
            starts = [{at - place for at in places[word] for place in self.postings[word][number]} for word in some]
            if template.base:
                agreed = set.intersection(*starts)
                size = len(template.words)
                found += [
                    Match(template.label, start, 1.0, True)
                    for start in agreed
                    if start >= 0 and words[start : start + size] == template.words
                ]
            else:
                found += self.notices(template, words, starts)
        return sorted(found, key=lambda match: match.start)

    def notices(self, template: Template, words: list[bytes], starts: list[set[int]]) -> list[Match]:
        """The places of a notice among the `starts` that each looked-up word proposes."""
        votes = sorted((start, word) for word, some in enumerate(starts) for start in some)
        found, end = [], -len(template.words)
        for i, (start, word) in enumerate(votes):
            near = i + 1
            while near < len(votes) and votes[near][0] <= start + self.slack and votes[near][1] == word:
                near += 1
            agreed = near < len(votes) and votes[near][0] <= start + self.slack
            if start < end or not agreed:
                continue
            low = max(0, start - self.slack)
            here = words[low : max(0, start + len(template.words) + 2 * self.slack)]
            same = SequenceMatcher(None, template.words, here, autojunk=False).get_matching_blocks()
            weight = sum(self.idf[word] for a, _, size in same for word in template.words[a : a + size])
            share = weight / sum(self.idf[word] for word in template.words)
            if share >= self.min_share and all(_holds(here, key) for key in template.keys):
                found.append(Match(template.label, low + same[0].b, min(1.0, share), False))
                end = start + len(template.words)
        return found


def _holds(words: list[bytes], key: list[bytes]) -> bool:
    return any(words[i : i + len(key)] == key for i in range(len(words) - len(key) + 1))


def word_document_counts(docs: DataFrame, text_col: str = "text") -> tuple[dict[bytes, int], int]:
    """In how many of all documents each licence word occurs, and the number of documents."""
    known = frozenset(word for template in templates() for word in template.words)

    def run(batches):
        counts = Counter()
        for (texts,) in batches:
            counts[b""] += len(texts)
            for text in texts:
                counts.update(known.intersection(words_of(text)))
        yield [list(counts), list(counts.values())]

    rows = map_columns(docs.select(text_bytes(text_col)), run, "word binary, n long")
    counts = {bytes(row.word): row.n for row in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return counts, counts.pop(b"", 0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every row of `docs`, one row for each.

    `n_base`, `first_word` and `last_word` count and bound the places where a
    licence name starts (words from 0; null without one). `base_labels` are
    the labels of these names, `labels` those of verified notices as well;
    both are distinct, sorted and joined by commas, empty without a finding.
    `score` is the best share of a name's or notice's words found in place.
    """
    index = LicenseIndex(*word_document_counts(docs, text_col))

    def run(batches):
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids, texts):
                words = words_of(text)
                found = index.find(words)
                base = [match.start for match in found if match.base]
                rows.append(
                    (
                        doc_id,
                        len(words),
                        len(base),
                        base[0] if base else None,
                        base[-1] if base else None,
                        ",".join(sorted({match.label for match in found if match.base})),
                        ",".join(sorted({match.label for match in found})),
                        max((match.share for match in found), default=0.0),
                    )
                )
            yield list(zip(*rows))

    return map_columns(
        docs.select(F.col(f"`{id_col}`").cast("long"), text_bytes(text_col)),
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double",
    )
