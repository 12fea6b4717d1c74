"""Licence names are found in every place that a plain search finds."""

import re

from paddock.llm.licenses import PHRASES, scan_licenses

TEXTS = [
    None,
    "",
    "Released under the MIT License.",
    "mit-LICENSE mit license; the MIT  license",
    "Licensed under CC BY-NC 4.0.",
    "Licensed under the Apache License, Version 2.0.",
    "This work is licensed under the GNU General Public License, version 3.",
    "gnu general public gnu general public license",
    "apache licensed cc byte submit license",
    "word " * 20000 + "cc by",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated "
    "documentation files",
    "public domain software released",
    "éapache license",
    # A notice with words put in, left out and replaced, after and before other text that holds its words.
    "To any person: permission. " * 50
    + "Permission is hereby granted, free of charge, to any natural person who is obtaining copy of this software and "
    "associated documentation files. " + "Software files. " * 50,
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or later.",
]


def test_scan(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 n_words")
    got = {row.doc_id: row for row in scan_licenses(docs).collect()}
    assert len(got) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        row = got[doc_id]
        starts = [place for place, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert got[4].labels == "cc-by,cc-by-nc-4.0"
    assert got[10].labels == "mit" and got[10].score < 1
    assert got[13].labels == "mit" and 0.8 <= got[13].score < 1
    assert got[14].labels == "gpl,gpl-3.0-or-later" and got[15].labels == "lgpl-2.1-or-later"
    assert got[11].labels == got[8].labels == "" and got[11].score == 0
    assert scan_licenses(docs.limit(0)).count() == 0
