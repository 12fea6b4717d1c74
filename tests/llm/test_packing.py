"""Pieces join to each document's ids as the tokenizer gives them for the whole text."""

import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from paddock.llm.packing import binary_pieces, pack_documents
from paddock.llm.token_ids import WordEncoder, tokenizer_file

TEXTS = [
    None,
    "",
    "  \n\n ",
    "Don't stop; it's 3,456.78!!\tTabs\x1cand breaks<|endoftext|>",
    "Größe ÉCOLE İstanbul ΟΔΟΣ ﬁ 日本語 テキスト 😀 éa",
    "same text",
    "same text",
    "long " * 5000,
]


def test_pieces(spark):
    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "0 `offset`")
    rows = pack_documents(docs, path, with_ids=True).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.start)
        ids = array("I", whole.encode(text or "", add_special_tokens=False).ids + [1]).tobytes()
        assert b"".join(bytes(piece.ids) for piece in pieces) == ids
        for piece in pieces:
            assert piece.length <= 2048 and piece.length & piece.length - 1 == 0 and piece.offset == 0
            assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start : 4 * (piece.start + piece.length)])
            assert piece.doc_tokens == len(ids) // 4
    assert pack_documents(docs.limit(0), path).count() == 0


def test_lengths():
    assert list(binary_pieces(13, 4)) == [(0, 4), (4, 4), (8, 4), (12, 1)]
    assert list(binary_pieces(7, 8)) == [(0, 4), (4, 2), (6, 1)]


def test_longest_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), "", longest=1000)


def test_a_full_store_changes_nothing():
    small, large = (WordEncoder(tokenizer_file("word_bpe_49k.json"), max_words=n) for n in (3, 1000))
    for text in ["a bb ccc dddd", "ccc ee ff", "a bb ccc dddd gg"] * 2:
        assert small.encode(text) == large.encode(text)


def test_random_strings_as_the_tokenizer_has_them():
    # Made-up strings of letters that change when lower-cased, combining characters and marks.
    path = tokenizer_file("word_bpe_49k.json")
    whole, words, rng = Tokenizer.from_file(path), WordEncoder(path), random.Random(2)
    letters = "aAzİIıŞßéΣςﬁＡ文한̇́‍'.,!?-_ 1٣²\n"
    for _ in range(20_000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 9)))
        assert words.encode(text) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_latin_text_is_stored_by_its_lower_case_parts():
    # Made-up strings of all Latin-1 characters and of an added token.
    path = tokenizer_file("word_bpe_49k.json")
    whole, words, rng = Tokenizer.from_file(path), WordEncoder(path), random.Random(3)
    assert words.encode("Word, word. WORD!") and set(words) == {"word", ",", ".", "!"}
    letters = [*map(chr, range(256)), *"aAbÉ 's'T're've'm'll'd.,1" * 8, "<|endoftext|>"]
    for _ in range(5_000):
        text = "".join(rng.choices(letters, k=20))
        assert words.encode(text) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes(), text
