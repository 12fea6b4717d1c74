"""Without dropout ids equal the model's own; with it they vary and decode to the same text."""

from array import array

from sentencepiece import SentencePieceProcessor

from paddock.llm.merge_dropout import DropoutEncoder, encode_with_dropout
from paddock.llm.token_ids import tokenizer_file

TEXTS = [None, "", " ", "  two  spaces ", "line\n\n ends\r\n", "▁ a▁b \0 \0▁", "日本語 😀 é", "same", "same", "Words, words. " * 3000]
# Made up: passages without spaces, in a script with few joined pieces and in mixed letters.
UNBROKEN = ["".join(chr(0x4E00 + i * 37 % 5000) for i in range(5000)), "".join("aQ7zX9+kW/"[i * i % 97 % 10] for i in range(5000))]


def test_equals_the_model_without_dropout():
    path = tokenizer_file("piece_bpe_32k.model")
    model, encoder = SentencePieceProcessor(model_file=path), DropoutEncoder(path, 0.0, 1)
    for text in TEXTS + UNBROKEN:
        if text and "▁" not in text:
            assert list(array("H", encoder.encode(text))) == model.encode(text)


def test_dropout(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 variant")
    runs = [encode_with_dropout(docs, path, dropout=0.3, seed=seed, with_ids=True).collect() for seed in (1, 1, 2)]
    one, again, other = ({row.doc_id: row for row in run} for run in runs)
    assert one == again and one[9].ids != other[9].ids
    assert all(row.lossless for row in (*one.values(), *other.values())) and len(one) == len(TEXTS)
    assert one[0].n_ids == one[1].n_ids == 0
    assert encode_with_dropout(docs.limit(0), path).count() == 0


def test_long_texts_without_spaces():
    encoder = DropoutEncoder(tokenizer_file("piece_bpe_32k.model"), 0.3, 1)
    for text in UNBROKEN:
        assert encoder.decode(encoder.encode(text, 1)) == text


def test_each_occurrence_is_drawn_anew():
    path = tokenizer_file("piece_bpe_32k.model")
    encoder, usual = DropoutEncoder(path, 0.1, 1), DropoutEncoder(path, 0.0, 1)
    assert len(usual.encode("a")) == 2  # a space and a letter, joined by one merge
    n = 20_000
    assert abs(len(encoder.encode(" ".join("a" * n), 1)) / 2 / n - 1.1) < 0.01
    assert len({encoder.encode("international", doc_id) for doc_id in range(300)}) > 5


def test_a_full_store_changes_nothing():
    path = tokenizer_file("piece_bpe_32k.model")
    small, large = (DropoutEncoder(path, 0.3, 1, max_units=n) for n in (3, 100_000))
    for doc_id in range(200):
        text = "Some words, and more words: some of them (again)."
        assert small.encode(text, doc_id) == large.encode(text, doc_id)


def test_short_and_long_parts_merge_alike():
    encoder = DropoutEncoder(tokenizer_file("piece_bpe_32k.model"), 0.3, 1)
    for i, part in enumerate(["▁international", "▁aaaaaaaaa", "▁www.example", "▁1,000,000"] * 50):
        short, long = (merge([*part], encoder.gaps(i)) for merge in (encoder.merge_short, encoder.merge_long))
        assert short == long
