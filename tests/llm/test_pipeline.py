"""The pipeline keeps clean texts and drops toxic ones, copies and repeated passages."""

import random
from array import array

from tokenizers import Tokenizer

import corpus_pipeline
from paddock.llm.token_ids import tokenizer_file


def test_stages(spark, tmp_path):
    # Texts made up for the test; the insult is an invented word.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(6))
    texts = [" ".join(word() for _ in range(60)) for _ in range(200)]
    for i in range(0, 100, 2):
        texts[i] = texts[i].replace(" ", " dumbkopf ", 4)
    texts += [texts[151], texts[153] + " end", "start " * 2 + texts[155][:200], None, ""]
    rows = [(i, text, "en", None, len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100 and i % 2 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    kept = {row.doc_id: row.text for row in kept.collect()}
    assert not {i for i in range(0, 100, 2)} & set(kept) and {*range(1, 100, 2), *range(100, 200)} <= set(kept)
    assert 200 not in kept and texts[155][50:150] not in kept[202]
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    assert {row.doc_id for row in packed} == set(kept)
    ids = dict.fromkeys(kept, b"")
    for row in packed:
        ids[row.doc_id] += row.ids
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in kept.items():
        *body, end = array("I", ids[doc_id])
        words = "".join(map(tokenizer.id_to_token, body)).replace("</w>", " ")  # a word's last piece is marked
        assert end == 1 and words.split() == (text or "").split()
