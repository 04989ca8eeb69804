"""Encoding with a merge vocabulary, against the library whose files it reads."""

import os
import random

import numpy as np
import pytest

from natscope.llm import word_pieces


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_equals_the_library_on_odd_and_random_texts(spark, library):
    rng = random.Random(3)
    texts = ["", "   \t\n", "a" * 500, "Don't DON'T 'LL '' ''s", "a<|endoftext|>b <|startoftext|><|endoftext|>c",
             "É ÀÉ ΣΑΣ İstanbul ß \x1c\x1d x\x1ey \x85 \xa0z", "가 각 각 한국어 中文字 ❤️ \U0001f468‍\U0001f469", "x" * 3000 + " " + "x" * 2999 + "y"]
    texts += ["".join(rng.choice("aeinorst lhdm'.,1éü\n") for _ in range(300)) for _ in range(200)]
    texts += ["".join(chr(rng.choice((rng.randrange(1, 0x300), rng.randrange(1, 0xD7FF), rng.randrange(0xE000, 0x1FFFF))))
                      for _ in range(60)) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(-1, None), (0, texts[0])]  # a null text and a repeated row
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", word_pieces.encode("text"))
    got = df.withColumn("decoded", word_pieces.decode("ids")).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids, repr(row.text)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_texts_are_encoded_in_stretches(library, monkeypatch):
    monkeypatch.setattr(word_pieces, "STRETCH", 50)
    monkeypatch.setattr(word_pieces, "KNOWN", 20)
    codec = word_pieces.WordCodec(word_pieces.default_vocabulary())
    texts = ["one two  three " * 40, "", "unbroken" * 30, "end"]
    expected = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert codec.encode(texts) == expected
    assert codec.encode([]) == []


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(word_pieces.decode(word_pieces.encode("text"))).collect() == []


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        word_pieces.WordCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
