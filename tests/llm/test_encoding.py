"""Encoding and decoding against the tokenizers library, over invented and odd texts."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm import encoding
from claimlens.llm.bpe import PairMerger

# Made up for the test: special tokens inside text, unusual spaces, marks, digits and emoji.
ODD = ["", " ", "a" * 3000, "x<|endoftext|>y <|endoftext|><|endoftext|>", "\x1c a\x85b​　 c", "I'll don't 'S '", "½ ² ١٢ ①", "\x00 \U0001f468‍\U0001f469", " \n\n  x  "]


def texts(n=400, seed=3):
    pick = random.Random(seed)
    return ODD + ["".join(pick.choice("ab '\n\t .,1²é́\x1f世\U0001f600<|_-s") for _ in range(pick.randrange(60))) for _ in range(n)]


def test_ids_and_text_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rows = Tokenizer.from_file(path), [*enumerate(texts()), (-1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    for r in encoding.encoded_documents(docs, path).collect():
        wanted = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == wanted, r.text
        assert r.decoded == library.decode(wanted, skip_special_tokens=False)


def test_ids_cut_inside_a_character_decode_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), encoding.ByteEncoder(path)
    for ids in ([i for i in own.encode([t])[0].tolist()][1:] for t in texts(100)):
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_texts_are_split_in_stretches(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, text = encoding.ByteEncoder(path), "one two,  three\n" * 50
    whole = own.encode([text])[0].tolist()
    monkeypatch.setattr(encoding, "LISTED", 7)
    assert own.encode([text, "one"])[0].tolist() == whole


def test_merges_take_the_leftmost_of_the_lowest_rank():
    vocab = {x: i for i, x in enumerate(["a", "b", "ab", "aa", "aba"])}
    merger = PairMerger(vocab, [["a", "a"], ["a", "b"], ["ab", "a"]])
    ids, counts = merger.merge(np.array([0, 0, 0, 1, 0, 1, 0, 1]), np.array([4, 3, 0, 1]))
    assert ids.tolist() == [3, 2, 4, 1] and counts.tolist() == [2, 1, 0, 1]
