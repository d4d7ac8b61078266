"""Packing against one-at-a-time best fit decreasing and the tokenizers library."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimlens.llm import packing

SCHEMA = "doc_id long, text string, length string"


def one_by_one(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if not fits:
            rooms.append(capacity)
            fits = [len(rooms) - 1]
        rooms[min(fits, key=lambda k: rooms[k])] -= length
    return sorted(rooms)


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_fills_sequences_as_best_fit_decreasing(lengths):
    counts = Counter(lengths)
    plan = sorted(packing.best_fit_plan(counts, 20))
    placed = defaultdict(list)
    for k, (length, first, sequence, offset) in enumerate(plan):
        end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
        for n in range(end - first):
            placed[sequence + n].append((offset, length))
    for held in placed.values():
        assert [o for o, _ in sorted(held)] == [sum(x for _, x in sorted(held)[:k]) for k in range(len(held))]
    assert sorted(20 - sum(x for _, x in held) for held in placed.values()) == one_by_one(lengths, 20)


def test_documents_are_whole_and_sequences_gapless(spark):
    pick = random.Random(5)
    # Made up for the test: marks, capitals, other scripts and a special token's look-alike.
    words = ["The", "thing.", "Éla", "don't", "ß,", "ΑΣ", "<|ENDOFTEXT|>", "<|endoftext|>", "x y", "12a", "!!", "é."]
    rows = [(k, " ".join(pick.choices(words, k=pick.choice([0, 3, 40, 300]))), "x") for k in range(120)] + [(500, None, "x"), (3, "again", "x")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = packing.packed_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), path, 128).collect()
    pieces = defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32))
    for doc, text, _ in rows[3:-2] + [rows[-2]]:
        if doc == 3:
            continue
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted = [(k, len(ids[k : k + 128]), zlib.crc32(ids[k : k + 128].tobytes())) for k in range(0, len(ids), 128)]
        assert sorted(pieces[doc]) == wanted, text
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) == len(one_by_one([r.length for r in found], 128))


def test_words_are_encoded_by_column_and_remembered(monkeypatch):
    pick, merged = random.Random(7), []
    # Made up for the test: white space and letters that other tools may split or lower differently.
    signs = "aZ ß,.'\n\t\x0b\x0c\r\x1c\x1f\x85\u00a0\u3000Éé\u0301Σ12µİ<|世-#"
    texts = ["", "<|endoftext|> a. b,, ."] + ["".join(pick.choices(signs, k=pick.randrange(40))) for _ in range(2000)]
    own = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = [np.array(own.whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    merge = own.merger.merge
    monkeypatch.setattr(own.merger, "merge", lambda symbols, lengths: merged.append(len(lengths)) or merge(symbols, lengths))
    assert own.encode(pa.array(texts)) == wanted
    assert own.encode(pa.array(texts[::-1])) == wanted[::-1] and len(merged) == 1
    monkeypatch.setattr(packing, "REMEMBERED", 10)
    assert own.encode(pa.array(texts)) == wanted and len(merged) == 2


def test_empty_table(spark):
    assert packing.packed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
