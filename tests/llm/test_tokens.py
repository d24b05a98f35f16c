"""Tokenization, token files and packing against the tokenizers library."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import bpe_trie, packing, pieces, token_files


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer, name):
    whole, coder = Tokenizer.from_file(tokenizer(name)), pieces.PieceEncoder(tokenizer(name))
    rnd = random.Random(3)
    for _ in range(3000):
        text = "".join(rnd.choice("aBc  \n\t\x1c\x85 éßŉİΣ12²一\U0001f642'st.,!<|>̈") for _ in range(rnd.randrange(60)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == _ids(whole, text), repr(text)


def test_trie_round_trip(documents, tokenizer):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = bpe_trie.encode_and_decode(documents, tokenizer("byte_bpe_50k.json")).collect()
    expected = Counter()
    for row in documents.collect():
        ids = _ids(whole, row.text)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False))]
        expected[row.doc_id, len(ids), *digests] += 1
    assert Counter(map(tuple, found)) == expected


def test_token_files_keep_order_and_ids(spark, documents, tokenizer, tmp_path):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_files.write_token_files(documents, str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json"), end_id=0)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert keys == sorted(keys) and len(keys) == documents.count()
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    sums = Counter((r.doc_id, zlib.crc32(np.array([*_ids(whole, r.text), 0], "<u4").tobytes())) for r in documents.collect())
    assert Counter((r.doc_id, r.ids_crc32) for r in found) == sums


def test_packing_places_every_id_once(documents, tokenizer):
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = packing.pack(packing.cut_documents(documents, tokenizer("word_bpe_49k.json"), end_id=1, capacity=64), capacity=64).collect()
    assert sum(r.length for r in found) == sum(len(_ids(whole, r.text)) + 1 for r in documents.collect())
    by_sequence = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64


def test_patterns_hold_the_histogram_with_few_sequences():
    histogram = {k: 50 + 7 * k % 90 for k in range(3, 60)}
    plan = packing.plan_patterns(histogram, 64)
    placed = Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 64
        placed.update({size: n * times for size, n in pattern.items()})
    assert placed == histogram
    # No plan can have fewer sequences than the sizes fill, or than there are pieces over half a sequence.
    least = max(sum(k * n for k, n in histogram.items()) / 64, sum(n for k, n in histogram.items() if k > 32))
    assert sum(times for _, times in plan) <= 1.03 * least + 2


def test_empty_tables(documents, tokenizer, tmp_path):
    none = documents.where(F.lit(False))
    assert bpe_trie.encode_and_decode(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert packing.pack(packing.cut_documents(none, tokenizer("word_bpe_49k.json"), end_id=1)).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), tokenizer("byte_bpe_50k.json"), end_id=0)
    assert token_files.read_token_files(none.sparkSession, str(tmp_path / "none")).count() == 0
