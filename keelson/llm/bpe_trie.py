"""Byte-pair encoding of whole texts through a trie of their distinct words.

The encoding of any prefix of a word ends in one token, and what stands before
that token is the encoding of a shorter prefix. One number per trie node, the
last token, therefore holds the encodings of all words that pass through it: the
trie is walked depth first, each node derives its last token from its ancestors,
and words that share a prefix share the work.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm.pieces import LATIN_WORD, Memo, Splitter, byte_alphabet, in_groups

RESULT = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class PrefixTrie:
    """Encodes distinct words of a byte-level vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        self.vocab = model["vocab"]
        self.starts = {token[:k] for token in self.vocab for k in range(1, len(token) + 1)}
        self.rank = {(a, b): k for k, (a, b) in enumerate(model["merges"])}
        self.halves = {a + b: (a, b) for a, b in self.rank}
        self.neighbours = Memo(self._are_neighbours)
        self.edges = Memo(self._edge, most=200_000)
        self.steps = Memo(self._step)

    def _edge(self, key: tuple[str, int]) -> list[tuple[str, float]]:
        """What stands at a token's left (0) or right (1) end while it is merged: each part and the rank that ends it."""
        token, side = key
        parts, until = [], inf
        while True:
            parts.append((token, until))
            if token not in self.halves:
                return parts[::-1]
            until, token = self.rank[self.halves[token]], self.halves[token][side]

    def _are_neighbours(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined texts of two tokens gives these two tokens again.

        It does unless two parts that meet at the border merge before either
        merges inwards. Of equal ranks the leftmost pair merges first.
        """
        if not pair[0]:
            return True
        left, right = self.edges[pair[0], 1], self.edges[pair[1], 0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.rank.get((a, b), inf)
            if across < a_until and across <= b_until and across < inf:
                return False
            if a_until == b_until == inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _step(self, key: tuple[str, str]) -> tuple[str, tuple[tuple[int, str], ...]]:
        """Read one more character after an ending: the new ending and the tokens that end there, longest first.

        An ending is the longest part before the place that some token starts
        with. Every token that ends at a place is an end of it.
        """
        ending = key[0] + key[1]
        ending = next(ending[k:] for k in range(len(ending)) if ending[k:] in self.starts)
        ends = (ending[k:] for k in range(len(ending)))
        return ending, tuple((len(token), token) for token in ends if token in self.vocab)

    def encode(self, words: set[str]) -> dict[str, list[int]]:
        """Ids of each word. ``words`` are in the vocabulary's own alphabet.

        Sorted words are the trie's leaves in depth-first order. The lists below
        hold the path from the root to the last word; the next word keeps the
        nodes that both share and adds its own.
        """
        steps, neighbours, vocab = self.steps, self.neighbours, self.vocab
        found: dict[str, list[int]] = {}
        # By depth: the ending there, and the last token of the prefix.
        endings, last, before = [""], [""], ""
        for word in sorted(words):
            depth = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                depth += 1
            del endings[depth + 1:], last[depth + 1:]
            ending = endings[depth]
            for char in word[depth:]:
                depth += 1
                ending, tokens = steps[ending, char]
                for size, token in tokens:
                    if neighbours[last[depth - size], token]:
                        break
                endings.append(ending)
                last.append(token)
            ids = []
            while depth:
                token = last[depth]
                ids.append(vocab[token])
                depth -= len(token)
            found[word] = ids[::-1]
            before = word
        return found


class TrieEncoder:
    """Encodes whole texts to ids written as decimal text, and decodes them."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.splitter = Splitter(self.tokenizer)
        self.trie = PrefixTrie(self.tokenizer)
        self.known: dict[str, str] = {}
        self.words: dict[str, str] = {}
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        alphabet = byte_alphabet()
        self.char_of = {byte: char for char, byte in alphabet.items()}
        self.bytes_of = {str(i): bytes(alphabet[c] for c in t) for t, i in self.trie.vocab.items()}
        self.bytes_of |= {str(i): t.encode() for t, i in self.added.items()}

    def _words_in(self, text: str) -> list[str]:
        """Words of a piece as the tokenizer splits it, in the vocabulary's alphabet."""
        simple = LATIN_WORD.fullmatch(text)
        if simple:
            return [part.encode().decode("latin-1").translate(self.char_of) for part in simple.groups() if part]
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: list[str], most_known: int = 1_000_000) -> Iterator[str]:
        """The ids of each text, joined by commas."""
        split = [self.splitter.split(text) for text in texts]
        if len(self.known) > most_known:
            self.known = {}
        new = set().union(*split) - self.known.keys()
        text_of = self.splitter.text_of
        added = {piece: self.added[text_of(piece)] for piece in new if text_of(piece) in self.added}
        words_of = {piece: self._words_in(text_of(piece)) for piece in new if piece not in added}
        # Words outlast the texts in which they were first met, so each enters a trie once.
        if len(self.words) > most_known:
            self.words = {}
        unmet = {word for words in words_of.values() for word in words} - self.words.keys()
        self.words |= {word: ",".join(map(str, ids)) for word, ids in self.trie.encode(unmet).items()}
        self.known |= {piece: ",".join(map(self.words.__getitem__, words)) for piece, words in words_of.items()}
        self.known |= {piece: str(i) for piece, i in added.items()}
        for pieces in split:
            yield ",".join(filter(None, map(self.known.__getitem__, pieces)))

    def decode(self, ids: str) -> str:
        """Text of comma-joined ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


_ENCODERS: dict[str, TrieEncoder] = {}


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again; returns digests of both.

    Equal to the tokenizers library with ``add_special_tokens=False``; the
    strings of added tokens in a text become those tokens. A null text is an
    empty one: no ids, and the digests of an empty string. Ids may be null and
    rows may repeat; every row gives one row. No shuffle takes place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _ENCODERS:
            _ENCODERS[tokenizer_file] = TrieEncoder(tokenizer_file)
        coder = _ENCODERS[tokenizer_file]
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for group in in_groups(batch.column(1).to_pylist()):
                for ids in coder.encode(group):
                    counts.append(ids.count(",") + 1 if ids else 0)
                    of_ids.append(hashlib.sha256(ids.encode()).hexdigest())
                    of_text.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_text, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)
