"""Whole-text tokenization that encodes each distinct piece of text once per worker.

A byte-pair tokenizer never merges across the boundaries of its own word
splitter. Cutting a text at some of those boundaries and joining the ids of the
pieces therefore gives exactly the ids of the whole text, and pieces repeat so
often that most are answered from memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
from tokenizers import Tokenizer

# White space as the tokenizers' patterns define it (Unicode White_Space).
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Byte-level vocabularies: a word takes one space before it; of a longer run of white space the last character stays apart.
SPACED_PIECES = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
# Vocabularies with word ends, which drop white space.
BARE_PIECES = re.compile(f"[^{WHITE}]+")


# Latin letters that lower case and composition leave one letter, after at most one space, and common punctuation after them.
LATIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,!?;:]*)")


def byte_alphabet() -> dict[str, int]:
    """Bytes by the printable character that stands for each in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when full, so its memory stays bounded."""

    LONGEST_KEY = 100

    def __init__(self, make: Callable, most: int = 1_000_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class Splitter:
    """Cuts texts into pieces that a tokenizer file encodes independently of each other.

    For byte-level vocabularies most pieces start with a space. It is left out
    of the piece, so that a plain split at spaces finds them; a piece without a
    space before it starts with ``NO_SPACE`` instead, which no text can hold.
    """

    NO_SPACE = "\ud800"
    # A split at spaces is right unless a space stands before more white space.
    RUNS = re.compile(f" [{WHITE}]")
    # Python's own split() takes these for white space, the tokenizers do not.
    SEPARATORS = "\x1c\x1d\x1e\x1f"

    def __init__(self, tokenizer: Tokenizer):
        self.spaced = tokenizer.normalizer is None
        self.added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.at_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

    def split(self, text: str) -> list[str]:
        if not any(token in text for token in self.added):
            return self._split_plain(text)
        # The strings of added tokens are taken out first; what stands between them is split on its own.
        pieces: list[str] = []
        for k, part in enumerate(self.at_added.split(text)):
            pieces += ([self.NO_SPACE + part] if self.spaced else [part]) if k % 2 else self._split_plain(part)
        return pieces

    def _split_plain(self, text: str) -> list[str]:
        if not self.spaced:
            return BARE_PIECES.findall(text) if any(c in text for c in self.SEPARATORS) else text.split()
        if not self.RUNS.search(text):
            pieces = text.split(" ")
            pieces[0] = self.NO_SPACE + pieces[0]
            return pieces
        return [p[1:] if p[0] == " " else self.NO_SPACE + p for p in SPACED_PIECES.findall(text)]

    def text_of(self, piece: str) -> str:
        """The part of the text that a piece stands for."""
        return piece if not self.spaced else piece[1:] if piece[:1] == self.NO_SPACE else " " + piece


class PieceEncoder:
    """Encodes texts to packed little-endian ids, equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_file: str, dtype: str = "<u4"):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype(dtype)
        self.splitter = Splitter(self.tokenizer)
        self.memo = Memo(self._encode_piece)
        self.words = Memo(self._encode_word)
        self.model = self.tokenizer.model
        self.char_of = {byte: char for char, byte in byte_alphabet().items()}

    def _encode_piece(self, piece: str) -> bytes:
        text = self.splitter.text_of(piece)
        simple = LATIN_WORD.fullmatch(text)
        if simple:
            # A word and the punctuation after it are encoded apart in any case, and each meets many others.
            word, marks = simple.groups()
            return self.words[word] + self.words[marks] if marks else self.words[word]
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids of a simple word or of punctuation, straight from the merging model."""
        word = word if self.splitter.spaced else word.lower()
        tokens = self.model.tokenize("".join(map(self.char_of.__getitem__, word.encode())))
        return np.array([t.id for t in tokens], self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed ids of the whole text; a null text is empty."""
        return b"".join(map(self.memo.__getitem__, self.splitter.split(text))) if text else b""


_ENCODERS: dict[tuple[str, str], PieceEncoder] = {}


def encoder(tokenizer_file: str, dtype: str = "<u4") -> PieceEncoder:
    """The worker's encoder for a tokenizer file; its memory of pieces lasts across tasks."""
    key = (tokenizer_file, dtype)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(tokenizer_file, dtype)
    return _ENCODERS[key]


def id_dtype(tokenizer_file: str) -> str:
    """The smallest unsigned type that holds every id of a tokenizer."""
    size = Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)
    return "<u2" if size <= 1 << 16 else "<u4"


def in_groups(texts: list[str | None], most_chars: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts (null: empty) in groups of bounded size; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > most_chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
