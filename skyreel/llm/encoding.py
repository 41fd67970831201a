"""Exact token ids of whole texts, at the cost of encoding each distinct piece once.

Tokenizers cut a text into words, numbers and punctuation before they merge symbols, and give such a
piece the same ids wherever it stands. Texts are therefore cut there, each Python worker encodes a
piece only the first time it sees it, and the ids are joined again: the same ids as for the whole
text, several times sooner.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

# Pieces that one Python worker remembers (about 200 bytes each), and the longest of them.
MAX_WORDS = 250_000
MAX_WORD_CHARS = 50
# Characters of texts that are worked on together.
SLICE_CHARS = 1_000_000

# Letters after an apostrophe stay with it, as tokenizers look for endings such as 's.
_PIECE = re.compile(r" ?'?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
# Python and the tokenizers class these differently: numbers other than digits (in the planes before
# emoji, every character), separators that count as white space, and the capital whose small form is
# a letter and a mark.
_OTHERWISE = re.compile(
    "[\x1c-\x1f\u0130%s\U00010000-\U0001f1ff]"
    % "".join(c for c in map(chr, range(1 << 16)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())
)
# Single spaces between words are safe places to cut any text.
_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves,
    the others for the letters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: 256 + i for i, byte in enumerate(others)}


def slices(texts: Iterable[str | None], most_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts (null: empty) in order, in lists of about ``most_chars`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text or "")
        chars += len(part[-1])
        if chars >= most_chars:
            yield part
            part, chars = [], 0
    if part:
        yield part


def pieces(text: str) -> list[str]:
    """The text in pieces that a tokenizer never joins."""
    if is_normalized("NFC", text) and not _OTHERWISE.search(text):
        return _PIECE.findall(text)
    return _SINGLE_SPACE.split(text)


class KnownPieces(dict):
    """Ids by piece; a missing piece is encoded and remembered."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= MAX_WORD_CHARS:
            self[piece] = ids
        return ids

    def forget_newer_half(self) -> None:
        """Keep what was seen first, as frequent words are."""
        older = list(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(older)


class WordEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    The tokenizer must cut texts into words before it merges symbols, as byte-level and word-level
    BPE files do. Strings that spell special tokens are ordinary text.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._max_words = max_words
        self._ids = KnownPieces(self._encode_piece)
        self._letters = byte_letters()
        self._normalize = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        # How the vocabulary writes the space before a word, if at all.
        self._space = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: none) as little-endian unsigned 32-bit integers."""
        for text in texts:
            if len(self._ids) > self._max_words:
                self._ids.forget_newer_half()
            yield b"".join(map(self._ids.__getitem__, pieces(text or "")))

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece not seen before; letters alone go to the tokenizer's merges directly."""
        word = piece[1:] if piece[:1] == " " else piece
        if word.isalpha():
            letters = self._normalize(word)
            if letters.isalpha():
                return self._merged(letters, self._space if word != piece else "")
        return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _merged(self, letters: str, space: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._tokenizer.model.tokenize(space + letters)]).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and Python worker, kept between tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
