"""Whole texts to token ids with the ``tokenizers`` library, each distinct word encoded once per process.

Both kinds of vocabulary split a text at white space before merging, and no merge looks across
such a split.  So a text's ids are the ids of its words in turn, and a process keeps the words it
has seen.  Ids are handled as bytes: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
import struct

from tokenizers import Tokenizer

#: Bytes of words and ids that a process keeps, about; beyond it most are given up.
BYTES_KEPT = 300 << 20
#: Lower-cased words are fewer, and while sequences are packed their ids need room too.
LOWER_CASE_BYTES_KEPT = 64 << 20
#: Longer words, such as whole paragraphs of a script without blanks, hardly come again and aren't kept.
LONGEST_KEPT = 64

# White space as the vocabularies' patterns define it (Unicode White_Space).
SPACE = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Any of these in a text means that it isn't just words with one blank or line break between them.
_UNUSUAL_SPACE = ["  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


class _Words(dict):
    """Maps a word to its ids; a word not seen yet is encoded and, unless it is long, kept."""

    def __init__(self, encode):
        self.encode, self.size = encode, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
            self.size += self.bytes_of(word, ids)
        return ids

    @staticmethod
    def bytes_of(word: str, ids: bytes) -> int:
        """About what both objects and the table's entry take."""
        return 180 + 4 * len(word) + len(ids)

    def give_up_most(self) -> None:
        """Leaves the quarter that was met first, as it has the most frequent words."""
        first = list(itertools.islice(self.items(), len(self) // 4))
        self.clear()
        self.update(first)
        self.size = sum(itertools.starmap(self.bytes_of, first))


class ByteLevelWords:
    """Encodes texts for byte-level vocabularies, where a blank belongs to the word after it.

    ``encode_piece`` gives the ids of any string that starts at white space or at the text's start.
    """

    def __init__(self, encode_piece):
        self.encode_piece = encode_piece
        self.plain = _Words(self._plain)
        self.after_blank = _Words(self._after_blank)

    def _plain(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if len(letters) < len(word) and letters.isalpha():  # letters and punctuation are merged apart
            return self.plain[letters] + self.plain[word[len(letters) :]]
        return self.encode_piece(word) if word else b""

    def _after_blank(self, word: str) -> bytes:
        if word.startswith("\n"):
            return self.plain["\n"] + self.plain[word[1:]]
        letters = word.rstrip(string.punctuation)
        if len(letters) < len(word) and letters.isalpha():
            return self.after_blank[letters] + self.plain[word[len(letters) :]]
        return self.encode_piece(" " + word)

    def __call__(self, text: str) -> bytes:
        if self.plain.size + self.after_blank.size > BYTES_KEPT:
            self.plain.give_up_most()
            self.after_blank.give_up_most()
        if any(space in text for space in _UNUSUAL_SPACE):
            return b"".join(map(self.plain.__getitem__, _PIECE.findall(text)))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.plain[first] + b"".join(map(self.after_blank.__getitem__, rest))


class LowerCaseWords:
    """Encodes texts for vocabularies that lower-case words and drop white space."""

    def __init__(self, encode_piece):
        self.encode_piece = encode_piece
        self.words = _Words(self._word)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word != (lower := word.lower()):
            return self.words[lower]
        if word[-1:] in (".", ",") and word[:-1].lower().isalpha():
            return self.words[word[:-1]] + self.words[word[-1]]
        return self.encode_piece(word)

    def __call__(self, text: str) -> bytes:
        if _SEPARATOR_CONTROLS.search(text):  # Python splits at these, the vocabularies don't
            return self.encode_piece(text)
        if self.words.size > LOWER_CASE_BYTES_KEPT:
            self.words.give_up_most()
        return b"".join(map(self.words.__getitem__, text.split()))


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
BLANK_LETTER = chr(BYTE_LETTERS[ord(" ")])


def in_byte_letters(text: str) -> str:
    if text.isascii() and text.removeprefix(" ").isalpha():
        return text.replace(" ", BLANK_LETTER)
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


@functools.cache
def encoder(path: str):
    """The text encoder for a ``tokenizers`` file, one per process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normalizer, merge = tokenizer.normalizer, tokenizer.model.tokenize

    def encode_piece(piece: str) -> bytes:
        normal = piece
        if normalizer:
            normal = piece.lower() if piece.isascii() else normalizer.normalize_str(piece)
        if normal.removeprefix(" ").isalpha():  # one word: only merging is left to do
            return little_endian([t.id for t in merge(in_byte_letters(normal))])
        return little_endian(tokenizer.encode(piece, add_special_tokens=False).ids)

    return LowerCaseWords(encode_piece) if normalizer else ByteLevelWords(encode_piece)
