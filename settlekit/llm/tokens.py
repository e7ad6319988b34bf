"""Token ids of texts by a public tokenizer with word ends.

Such a tokenizer never joins characters across white space, so each word's
ids are found once and remembered; a text's ids are those of its words, one
after the other."""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Bounds of what one Python worker remembers. A word takes about 200 bytes.
MAX_WORDS = 200_000
MAX_WORD_BYTES = 64

# Words of ASCII and Western European letters need no normalising but lower
# case. The tokenizer splits them into letters, single digits and signs.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary: printable bytes
    for themselves, the others for those from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return "".join(chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256))


LETTERS = byte_letters()


class WordIds(dict):
    """Ids of lower-case words, as bytes of ``dtype``, found on first use."""

    def __init__(self, path: str, most: int = MAX_WORDS):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype({"H": "<u2", "I": "<u4"}[self.code])
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]  # a mark after a letter starts a token of its own
        ids = self.found(word)
        if len(word) <= MAX_WORD_BYTES:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def found(self, word: bytes) -> bytes:
        if word.isalpha():  # A to Z alone: one piece, whose bytes stand for themselves
            return array(self.code, [t.id for t in self.merge(word.decode())]).tobytes()
        if PLAIN.fullmatch(text := word.decode()):
            text = text.lower()
            pieces = [text] if text.isalpha() else PIECES.findall(text)
            pieces = [charmap_decode(piece.encode(), "strict", LETTERS)[0] for piece in pieces]
            return array(self.code, [t.id for piece in pieces for t in self.merge(piece)]).tobytes()
        return self.encode(text)

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text. Lowering A to Z first changes nothing,
        as the tokenizer lowers all letters; a text that spells out a special
        token is encoded in one piece, since those match by case."""
        if any(s in text for s in self.specials):
            return self.encode(text.decode())
        return b"".join(map(self.__getitem__, text.lower().split()))

    def of_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        """``of_text`` of each of several texts. Each different word of theirs
        is looked up once. From a memory over half full, others are dropped."""
        special = {i: self.of_text(t) for i, t in enumerate(texts) if any(s in t for s in self.specials)}
        plain = pa.array([b"" if i in special else t for i, t in enumerate(texts)], pa.large_binary()).cast(pa.large_string())
        split = pc.ascii_split_whitespace(pc.ascii_lower(plain))
        coded = split.values.dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        if len(self) > self.most // 2:
            known = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(known)
        ids = pa.array([self[w] for w in words], pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [special.get(i) or bytes(joined[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:]))]


@lru_cache(maxsize=1)
def word_ids(path: str, most: int = MAX_WORDS) -> WordIds:
    """The word memory of this Python worker, kept between tasks."""
    return WordIds(path, most)
