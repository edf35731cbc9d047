"""Token ids of whole texts from a ``tokenizers`` vocabulary that drops white space."""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

#: Printable ASCII and the letters of Latin-1, which need no Unicode normalisation.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_LETTERS = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]


class WordTokens(dict):
    """Maps a run of characters without white space to its ids, as little-endian 32-bit integers.

    The vocabulary splits texts at white space, so ids are looked up run by run
    and each run is tokenized once while it is remembered.  Runs of plain Latin
    letters go straight to the BPE model, word by word; all others take the
    tokenizer's full path.
    """

    def __init__(self, definition: str, remembered: int = 500_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.as_bytes = str.maketrans({c: split(c)[0][0] for c in _LETTERS})

    def __missing__(self, run: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        if _PLAIN.fullmatch(run) and "<|" not in run:
            ids = b"".join([self.words.get(w) or self._word(w) for w in _PARTS.findall(run.lower())])
        else:
            ids = np.array(self.tokenizer.encode(run, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[run] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if len(self.words) >= self.remembered:
            self.words.clear()
        tokens = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.as_bytes))
        ids = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        if "<|" not in text and _is_latin(text):
            text = text.lower()  # as the tokenizer does, so that more runs are equal
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")))


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The process's tokenizer of this definition; what it remembers serves all tasks of the process."""
    return WordTokens(definition)
