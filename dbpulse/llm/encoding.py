"""Token ids of whole texts, encoded word by word.

The vocabulary drops white space, so no token spans two words and a text's ids
are its words' ids in a row. Words repeat far more than texts do: each
word is encoded by the tokenizers library once and then looked up.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"

# Characters that Unicode normalisation leaves alone, wherever they stand.
PLAIN = regex.compile(r"[!-~À-ÿ]+")
WORDS_HELD, PIECES_HELD, LONGEST_HELD = 1 << 20, 1 << 20, 64


def vocabulary_path(name: str = WORD_VOCABULARY, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next from code point 256."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in prints else next(others)) for byte in range(256)]


class WordIds(dict):
    """Ids of a word (UTF-8 bytes without white space) as little-endian 32-bit integers.

    A new word is cut into the runs of letters, digits and signs that the
    vocabulary's own pattern names, as capitals and punctuation make far more
    different words than runs. Words with characters that could combine, and
    those with special tokens, go to the library whole. The tables of known words and runs are
    emptied when full, which bounds memory and changes no result.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(token["content"]) for token in settings["added_tokens"]) or r"(?!)")
        self.symbols = dict(enumerate(byte_symbols()))
        self.whole = Tokenizer.from_file(path)
        self.merge = self.whole.model.tokenize
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if word.isalpha() and not self.special.search(text):
            ids = self.piece(text.lower())
        elif PLAIN.fullmatch(text) and not self.special.search(text):
            ids = b"".join(map(self.piece, self.pattern.findall(text.lower())))
        else:
            ids = packed(self.whole.encode(text, add_special_tokens=False).ids)
        if len(word) <= LONGEST_HELD:
            if len(self) >= WORDS_HELD:
                self.clear()
            self[word] = ids
        return ids

    def piece(self, text: str) -> bytes:
        ids = self.pieces.get(text)
        if ids is None:
            letters = text if text.isascii() else text.encode().decode("latin-1").translate(self.symbols)
            ids = packed([token.id for token in self.merge(letters)])
            if len(text) <= LONGEST_HELD:
                if len(self.pieces) >= PIECES_HELD:
                    self.pieces.clear()
                self.pieces[text] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole text; a null text is an empty one."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table of words per Python worker, shared by its tasks."""
    return WordIds(path)
