"""Token ids of many texts, with the ids of repeated words remembered."""

from __future__ import annotations

import json
import re
from array import array

from tokenizers import Tokenizer

WORDS_KEPT = 600_000
SPACE_AFTER_SPACE = re.compile(r"\s ").search
_loaded: dict[str, WordEncoder] = {}


class KeptWords(dict):
    """The ids of pieces of text as they follow a space, found when first asked for.

    Letters on end are one unit to the tokenizer, so its model gets them directly; a comma or full
    stop after them is a unit of its own.  All other pieces are encoded as texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.encode = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self.tokenize = tokenizer.model.tokenize
        self.marks = {mark: self.encode(mark) for mark in ",."}
        # The vocabulary writes bytes as characters: printable ones as themselves, the others from U+0100 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self.characters = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in plain)}

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            unit = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
            ids = array("I", [x.id for x in self.tokenize("\u0120" + unit)]).tobytes()
        elif piece[-1:] in self.marks and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self.marks[piece[-1]]
        else:
            ids = self.encode(" " + piece)
        self[piece] = ids
        return ids


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct word mostly once.

    A byte-level tokenizer that splits by its standard pattern never joins a space to the word
    before it.  Texts can therefore be cut before such spaces, and the ids of each piece kept.
    With any other tokenizer, whole texts are encoded.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        split = rules.get("pre_tokenizer") or {}
        by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                   and not split.get("add_prefix_space") and not rules.get("normalizer"))
        self.kept = KeptWords(self.tokenizer) if by_word else None

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.kept is None:
            return self.whole(texts)
        if len(self.kept) > WORDS_KEPT:
            self.kept.clear()
        # A first piece has no space before it, so it isn't looked up among the others.
        cut = [re.split(r"(?<=\S) ", t) if SPACE_AFTER_SPACE(t) or t[:1] == " " else t.split(" ") for t in texts]
        first = self.whole([pieces.pop(0) for pieces in cut])
        ids_of = self.kept.__getitem__
        return [start + b"".join(map(ids_of, pieces)) for start, pieces in zip(first, cut)]


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in each worker process."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]
