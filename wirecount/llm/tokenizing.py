"""Token ids of whole texts from a tokenizer file, with the ids of repeated words remembered.

Two families of tokenizer settings never join characters across the places
where a run of letters and digits, a run of other signs and white space meet.
For them a text is cut there, each distinct piece is encoded once per worker by
the tokenizer itself and the results are strung together. Texts for which such
a cut could change the ids (apostrophes, characters beyond Latin-1, special
tokens written in the text) are encoded at white space or as a whole.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from array import array

# Bytes of pieces and results remembered per worker; the memory is cleared when it is full.
# Texts with a large vocabulary take twice as long with a tenth of it.
REMEMBERED_BYTES = 180 << 20
# What an entry takes besides its piece and result, at most.
_ENTRY_BYTES = 100

_SPACE = r"\t-\r \x85\xa0"
_PIECE = rf"[^\W_]+|(?:[^\w{_SPACE}]|_)+"
# With the white space before a piece kept, or dropped.
_PIECES = {True: rf"[{_SPACE}]*(?:{_PIECE})|[{_SPACE}]+", False: _PIECE}
# Cut at white space only, for any character.
_WIDE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPANS = {True: rf"[{_WIDE}]*[^{_WIDE}]+|[{_WIDE}]+", False: rf"[^{_WIDE}]+"}

# The split pattern of tokenizers that drop white space.
_DROPPING_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _keeps_space(settings: dict) -> bool | None:
    """Whether pieces carry the white space before them; None if texts cannot be cut."""
    splitter = settings.get("pre_tokenizer") or {}
    if splitter.get("type") == "ByteLevel":
        plain = splitter.get("use_regex") and not splitter.get("add_prefix_space") and not settings.get("normalizer")
        return True if plain else None
    parts = splitter.get("pretokenizers") or [{}]
    changes = [x.get("type") for x in (settings.get("normalizer") or {}).get("normalizers", [])]
    if parts[0].get("pattern", {}).get("Regex") == _DROPPING_SPLIT and changes == ["NFC", "Replace", "Lowercase"]:
        return False
    return None


class Memory(dict):
    """Results of ``encode`` by piece, in bounded memory."""

    def __init__(self, encode, size: int) -> None:
        super().__init__()
        self._encode, self._size, self._held = encode, size, 0

    def __missing__(self, piece: str):
        if self._held >= self._size:
            self.clear()
            self._held = 0
        found = self[piece] = self._encode(piece)
        self._held += sys.getsizeof(piece) + sys.getsizeof(found) + _ENTRY_BYTES
        return found


class TextEncoder:
    """Encodes texts as the library of the tokenizer file does, without added special tokens.

    ``path`` is a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model);
    ``size`` is the number of its ids.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_BYTES) -> None:
        self._keeps, self._special = None, []
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._whole = lambda text: model.encode(text, num_threads=1)
            self.size = model.get_piece_size()
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._whole = lambda text: model.encode(text, add_special_tokens=False).ids
            self.size = model.get_vocab_size()
            with open(path, encoding="utf-8") as file:
                settings = json.load(file)
            self._keeps = _keeps_space(settings)
            self._special = [x["content"] for x in settings.get("added_tokens", [])]
        if self._keeps is not None:
            self._pieces = re.compile(_PIECES[self._keeps]).findall
            self._spans = re.compile(_SPANS[self._keeps]).findall
        self._ids = Memory(lambda piece: little_endian(self._whole(piece)), remembered)
        self._counts = Memory(lambda piece: len(self._whole(piece)), remembered)

    def _cut(self, text: str) -> list[str] | None:
        if self._keeps is None or any(x in text for x in self._special):
            return None
        if "'" in text:
            return self._spans(text)
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return self._spans(text)
        elif not self._keeps:
            text = text.lower()
        return self._pieces(text)

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        pieces = self._cut(text)
        if pieces is None:
            return little_endian(self._whole(text))
        remembered = self._ids
        return b"".join([remembered[x] for x in pieces])

    def count(self, text: str) -> int:
        pieces = self._cut(text)
        if pieces is None:
            return len(self._whole(text))
        remembered = self._counts
        return sum([remembered[x] for x in pieces])


def little_endian(ids) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


@functools.cache
def encoder(path: str, remembered: int = REMEMBERED_BYTES) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return TextEncoder(path, remembered)
