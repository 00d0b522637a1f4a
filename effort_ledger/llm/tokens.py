"""Token ids of texts by a byte-level tokenizer file, with a memory of frequent words."""

from __future__ import annotations

import json
import os
import re
import struct

#: A space before a visible character always starts a new pre-token, so texts fall apart there.
_BORDER = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?:\s|\Z)")
#: So does a single line break between visible characters. It is a token of its own, and the word
#: behind it has no space in front. A private character marks such words.
_LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
_AFTER_BREAK = "\ue000"
#: Latin letters, and behind them signs that never join the letters.
_LATIN = re.compile(r"(\ue000?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!\"#$%&()*+,\-./:;<=>?@\[\]^`{|}~]*)")
#: Byte-level models write a visible Latin-1 byte as itself, the others as U+0100 and on, in order.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_SYMBOLS = {byte: 256 + at for at, byte in enumerate(_HIDDEN_BYTES)}
_SPACE_SYMBOL = chr(_BYTE_SYMBOLS[32])
CACHED_WORDS = 600_000
#: Longer words, such as encoded data, are not kept in memory.
CACHED_LENGTH = 64


class _WordCodes(dict):
    """Ids of words as little-endian 32-bit integers, encoded when first looked up."""

    def __init__(self, library) -> None:
        self.library, self.model = library, library.model
        self.line_break = self.whole("\n")
        self.older: dict[str, bytes] = {}
        self.signs: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(word) > CACHED_LENGTH:
            return self._encode(word)
        code = self.older.get(word)  # frequent words outlive a full memory
        if code is None:
            code = self._encode(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = code
        return code

    def whole(self, text: str) -> bytes:
        ids = self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, word: str) -> bytes:
        """A run of letters is one pre-token, so it goes to the library's model directly. Words
        that differ in their last signs share the letters' ids."""
        parts = _LATIN.fullmatch(word)
        if not parts:
            return self.whole("\n" + word[1:] if word[0] == _AFTER_BREAK else " " + word)
        after_break, letters, signs = parts.groups()
        if signs:
            if signs not in self.signs:
                self.signs[signs] = self.whole(signs)
            return self[after_break + letters] + self.signs[signs]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        tokens = self.model.tokenize(letters if after_break else _SPACE_SYMBOL + letters)
        code = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        return self.line_break + code if after_break else code


class WordTokenizer:
    """Encodes like the tokenizers library does for whole texts, but each distinct word once.

    That is exact for byte-level models that split at spaces and do not normalise; texts of
    other models go to the library whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            self.definition = file.read()
        rules = json.loads(self.definition)
        splitter = rules.get("pre_tokenizer") or {}
        self.by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                        and not splitter.get("add_prefix_space") and not rules.get("normalizer"))
        self.codes: _WordCodes | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"codes": None}

    def _split(self, text: str) -> list[str]:
        if not self.by_word or _AFTER_BREAK in text:
            return [text]  # the library takes the text whole
        text = _LINE_BREAK.sub(" " + _AFTER_BREAK, text)
        return _BORDER.split(text) if _ODD_SPACE.search(text) else text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for null."""
        if self.codes is None:
            from tokenizers import Tokenizer

            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.codes = _WordCodes(Tokenizer.from_str(self.definition))
        results = []
        for text in texts:
            first, *others = self._split(text or "")
            results.append(self.codes.whole(first)
                           + b"".join(map(self.codes.__getitem__, others)))
        return results
