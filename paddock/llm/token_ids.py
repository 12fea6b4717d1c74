"""Token ids of whole texts from a word-level BPE tokenizer file."""

import os
import re
import string
from array import array

from tokenizers import Tokenizer

# Marks that a word may end in: all of ASCII but the apostrophe, which can start a suffix.
_MARKS = string.punctuation.replace("'", "")
# The parts of lower-case Latin-1 text: runs of letters, single digits, suffixes, runs of marks.
_LETTER, _DIGIT = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
_PARTS = re.compile(f"[{_LETTER}]+|[{_DIGIT}]|'(?:[stmd]|re|ve|ll)|[^ \t-\r\x85\xa0{_LETTER}{_DIGIT}]+").findall
# Every Latin-1 character between letters, digits and marks.
_PROBE = " ".join(f"a{c}B 1{c}'s &{c}'re,{c}{c}" for c in map(chr, range(256)))


def _is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class _Letters(dict):
    """How the tokenizer's model sees a single letter; empty where its neighbours matter."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, letter: str) -> str:
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(letter))
        alone = len(parts) == 1 and letter < "\u0590"  # later scripts have letters that merge
        self[letter] = parts[0][0] if alone else ""
        return self[letter]


class WordEncoder(dict):
    """Ids of a text as packed little-endian integers of `width` (2 or 4) bytes.

    For tokenizers that drop white space and never join characters across it,
    a text's ids are those of its words one after another. Words repeat, so
    each is encoded once and kept, up to `max_words` of them and none beyond 64
    characters, which bounds the store at about 40 MB for 200,000. Beyond that the newest
    go, since frequent words come early; this changes no result.

    Latin-1 text is cut further, into lower-case words, digits and marks, if the
    tokenizer does the same: these repeat more often than words with their marks.
    """

    def __init__(self, path: str, width: int = 4, max_words: int = 200_000):
        super().__init__()
        self.tokenizer, self.width, self.max_words = Tokenizer.from_file(path), width, max_words
        self.model, self.letters = self.tokenizer.model, _Letters(self.tokenizer)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts_latin = [[part] for part in self._split(_PROBE)] == [self._split(part) for part in _PARTS(_PROBE.lower())]

    def _split(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and all(letters := [*map(self.letters.__getitem__, word)]):
            packed = self._pack([token.id for token in self.model.tokenize("".join(letters))])
        # Letters and the marks after them are split anyway, unless the last letter becomes several characters.
        elif (body := word.rstrip(_MARKS)) != word and body.isalpha() and self.letters[body[-1]]:
            packed = self[body] + self[word[len(body) :]]
        else:
            packed = self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def _pack(self, ids: list[int]) -> bytes:
        return array("I" if self.width == 4 else "H", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > self.max_words:
            for word in list(self)[self.max_words * 3 // 4 :]:
                del self[word]
        if self.cuts_latin and _is_latin(text) and not any(token in text for token in self.added):
            return b"".join(map(self.__getitem__, _PARTS(text.lower())))
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[tuple, WordEncoder] = {}


def encoder(path: str, width: int = 4, max_words: int = 200_000) -> WordEncoder:
    """The Python worker's encoder for a tokenizer file, kept from task to task."""
    if (path, width, max_words) not in _encoders:
        _encoders[path, width, max_words] = WordEncoder(path, width, max_words)
    return _encoders[path, width, max_words]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
