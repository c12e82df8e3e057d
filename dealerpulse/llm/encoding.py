"""Token ids of whole texts, word by word, with each distinct word encoded once per worker process.

Byte-pair encoders first split a text into words and then merge inside each word, so the ids of a text are
the ids of its words in a row.  Text repeats its words, so looking them up is several times faster than
encoding them again.  Which cuts are safe depends on the tokenizer's own splitting rule; a tokenizer with
another rule encodes whole texts, as does any tokenizer where a text holds the string of an added token.
"""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator

#: A run of white space but for its last character, or a word with the white space character before it.
RUNS = re.compile(r"[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]?[\S\x1c-\x1f]+")
#: Latin letters, and the marks after them, which never join them in a token.
STEM_AND_MARKS = re.compile(r"(\n?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?*#$%&|)]+)")
LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
#: Byte-level vocabularies write a byte as the printable Latin-1 character of that code; the others follow from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = [byte for byte in range(256) if byte not in PRINTABLE]
BYTE_CHARS = "".join(chr(byte if byte in PRINTABLE else 256 + OTHERS.index(byte)) for byte in range(256))
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
CHUNK_CHARS = 1 << 20


def _chunks(text: str) -> Iterator[str]:
    """A very long text in parts of about a million characters, cut before single spaces."""
    start = 0
    while len(text) - start > CHUNK_CHARS and (cut := SINGLE_SPACE.search(text, start + CHUNK_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class WordIds(dict):
    """Remembers the ids of words; ``learn`` gives those of a new one."""

    def __init__(self, learn: Callable[[str], bytes | None]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes | None:
        self[word] = ids = self.learn(word)
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizer of the ``tokenizers`` library.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False).ids``, so the string of an added token
    gives that token's id.  At most ``limit`` words are remembered.
    """

    def __init__(self, tokenizer_json: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.limit = limit
        self.words = WordIds(self._learn)
        self.others: dict[str, bytes] = {}
        spec = json.loads(tokenizer_json)
        split, normalizer = spec.get("pre_tokenizer") or {}, spec.get("normalizer") or {}
        first = (split.get("pretokenizers") or [{}])[0]
        added = spec.get("added_tokens") or []
        self.added = [token["content"] for token in added]
        # Tokens that are looked for in normalised text cannot be found in the text as it stands.
        plain = not any(token.get("normalized") for token in added)
        self.keeps_space = (plain and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                            and not split.get("add_prefix_space") and not normalizer)
        self.drops_space = (plain and first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
                            and any(n.get("type") == "Lowercase" for n in normalizer.get("normalizers", [])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; a null text counts as an empty one."""
        return [self._encode_text(text) if text else b"" for text in texts]

    def _encode_text(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._whole([text])[0]
        return b"".join(map(self._encode_chunk, _chunks(text)))

    def _encode_chunk(self, text: str) -> bytes:
        if self.drops_space:
            pieces = text.replace("\n", " ").split(" ")
        elif self.keeps_space:
            pieces = text.replace("\n", " \n").split(" ")
        else:
            return self._whole([text])[0]
        head = b""
        if self.keeps_space:
            start = pieces.pop(0)
            head = self._other(start) if start else b""
        if len(self.words) > self.limit:
            self.words.clear()
        try:
            return head + b"".join(map(self.words.__getitem__, pieces))
        except TypeError:  # white space that belongs together lies between the words
            return b"".join(map(self._other, RUNS.findall(text)))

    def _learn(self, word: str) -> bytes | None:
        """The ids of a word that stands after a space, or starts with its own line break.

        A word with trailing marks has the ids of the word and then those of the marks.  White space that would
        join what stands before it gives None.
        """
        if LETTERS.fullmatch(word):
            return self._word(word)
        if marked := STEM_AND_MARKS.fullmatch(word):
            return self.words[marked[1]] + self._other(marked[2])
        if self.drops_space:
            return self._other(word)
        if not word or word == "\n" or word[word[0] == "\n":][:1].isspace():
            return None
        return self._whole([word if word[0] == "\n" else f" {word}"])[0]

    def _word(self, letters: str) -> bytes:
        """The ids of a word of letters after a space, straight from the merges."""
        text = letters.lower() if self.drops_space else f" {letters}"
        merged = self.model.tokenize(charmap_decode(text.encode(), "strict", BYTE_CHARS)[0])
        return array("I", [token.id for token in merged]).tobytes()

    def _other(self, piece: str) -> bytes:
        """The ids of a piece as it stands."""
        if piece not in self.others:
            if len(self.others) > self.limit // 16:
                self.others.clear()
            self.others[piece] = self._whole([piece])[0]
        return self.others[piece]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_ENCODERS: dict[int, WordEncoder] = {}


def worker_encoder(tokenizer_json: str, limit: int = 1_000_000) -> WordEncoder:
    """This process's encoder for a tokenizer, kept between tasks."""
    key = hash((tokenizer_json, limit))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json, limit)
    return _ENCODERS[key]
