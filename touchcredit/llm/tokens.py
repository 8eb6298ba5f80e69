"""Tokenizes whole texts inside tasks.

No token of the tokenizers used here crosses white space, so the tokens of a
text are those of its words in a row. Each Python worker keeps the tokens of
the words it has met, which saves most of the work: words repeat.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from string import ascii_letters
from struct import pack

WORDS_KEPT = 400_000
WORDS_AT_ONCE = 200_000


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer file's text, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    It is read once and travels with the tasks, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def parts(word: bytes) -> tuple[bytes, bytes]:
    """A word of letters without the punctuation after it, and that; any other word whole."""
    stem = word.rstrip(b".,;:!?")
    if stem.isalpha():  # of bytes: ASCII letters
        return stem.lower(), word[len(stem) :]
    if stem.decode("utf-8", "replace").isalpha():
        return stem, word[len(stem) :]
    return word, b""


class WordTokens(dict):
    """From a word (UTF-8) to its token ids, as little-endian unsigned 32-bit numbers.

    Where the tokenizer parts letters from punctuation and lowers all letters,
    "word", "Word" and "word," have their letters' tokens in common, and
    ASCII letters go straight to its model, which saves over half of the time.
    """

    def __init__(self, spec: str):
        super().__init__({b"": b""})
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.parts_letters = all(self.pieces(f"{ascii_letters}{mark}") == [ascii_letters.lower(), mark] for mark in ".,;:!?")

    def pieces(self, word: str) -> list[str]:
        """What the tokenizer hands to its model for a word."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        plain = normalizer.normalize_str(word) if normalizer else word
        return [piece for piece, _ in splitter.pre_tokenize_str(plain)] if splitter else [plain]

    def learn(self, words: set[bytes]) -> None:
        """Tokenizes the words that are not known yet, all at once."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self[b""] = b""
        split = parts if self.parts_letters else lambda word: (word, b"")
        missing = {w: split(w) for w in words if w not in self}
        new = {p for pair in missing.values() for p in pair if p not in self}
        letters = [p for p in new if p.isalpha()] if self.parts_letters else []
        model = self.tokenizer.model
        self.update((p, packed_ids([t.id for t in model.tokenize(p.decode())])) for p in letters)
        others = list(new.difference(letters))
        encoded = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in others], add_special_tokens=False)
        self.update((p, packed_ids(e.ids)) for p, e in zip(others, encoded))
        self.update((w, self[stem] + self[tail]) for w, (stem, tail) in missing.items())

    def each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The token ids of each text, without special tokens at its ends."""
        held, size = [], 0
        for text in texts:
            held.append((text or "").encode("utf-8", "surrogatepass").split())  # bytes: ASCII white space only
            size += len(held[-1])
            if size > WORDS_AT_ONCE:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        self.learn(set().union(*texts))
        for words in texts:
            yield b"".join(map(self.__getitem__, words))


def packed_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@cache
def word_tokens(spec: str) -> WordTokens:
    """This worker's word store for a tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(spec)
