"""Tokenize each distinct word once: texts are cut where no token can cross."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

# A single space between two characters that are not white space. Byte-level
# pre-tokenizers always start a new piece there, so both sides are independent.
BOUNDARY = re.compile(r" (?=\S)(?<=\S )")
SECTION = 1_000_000  # characters of a text that are held as words at a time


def sections(text: str, length: int = SECTION) -> Iterator[str]:
    """Cut a long text at word boundaries into sections of about ``length`` characters.

    Each section but the first has lost the space before it.
    """
    start = 0
    while len(text) - start > length and (cut := BOUNDARY.search(text, start + length)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:] if start else text


def cost(words: list, values: list) -> int:
    """About how many bytes entries of a word table take."""
    ids = sum(map(len, values)) if values and isinstance(values[0], bytes) else 0
    return 200 * len(words) + 2 * sum(map(len, words)) + ids


class WordTable:
    """What ``learn`` gives for each distinct word, kept until it takes about ``limit`` bytes.

    A word that opens a text is looked up as ``(word,)``, since the others have
    a space before them. ``split`` cuts a section of text into words.
    """

    def __init__(
        self, learn: Callable[[list], Iterable], join: Callable, split: Callable = BOUNDARY.split, limit: int = 40_000_000
    ):
        self.learn, self.join, self.split, self.limit, self.known, self.size = learn, join, split, limit, {}, 0

    def add(self, words: set) -> None:
        new = list(words.difference(self.known))
        if self.size > self.limit:
            self.known = {w: self.known[w] for w in words.intersection(self.known)}
            self.size = cost(list(self.known), list(self.known.values()))
        values = list(self.learn(new))
        self.size += cost(new, values)
        self.known.update(zip(new, values, strict=True))

    def fold(self, texts: Iterable[str | None]) -> list:
        """The joined values of each text's words (null counts as empty)."""
        out: list[list] = []
        held: list[tuple[int, list]] = []
        size = 0

        def flush() -> None:
            self.add({w for _, words in held for w in words})
            for i, words in held:
                out[i].append(self.join(map(self.known.__getitem__, words)))
            held.clear()

        for i, text in enumerate(texts):
            out.append([])
            for k, section in enumerate(sections(text or "")):
                words: list = self.split(section)
                if k == 0:
                    words[0] = (words[0],)
                held.append((i, words))
                size += len(section)
                if size > SECTION:
                    flush()
                    size = 0
        flush()
        return [self.join(x) for x in out]
