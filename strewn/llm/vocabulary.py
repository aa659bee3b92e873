"""Vocabulary of a byte-pair tokenizer file whose words end in a suffix.

A text is lower-cased and cut into words; white space only separates.  Each
word is a row of byte symbols, the last one carrying the end-of-word suffix,
which merges join into tokens.

Encodings are built from *last tokens*: a row of tokens is the encoding of its
text exactly when every two neighbours are stable, that is, when encoding the
two alone gives the same two back.  So the encoding of a prefix is the
encoding of a shorter prefix plus one token.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

# Up to U+017F every letter, digit and blank can be told by range; texts with
# other characters, or with the separators U+001C to U+001F, take the
# tokenizer file's own normalizer and word splitter.
_UNUSUAL = re.compile("[\x1c-\x1fƀ-\U0010ffff]")
_WORDS = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d"
    "|[a-zªµºß-öø-ſ]+"
    "|[0-9²³¹¼½¾]"
    "|[^a-zªµºß-öø-ſ0-9²³¹¼½¾\\s]+"
)
_CACHED_PAIRS = 200_000


def _byte_symbols() -> dict[int, str]:
    """Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_SYMBOLS = _byte_symbols()
_BYTES = {symbol: byte for byte, symbol in _SYMBOLS.items()}


class Vocabulary:
    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.longest = max(map(len, self.ids))
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(model["merges"])}
        self._made = {a + b: (rank, a, b) for (a, b), rank in self._ranks.items()}
        self._special_strings = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self._library = Tokenizer.from_str(spec)
        self._stable: dict[tuple[str, str], bool] = {}

    def words(self, text: str) -> list[str | int]:
        """The text's words, normalized; a special string is its id."""
        if not self._special_strings or not self._special_strings.search(text):
            return self._plain_words(text)
        found: list[str | int] = []
        at = 0
        for match in self._special_strings.finditer(text):
            found += self._plain_words(text[at : match.start()])
            found.append(self.special[match.group()])
            at = match.end()
        return found + self._plain_words(text[at:])

    def _plain_words(self, text: str) -> list[str]:
        if not _UNUSUAL.search(text):
            return _WORDS.findall(text.lower())
        text = self._library.normalizer.normalize_str(text)
        return [bytes(map(_BYTES.__getitem__, word)).decode() for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    @staticmethod
    def symbols(word: str) -> str:
        """A word's UTF-8 bytes, one symbol each."""
        if word.isascii() and word.isprintable():
            return word
        return word.encode().decode("latin-1").translate(_SYMBOLS)

    def merged(self, symbols: list[str]) -> list[str]:
        """Byte-pair encoding by definition: join the earliest merge until none is left."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _check(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart and whole when encoded together; ``left`` may be empty."""
        if left:
            stable = (self._stable.get(("", right)) or self._check("", right)) and self._apart(left, right)
        else:
            symbols = list(right.removesuffix(self.end))
            if right.endswith(self.end):
                symbols[-1] += self.end
            stable = self.merged(symbols) == [right]
        if len(self._stable) >= _CACHED_PAIRS:
            self._stable.clear()
        self._stable[left, right] = stable
        return stable

    def _apart(self, left: str, right: str) -> bool:
        """Undo the merges of two tokens, latest first: none across their border may have come before the one undone."""
        made, never = self._made, len(self._ranks)
        before = never
        while self._ranks.get((left, right), never) >= before:
            of_left, of_right = made.get(left), made.get(right)
            if of_right and (not of_left or of_right[0] >= of_left[0]):
                # Of equal merges the left one comes first, so here an equal one across the border would too.
                before, right = of_right[0] + 1, of_right[1]
            elif of_left:
                before, left = of_left[0], of_left[2]
            else:
                return True
        return False

    def last_token(self, word: str, size: int, starts: list[int], suffix: str = "") -> int:
        """Where the last token of ``word[:size] + suffix`` starts.

        ``starts[i]`` is the start of the last token of ``word[:i]``, for all
        ``i`` below ``size``.
        """
        ids, known = self.ids, self._stable
        for start in range(size - 1, max(-1, size - 1 - self.longest), -1):
            token = word[start:size] + suffix
            if token in ids:
                left = word[starts[start] : start]
                stable = known.get((left, token))
                if stable or stable is None and self._check(left, token):
                    return start
        raise ValueError(f"no token of the vocabulary ends {word[:size]!r}")


def file_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """The parsed vocabulary, once for each Python process."""
    return Vocabulary(spec)


class Recent:
    """A memo of two generations: when the newer is full, it becomes the older and starts afresh.

    What is asked for again moves into the newer one, so frequent words stay and
    memory is bounded by about twice ``size`` entries.
    """

    def __init__(self, size: int):
        self.size = size
        self.known: dict = {}
        self._older: dict = {}

    def missing(self, keys: set) -> set:
        """Make room, bring back what the older generation knows, and return the keys to fill into ``known``."""
        if len(self.known) >= self.size:
            self._older, self.known = self.known, {}
        fresh = keys.difference(self.known)
        older = [key for key in fresh if key in self._older]
        self.known.update({key: self._older[key] for key in older})
        return fresh.difference(older)
