"""Split texts into the words that the public byte-pair tokenizers work on.

The tokenizers library classes characters by its own version of the Unicode tables.  The
patterns below state its letters and digits up to U+02AF outright; a character beyond that is
classed once, by asking the library, and stands in the pattern as a character of that class.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ʯ"
DIGITS = "0-9²³¹¼-¾"
SPACES = "\t-\r \u0085\u00a0"
SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"

# Words with their leading space; runs of white space are words too.
SPACED_WORDS = re.compile(
    f"{SUFFIXES}| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
# Words without white space, digits one by one.
BARE_WORDS = re.compile(f"{SUFFIXES}|[{LETTERS}]+|[{DIGITS}]|[^{SPACES}{LETTERS}{DIGITS}]+")

_BEYOND = re.compile("[^\0-ʯ]")


class _StandIns(dict):
    """Code point -> itself up to U+02AF, else a character of the same class."""

    def __missing__(self, code: int) -> int:
        if code <= 0x2AF:
            stand_in = code
        else:
            def joined(text: str) -> bool:
                return len(_library_splitter().pre_tokenize_str(text)) == 1

            char = chr(code)
            stand_in = ord("a" if joined("a" + char) else "0" if joined("0" + char) else "!" if joined("!" + char) else "\v")
        self[code] = stand_in
        return stand_in


@lru_cache(maxsize=1)
def _library_splitter():
    from tokenizers.pre_tokenizers import ByteLevel

    return ByteLevel(add_prefix_space=False, use_regex=True)


_STAND_INS = _StandIns()


def split_words(text: str, pattern: re.Pattern[str]) -> list[str]:
    """The words of ``text`` by one of the patterns above, in order."""
    if _BEYOND.search(text) is None:
        return pattern.findall(text)
    return [text[m.start():m.end()] for m in pattern.finditer(text.translate(_STAND_INS))]


# Whether a character up to U+02AF is white space.
_BLANK = np.array([re.match(f"[{SPACES}]", chr(c)) is not None for c in range(0x2B0)])


def blank_characters(text: str) -> np.ndarray:
    """Which characters of ``text`` are white space, and so part of no bare word."""
    if _BEYOND.search(text) is not None:
        text = text.translate(_STAND_INS)
    return _BLANK[np.frombuffer(text.encode("utf-32-le"), "<u4")]
