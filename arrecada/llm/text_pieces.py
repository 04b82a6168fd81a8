"""Cutting text into the pieces that a tokenizer encodes one by one.

Most pieces occur again and again, so tokenizers remember what a piece was
encoded to.  Splitting is the larger part of the work then.  Texts of plain
Latin letters are cut with the standard library's faster patterns; all others
with the full Unicode classes.  Both give the same pieces.
"""

from __future__ import annotations

import re

import regex

#: The split pattern of byte-level vocabularies with 50 thousand entries.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern of the lower-case vocabulary with word ends.
WORD_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SPACE = r"\t-\r "
#: Any character outside ASCII and the Latin letters above, or a separator that
#: pattern languages disagree about.
_SPECIAL = re.compile(rf"[^\x00-\x1b\x20-\x7f{_LETTERS}]")


def _plain(pattern: str) -> re.Pattern:
    """``pattern`` for texts without special characters."""
    for written, meant in ((r"[^\s\p{L}\p{N}]", f"[^{_SPACE}{_LETTERS}0-9]"),
                           (r"[\p{L}]", f"[{_LETTERS}]"), (r"[\p{N}]", "[0-9]"),
                           (r"\p{L}", f"[{_LETTERS}]"), (r"\p{N}", "[0-9]"),
                           (r"\S", f"[^{_SPACE}]"), (r"\s", f"[{_SPACE}]")):
        pattern = pattern.replace(written, meant)
    return re.compile(pattern)


class Splitter:
    """Cuts texts by one pattern."""

    def __init__(self, pattern: str):
        self._plain, self._full = _plain(pattern), regex.compile(pattern)

    def pieces(self, text: str) -> list[str]:
        """The matches of the pattern, in order."""
        return (self._full if _SPECIAL.search(text) else self._plain).findall(text)


def is_plain(text: str) -> bool:
    """Whether ``text`` has only ASCII characters and Latin letters."""
    return not _SPECIAL.search(text)
