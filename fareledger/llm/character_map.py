"""Text normalization with a SentencePiece precompiled character map, such as its NFKC variant.

The ``tokenizers`` library can read these maps, but it replaces a whole grapheme using the rule for
its first character, which drops combining marks. Like SentencePiece, this uses the longest match.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterator

# Bit masks for a double-array trie unit; the upper bits hold the offset of its children.
_LABEL = 0xFF
_ENDS_A_RULE = 1 << 8
_FAR_OFFSET = 1 << 9
_IS_VALUE = 1 << 31


def _rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield (source, replacement) pairs from a trie of sources followed by the replacements."""
    (size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{size // 4}I", charsmap, 4)
    replacements = charsmap[4 + size :]
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if not unit & _IS_VALUE and (label := unit & _LABEL):
            children[index ^ label].append((bytes([label]), index))
    stack = [(b"", 0)]
    while stack:
        source, index = stack.pop()
        unit = units[index]
        base = index ^ (unit >> 10 << (8 if unit & _FAR_OFFSET else 0))
        if unit & _ENDS_A_RULE:
            start = units[base] & ~_IS_VALUE
            yield source.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [(source + label, child) for label, child in children[base]]


class CharacterMap:
    """Normalizes text from left to right, applying the longest matching rule at each position."""

    def __init__(self, charsmap: bytes):
        self._rules = dict(_rules(charsmap))
        self._longest = max(map(len, self._rules), default=1)
        self._singles = {
            ord(old): new for old, new in self._rules.items() if len(old) == 1
        }
        # A multi-character rule can only match where a character is followed by suffix characters.
        suffix_chars = "".join(
            sorted({char for old in self._rules for char in old[1:]})
        )
        self._cluster = re.compile(
            f"(?s)(.[{re.escape(suffix_chars)}]+)" if suffix_chars else "(?!)"
        )

    def __call__(self, text: str) -> str:
        parts = self._cluster.split(text)
        parts[::2] = [plain.translate(self._singles) for plain in parts[::2]]
        parts[1::2] = ["".join(self._rewritten(cluster)) for cluster in parts[1::2]]
        return "".join(parts)

    def _rewritten(self, cluster: str) -> Iterator[str]:
        pos = 0
        while pos < len(cluster):
            source = cluster[pos : pos + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            yield self._rules.get(source, source)
            pos += len(source)
