"""Byte-level BPE over memoised text units: token ids, and exact token counts at every prefix.

A text is cut before every space that follows a non-blank character. The byte-level split
pattern always has a boundary there, so units encode alone exactly as they do inside the text,
and a unit that a worker has met before needn't be encoded again. The memo only saves time:
once it is full, units outside it are encoded each time.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache

import ahocorasick
import regex
from tokenizers import Tokenizer

MEMO_UNITS = 300_000
# Longer units are not kept.
MEMO_CHARS = 64

# The split pattern of the byte-level BPE vocabularies this module reads.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space after another blank. It begins with the space, which is quick to find.
_LOOSE_SPACE = re.compile(r" (?<=\s )")
# Blanks to Python but not to the split pattern.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# The usual unit: a word and the marks after it, which are a piece each.
_WORD_AND_MARKS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_BLANK_RUN = regex.compile(r"\s{2,}(?=\S)")
# Contractions whose two-character prefix splits into two pieces.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def single_spaced(text: str) -> bool:
    """Whether every space in the text begins a unit and follows another one."""
    return text[:1] != " " and not _LOOSE_SPACE.search(text) and not any(c in text for c in _SEPARATORS)


def split_units(text: str) -> list[str]:
    """The text's units, in order; joined they are the text."""
    first, *rest = text.split(" ")
    units = [first] if first else []
    if single_spaced(text):
        units.extend([" " + part for part in rest])
        return units
    for part in rest:
        if units and not units[-1][-1].isspace():
            units.append(" " + part)
        elif units:
            units[-1] += " " + part
        else:
            units.append(" " + part)
    return units


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Memo(dict[str, bytes]):
    """Token ids of units, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = self._encode(unit)
        if len(self) < MEMO_UNITS and len(unit) <= MEMO_CHARS:
            self[unit] = ids
        return ids


class PrefixVocabulary:
    """Encodes with a byte-level BPE tokenizer file and counts tokens at every prefix."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._symbol = {b: c for c, b in _byte_symbols().items()}
        self._special = sorted({t.content for t in self.tokenizer.get_added_tokens_decoder().values()})
        self._text = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                      if token not in self._special}
        self._model = self.tokenizer.model
        self._follows: dict[tuple[int, int], bool] = {}
        self._units = _Memo(self._encode_unit)
        self._spaced = _Memo(lambda unit: self._encode_unit(" " + unit))  # units by what follows their space
        self._pieces = _Memo(self._encode_piece)
        self._steps: dict[str, bytes] = {}

    @cached_property
    def _endings(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each byte, longest first. Bytes stand as Latin-1 characters."""
        symbols, endings = _byte_symbols(), ahocorasick.Automaton()
        for i, token in self._text.items():
            endings.add_word("".join([chr(symbols[c]) for c in token]), (i, len(token)))
        endings.make_automaton()
        return endings

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self._special)

    # --- ids ---------------------------------------------------------------------------

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        encoded = []
        for text in texts:
            if self.has_special(text):
                encoded.append(_little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids))
            elif single_spaced(text):
                first, *rest = text.split(" ")
                encoded.append(b"".join([self._units[first] if first else b"", *map(self._spaced.__getitem__, rest)]))
            else:
                encoded.append(b"".join(map(self._units.__getitem__, split_units(text))))
        return encoded

    def _encode_unit(self, unit: str) -> bytes:
        if usual := _WORD_AND_MARKS.fullmatch(unit):
            word, marks = usual.groups()
            return self._pieces[word] + self._pieces[marks] if marks else self._encode_piece(word)
        if max(unit) < "\u0500":
            return b"".join(map(self._pieces.__getitem__, PIECES.findall(unit)))
        # Where versions of Unicode may differ, the library splits.
        return _little_endian(self.tokenizer.encode(unit, add_special_tokens=False).ids)

    def _encode_piece(self, piece: str) -> bytes:
        if piece[1:].isalpha() and piece.isascii():  # letters stand for themselves
            symbols = piece.replace(" ", self._symbol[32])
        else:
            symbols = "".join([self._symbol[b] for b in piece.encode()])
        return _little_endian([t.id for t in self._model.tokenize(symbols)])

    # --- counts at every prefix -----------------------------------------------------------

    def _joins_cleanly(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their texts are encoded as one."""
        pair = (left, right)
        if (known := self._follows.get(pair)) is None:
            both = self._model.tokenize(self._text[left] + self._text[right])
            known = [t.id for t in both] == [left, right]
            if len(self._follows) < MEMO_UNITS:
                self._follows[pair] = known
        return known

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token counts of piece[:1], piece[:2], ... by dynamic programming.

        The encoding of a prefix ends in the one token that joins cleanly to the last token of
        the encoding before it, so a prefix costs one more token than that shorter prefix."""
        last: list[int] = []
        counts: list[int] = []
        follows, clean = self._follows, self._joins_cleanly
        for end, (token, size) in self._endings.iter(piece.decode("latin-1")):
            if end < len(last):
                continue
            if end > len(last):
                break
            start = end - size
            if start < 0:
                last.append(token)
                counts.append(1)
            elif follows.get((last[start], token)) or clean(last[start], token):
                last.append(token)
                counts.append(counts[start] + 1)
        if len(last) < len(piece):
            raise ValueError("the vocabulary can't encode this text")
        return counts

    def unit_counts(self, unit: str) -> list[int]:
        """Token counts after each byte of a text without special strings. At a byte inside a
        character the count is that of the bytes so far."""
        counts: list[int] = []
        total = 0
        for piece in PIECES.findall(unit):
            inner = self.piece_counts(piece.encode())
            if piece in _LONG_CONTRACTIONS:
                inner[1] = 2
            counts.extend([total + c for c in inner])
            total += inner[-1]
        # A blank run that ends a prefix is one piece; before more text its last blank is apart.
        for run in _BLANK_RUN.finditer(unit):
            start = len(unit[:run.start()].encode())
            run_counts = self.piece_counts(run[0].encode())
            before = counts[start - 1] if start else 0
            width = len(run[0][-1].encode())
            end = start + len(run_counts)
            counts[end - width:end] = [before + c for c in run_counts[-width:]]
        return counts

    def _unit_steps(self, unit: str) -> bytes:
        steps = self._steps.get(unit)
        if steps is None:
            pieces = PIECES.findall(unit)
            if len(pieces) == 1 or _BLANK_RUN.search(unit):
                steps = _differences(self.unit_counts(unit))
            else:  # a word is met again with other marks around it
                steps = b"".join(map(self._unit_steps, pieces))
            if len(unit) <= MEMO_CHARS and len(self._steps) < MEMO_UNITS:
                self._steps[unit] = steps
        return steps

    def prefix_steps(self, text: str) -> bytes:
        """How the token count changes with each byte of the text, as little-endian signed
        16-bit integers: the sum of the first n is the exact token count of the first n bytes."""
        if not self.has_special(text):
            known = self._steps
            units = split_units(text)
            try:
                return b"".join([known[u] for u in units])
            except KeyError:
                return b"".join(map(self._unit_steps, units))
        return _differences(self._special_counts(text))

    def _special_counts(self, text: str) -> list[int]:
        """Prefix counts of a text holding special strings, which are one token once complete
        and ordinary text until then."""
        counts: list[int] = []
        parts = regex.split("(" + "|".join(map(regex.escape, self._special)) + ")", text)
        for plain, special in zip(parts[::2], [*parts[1::2], ""]):
            total = counts[-1] if counts else 0
            own = self.unit_counts(plain) if plain else []
            counts.extend([total + c for c in own])
            if special:
                tail = PIECES.findall(plain)[-1] if plain else ""
                size = len(tail.encode())
                before = total + (own[-1] - self.piece_counts(tail.encode())[-1] if own else 0)
                opened = self.unit_counts(tail + special)[size:]
                counts.extend([before + c for c in opened[:-1]])
                counts.append(total + (own[-1] if own else 0) + 1)
        return counts


def _little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _differences(counts: list[int]) -> bytes:
    return struct.pack(f"<{len(counts)}h", *map(int.__sub__, counts, [0, *counts]))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> PrefixVocabulary:
    """One vocabulary for each Python worker and file."""
    return PrefixVocabulary(path)
