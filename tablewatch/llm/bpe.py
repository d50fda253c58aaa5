"""Encoding of whole text columns with a public ``tokenizers`` file, each distinct word once.

Text splits at white space before byte pairs are merged, so the ids of a text are the ids of its words in a
row. A column repeats its words many times; encoding the distinct ones and copying their ids gives exactly
the library's result at a fraction of its cost."""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewatch.llm.frames import ragged_take

# Stretches of letters, stretches of marks and single line breaks: every pre-tokenizer here keeps them apart.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
PART = f"Ġ?[{LETTERS}]+|Ġ?[{MARKS}]+|\n"
PLAIN_WORD = f"\\A[{LETTERS}{MARKS}](?:\n?[{LETTERS}{MARKS}])*\\z"
# A space between two other white-space characters, or after one at the end of a text.
INNER_SPACE = "[\\s\\x0b\\x{85}\\p{Z}] ([\\s\\x0b\\x{85}\\p{Z}]|$)"

REMEMBERED = 1_200_000  # parts and odd words that a worker keeps, about 200 MB; callers with less room ask for fewer


def _byte_alphabet() -> dict[int, str]:
    """The printable stand-in of every byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class ColumnEncoder:
    """Encodes Arrow string columns into flat token ids.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. Whether white space is part of the tokens
    (a leading space belongs to its word) or is dropped is found by encoding a probe."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = len(self._whole(" a")) != len(self._whole("a")) or self._whole(" a") != self._whole("a")
        self.lowers = self._whole("A") == self._whole("a")
        alphabet = _byte_alphabet()
        self.line_break = array("I", self._whole("\n")).tobytes()
        self.parts: dict[str, bytes] = {}
        self.letters = {c: "".join(alphabet[b] for b in chr(c).encode()) for c in range(256)}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> bytes:
        """Ids of one part as ``_words`` names it."""
        if part[0] in "\0\1":
            return array("I", self._whole(" " * ord(part[0]) + part[1:])).tobytes()
        if part == "\n":
            return self.line_break
        if self.lowers:
            part = part[0] + part[1:].lower() if part[0] == "Ġ" else part.lower()
        return array("I", [t.id for t in self.model.tokenize(part if part.removeprefix("Ġ").isascii() else part.translate(self.letters))]).tobytes()

    def _words(self, words: pa.Array, space: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and how many each has; with ``space``, each stands after one.

        Plain words fall into parts that byte pairs never cross, "Ġ" standing for the space before the first. Far fewer parts than
        words differ. Any other word is one part, named by the number of spaces before it (as a control character) and itself."""
        def after(prefix: str) -> pa.Array:
            return pc.binary_join_element_wise(pa.scalar(prefix, words.type), words, pa.scalar("", words.type))

        split = pc.utf8_rtrim(pc.replace_substring_regex(after("Ġ") if space else words, PART, "\\0 "), " ")
        parts = pc.split_pattern(pc.if_else(pc.match_substring_regex(words, PLAIN_WORD), split, after("\1" if space else "\0")), " ")
        bounds = np.asarray(parts.offsets, dtype=np.int64)
        flat = parts.flatten().dictionary_encode()
        names = flat.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        table = list(map(self.parts.get, names))  # known from earlier slices
        for i, ids in enumerate(table):
            if ids is None:
                table[i] = self.parts[names[i]] = self._part(names[i])
        ids, sizes = joined(table)
        codes = np.asarray(flat.indices, dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[bounds - bounds[0]]
        return ids[ragged_take((np.cumsum(sizes) - sizes)[codes], sizes[codes])], np.diff(ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids end."""
        if len(self.parts) > self.remembered:
            self.parts.clear()
        whole = np.zeros(len(texts), dtype=bool)
        for token in self.added:
            whole |= np.asarray(pc.match_substring(texts, token, ignore_case=self.lowers))
        if self.keeps_space:
            whole |= np.asarray(pc.match_substring_regex(texts, INNER_SPACE))
            words = pc.split_pattern(texts, " ")
        else:
            words = pc.ascii_split_whitespace(texts)
        bounds = np.asarray(words.offsets, dtype=np.int64)
        flat = words.flatten().dictionary_encode()
        codes = np.asarray(flat.indices, dtype=np.int64)
        ids, lengths = self._words(flat.dictionary, self.keeps_space)
        firsts, bounds = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
        if self.keeps_space and len(codes):  # the first word of a text has no space before it
            opening = pc.take(flat.dictionary, pa.array(codes[firsts])).dictionary_encode()
            codes[firsts] = len(lengths) + np.asarray(opening.indices, dtype=np.int64)
            more, sizes = self._words(opening.dictionary, False)
            ids, lengths = np.concatenate([ids, more]), np.concatenate([lengths, sizes])
        starts = np.cumsum(lengths) - lengths
        sizes = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        out = ids[ragged_take(starts[codes], sizes)]
        if whole.any():
            parts = np.split(out, ends[:-1])
            for i in np.flatnonzero(whole):
                parts[i] = np.array(self._whole(texts[i].as_py()), dtype=np.uint32)
            out, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        return out, ends


def joined(table: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all entries in a row, and how many each has."""
    return np.frombuffer(b"".join(table), dtype=np.uint32), np.fromiter(map(len, table), dtype=np.int64, count=len(table)) // 4


@functools.lru_cache(maxsize=4)
def encoder_of(tokenizer_json: str, remembered: int = REMEMBERED) -> ColumnEncoder:
    """One encoder per tokenizer and Python worker."""
    return ColumnEncoder(tokenizer_json, remembered)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
