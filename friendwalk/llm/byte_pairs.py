"""Byte-level BPE: vectorised splitting, cached pair merging, decoding.

Texts are split into pre-tokens without a regular expression. Each code
point gets a class; each class is a transition function of a small automaton
whose state says which kind of pre-token is open. Functions compose, and
composing is associative, so the state before every character of a long
string comes from a blocked scan over numpy arrays. A character starts a
pre-token where the automaton says so. The slices are then encoded by
merging byte pairs in rank order, once per distinct slice and task. The place
of every slice is kept beside the ids, so any part of a text can be decoded
from the ids of the slices it touches.

The split equals this pattern's matches:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import math
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendwalk.llm.texts import with_text_columns

# Classes of a character; those from JOINING on depend on what follows it.
LETTER, NUMBER, OTHER, SPACE, JOINING, ALONE, SHORT, LONG, BREAK = range(9)
# States: what is open after a character. FRESH: nothing; REST_1 and REST_2: letters left of a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, JOINED, REST_1, REST_2 = range(8)

_LONGEST = 1 << 15  # characters scanned at once; longer texts are scanned alone


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a pre-token starts, by class and state."""
    into = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACES, JOINING: JOINED,
            ALONE: FRESH, SHORT: REST_1, LONG: REST_2, BREAK: FRESH}
    after = np.array([[into[c]] * 8 for c in range(9)], np.uint8)
    starts = np.ones((9, 8), bool)
    for c, open_run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        starts[c, [open_run, JOINED]] = False
    starts[SPACE, IN_SPACES] = False
    for c in (SHORT, LONG):  # inside a run of other characters an apostrophe is one of them
        starts[c, [IN_OTHERS, JOINED]] = False
        after[c, [IN_OTHERS, JOINED]] = IN_OTHERS
    starts[LETTER, [REST_1, REST_2]] = False
    after[LETTER, [REST_1, REST_2]] = FRESH, REST_1
    return after, starts


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The automaton's function monoid, as flat tables for look-ups over arrays.

    Returns whether a pre-token starts at ``class * 8 + state``, the state
    that each function leads to from the start, the composition "first f, then
    g" at ``f * n + g``, and the function of each class.
    """
    after, starts = _automaton()
    rows, number_of_class = [], []
    numbers: dict[tuple, int] = {}
    for row in map(tuple, after.tolist()):
        if row not in numbers:
            numbers[row] = len(rows)
            rows.append(row)
        number_of_class.append(numbers[row])
    table: dict[tuple[int, int], int] = {}
    grown = True
    while grown:
        grown = False
        for f in range(len(rows)):
            for g in range(len(rows)):
                if (f, g) not in table:
                    made = tuple(rows[g][s] for s in rows[f])
                    if made not in numbers:
                        numbers[made] = len(rows)
                        rows.append(made)
                        grown = True
                    table[f, g] = numbers[made]
    compose = np.zeros((len(rows), len(rows)), np.uint8)
    for (f, g), made in table.items():
        compose[f, g] = made
    return (starts.reshape(-1), np.array([row[FRESH] for row in rows], np.uint8), compose.reshape(-1),
            np.array(number_of_class, np.uint8))


def scan_functions(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of the functions up to and with each position, by a blocked scan."""
    n, width, base = len(functions), 64, np.uint16(math.isqrt(len(compose)))
    if n <= width:
        out = functions.tolist()
        for k in range(1, n):
            out[k] = int(compose[out[k - 1] * int(base) + out[k]])
        return np.array(out, np.uint8)
    blocks = -(-n // width)
    padded = np.zeros(blocks * width, np.uint8)
    padded[:n] = functions
    grid = np.ascontiguousarray(padded.reshape(blocks, width).T)
    for k in range(1, width):
        grid[k] = compose.take(grid[k - 1] * base + grid[k])
    carried = scan_functions(grid[-1], compose)
    grid[:, 1:] = compose.take(carried[:-1] * base + grid[:, 1:])
    return grid.T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space, or other; one more for the break between texts.

    Unicode versions differ in which code points are letters, so the classes
    are those of the tokenizer library: an encoding of single bytes returns
    what its pattern matches and skips the rest.
    """
    classes = np.full(0x110001, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, name in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        single = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)},
                                   special_tokens={})
        matched = bytes(single.encode_ordinary(everything)).decode("utf-8")
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = name
    classes[0x110000] = BREAK
    return classes


def token_starts(points: np.ndarray) -> np.ndarray:
    """Positions at which a pre-token (or a break) starts, for code points that end in a break."""
    classes = character_classes().take(points)
    space = classes == SPACE
    following = np.append(classes[1:], BREAK)
    last = space & (following != SPACE) & (following != BREAK)
    classes[last] = np.where(points[last] == 32, JOINING, ALONE)
    marks = np.flatnonzero(points == 39)
    if len(marks):
        padded = np.append(points, [0x110000] * 2)
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), bool)
        for pair in ("re", "ve", "ll"):
            long |= (one == ord(pair[0])) & (two == ord(pair[1]))
        classes[marks[short]] = SHORT
        classes[marks[long]] = LONG
    starts, from_start, compose, number_of_class = _functions()
    before = np.zeros_like(classes)  # the first character finds the state FRESH
    before[1:] = from_start.take(scan_functions(number_of_class.take(classes), compose))[:-1]
    return np.flatnonzero(starts.take(classes * np.uint8(8) + before))


def piece_bounds(texts: list[str]) -> Iterator[tuple[bytes, list[int], np.ndarray]]:
    """Per text, where its pre-tokens start, and where the last one ends.

    Yields the UTF-8 bytes of a string that holds the text, the places as
    offsets in these bytes, and the same places as characters of the text.
    """
    group: list[str] = []
    size = 0
    for text in [*texts, None]:
        if group and (text is None or size + len(text) > _LONGEST):
            joined = "\0".join(group) + "\0"
            points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
            ends = np.cumsum([len(t) + 1 for t in group]) - 1
            points[ends] = 0x110000
            starts = token_starts(points)
            at = np.searchsorted(starts, ends).tolist()
            places = starts
            data = joined.encode("utf-8", "surrogatepass")
            if len(data) > len(joined):
                points[ends] = 0
                widths = 1 + (points > 0x7F) + (points > 0x7FF).view(np.uint8) + (points > 0xFFFF)
                starts = (np.cumsum(widths) - widths)[starts]
            bounds = starts.tolist()
            first = 0
            for last in at:
                yield data, bounds[first:last + 1], places[first:last + 1] - places[first]
                first = last + 1
            group, size = [], 0
        if text is not None:
            group.append(text)
            size += len(text) + 1


def _visible_bytes() -> list[str]:
    """The character that spells each byte in vocabulary files: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


BYTE_TO_CHAR = _visible_bytes()


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a ``.tiktoken`` rank file or a ``.json`` tokenizer file (without special tokens).

    In both kinds a lower id means an earlier merge.
    """
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    to_byte = {c: b for b, c in enumerate(BYTE_TO_CHAR)}
    return {bytes(to_byte[c] for c in token): k for token, k in content["model"]["vocab"].items()
            if token not in special}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: the pair with the lowest rank merges first, the leftmost among equals."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 300:
        return _merge_long(piece, ranks)
    rank, never = ranks.get, len(ranks) + 1_000_000
    starts = list(range(len(piece) + 1))
    pairs = [rank(piece[k:k + 2], never) for k in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < never:
        k = pairs.index(least)
        del starts[k + 1], pairs[k]
        if k < len(pairs):
            pairs[k] = rank(piece[starts[k]:starts[k + 2]], never)
        if k:
            pairs[k - 1] = rank(piece[starts[k - 1]:starts[k + 1]], never)
    return [ranks[piece[a:b]] for a, b in pairwise(starts)]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long pre-tokens: a heap keeps the time near proportional to their length."""
    ends = list(range(1, len(piece) + 1))  # end of the part that starts at each byte; 0: merged away
    before = list(range(-1, len(piece) - 1))
    heap = [(r, k, k + 2) for k in range(len(piece) - 1) if (r := ranks.get(piece[k:k + 2])) is not None]
    heapq.heapify(heap)
    size = len(piece)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or middle >= size or ends[middle] != end:
            continue  # one of the two parts has merged since
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            if (r := ranks.get(piece[start:ends[end]])) is not None:
                heapq.heappush(heap, (r, start, ends[end]))
        if (previous := before[start]) >= 0 and (r := ranks.get(piece[previous:end])) is not None:
            heapq.heappush(heap, (r, previous, end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class PieceIds(dict):
    """Ids of each pre-token as little-endian 32-bit bytes; the first 300,000 short ones are remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = merge_pairs(piece, self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < 300_000 and len(piece) < 50:
            self[piece] = packed
        return packed


class EncodedText(NamedTuple):
    """A text's ids as little-endian 32-bit bytes, and its slices.

    ``slice_chars`` holds the character at which each slice starts and
    ``slice_ids`` the number of ids before it; both end with the text's total.
    """

    ids: bytes
    slice_chars: np.ndarray
    slice_ids: np.ndarray


def encode_texts(texts: list[str], cache: PieceIds) -> list[EncodedText]:
    """Ids and slices of each text."""
    encoded = []
    for data, bounds, places in piece_bounds(texts):
        parts = [cache[data[a:b]] for a, b in pairwise(bounds)]
        before = np.zeros(len(bounds), np.int32)
        np.cumsum(np.fromiter(map(len, parts), np.int32, len(parts)) >> 2, out=before[1:])
        encoded.append(EncodedText(b"".join(parts), places.astype(np.int32), before))
    return encoded


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_part(text: EncodedText, start: int, end: int, tokens: dict[int, bytes]) -> str:
    """Characters ``start`` to ``end`` (exclusive) of the text, from the ids of the slices that hold them.

    Places outside the text are moved to its nearest end.
    """
    chars, before = text.slice_chars, text.slice_ids
    start, end = max(start, 0), min(end, int(chars[-1]))
    if start >= end:
        return ""
    first, last = np.searchsorted(chars, start, "right") - 1, np.searchsorted(chars, end)
    held = decode_ids(text.ids[4 * before[first]:4 * before[last]], tokens).decode("utf-8", "replace")
    return held[start - chars[first]:end - chars[first]]


def encode_and_decode(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` plus ``n_tokens`` and digests of the ids and of the bytes decoded from them.

    ``path`` names a rank file. ``ids_sha256`` covers the ids as little-endian
    32-bit integers, ``decoded_sha256`` the decoded bytes; both are lowercase
    hex. A null or empty text has no ids. Special tokens are plain text.
    """
    def make():
        ranks = load_ranks(path)
        cache, tokens = PieceIds(ranks), {k: token for token, k in ranks.items()}

        def compute(texts: list[str]) -> list:
            ids = [encoded.ids for encoded in encode_texts(texts, cache)]
            return [[len(x) // 4 for x in ids], [hashlib.sha256(x).hexdigest() for x in ids],
                    [hashlib.sha256(decode_ids(x, tokens)).hexdigest() for x in ids]]
        return compute

    return with_text_columns(documents, "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def with_token_ids(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` plus each whole text's ``ids``, and its slices as ``slice_chars`` and ``slice_ids``.

    The slices are those of ``EncodedText``; ``with_decoded_part`` reads them.
    A null text counts as empty. Columns with these names are replaced.
    """
    def make():
        cache = PieceIds(load_ranks(path))

        def compute(texts: list[str]) -> list:
            encoded = encode_texts(texts, cache)
            return [[np.frombuffer(e.ids, "<u4").astype(np.int32) for e in encoded],
                    [e.slice_chars for e in encoded], [e.slice_ids for e in encoded]]
        return compute

    return with_text_columns(documents, "ids array<int>, slice_chars array<int>, slice_ids array<int>", make)


def with_decoded_text(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` plus ``text``: what each row's ``ids`` stand for; null ids give a null text."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        tokens = {k: token for token, k in load_ranks(path).items()}
        return column.map(lambda ids: None if ids is None else decode_ids(
            np.asarray(ids, "<u4").tobytes(), tokens).decode("utf-8", "replace"))

    return encoded.withColumn("text", decode("ids"))


def with_decoded_part(encoded: DataFrame, path: str, start: Column, end: Column) -> DataFrame:
    """``encoded`` plus ``part``: characters ``start`` to ``end`` (exclusive, from 0) of each row's text.

    ``encoded`` comes from ``with_token_ids``; its texts are not needed. Only
    the slices that hold the part are decoded. Places outside a text are moved
    to its nearest end; a null place or null ids give a null part.
    """
    @F.pandas_udf("string")
    def decode(ids: pd.Series, chars: pd.Series, before: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        tokens = {k: token for token, k in load_ranks(path).items()}
        return pd.Series([
            None if row[0] is None or pd.isna(row[3]) or pd.isna(row[4]) else decode_part(
                EncodedText(np.asarray(row[0], "<u4").tobytes(), row[1], row[2]), int(row[3]), int(row[4]), tokens)
            for row in zip(ids, chars, before, starts, ends)], dtype=object)

    return encoded.withColumn("part", decode("ids", "slice_chars", "slice_ids", start.cast("int"), end.cast("int")))
