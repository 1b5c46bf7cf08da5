"""Token ids of a lower-casing word tokenizer, with one look-up for most words.

A text is split into pre-tokens by a pattern whose letters and numbers are
those of the tokenizer's own Unicode version. The ids of every distinct
pre-token are merged once per task and then looked up.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from friendwalk.llm.byte_pairs import BYTE_TO_CHAR, LETTER, NUMBER, character_classes
from friendwalk.llm.token_counts import lower

REMEMBERED = 400_000  # pre-tokens kept in memory at most
# Latin letters and marks; every code point below this is known to all Unicode versions in use.
LATIN = 0x370
BEYOND_LATIN = re.compile(f"[{chr(LATIN)}-{chr(0x10FFFF)}]")


def _ranges(chosen: np.ndarray) -> str:
    """The chosen code points as the inside of a character set."""
    edges = np.flatnonzero(np.diff(chosen, prepend=False, append=False)).reshape(-1, 2).tolist()
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in edges)


@lru_cache(maxsize=3)
def pre_tokens(end: int) -> re.Pattern:
    """The split into pre-tokens, white space dropped, for texts of code points below ``end``; the fewer, the faster."""
    classes = character_classes()[:end]
    space = np.array([chr(k).isspace() and not 0x1C <= k <= 0x1F for k in range(end)])
    letters, numbers = classes == LETTER, classes == NUMBER
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_ranges(letters)}]+|[{_ranges(numbers)}]|"
                      f"[{_ranges(~letters & ~numbers & ~space)}]+")


@lru_cache(maxsize=1)
def unknown_characters() -> re.Pattern:
    """Finds characters that this Python's Unicode version does not know, and so cannot lower-case or compose."""
    return re.compile(f"[{_ranges(np.array([unicodedata.category(chr(k)) == 'Cn' for k in range(0x110000)]))}]")


class _Ids(dict):
    """Ids of each pre-token as little-endian 16- or 32-bit numbers; merged when first seen."""

    def __init__(self, tokenizer: Tokenizer, kind: str):
        super().__init__()
        self.model, self.kind = tokenizer.model, kind

    def __missing__(self, piece: str) -> bytes:
        spelled = "".join(map(BYTE_TO_CHAR.__getitem__, piece.encode("utf-8", "surrogatepass")))
        ids = np.array([t.id for t in self.model.tokenize(spelled)], self.kind).tobytes()
        if len(self) < REMEMBERED and len(piece) < 100:
            self[piece] = ids
        return ids


def id_kind(path: str) -> str:
    """Smallest unsigned type that holds every id of the tokenizer."""
    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids in the tokenizer's ``id_kind``.

    Special tokens written out in a text become their own ids, as the
    tokenizer reads them by default. The rare text with characters newer than
    this Python is encoded by the tokenizer as a whole.
    """
    tokenizer, kind = Tokenizer.from_file(path), id_kind(path)
    ids = _Ids(tokenizer, kind)
    marks = {t.content: np.array([k], kind).tobytes() for k, t in tokenizer.get_added_tokens_decoder().items()}
    specials = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None

    def plain(text: str) -> bytes:
        text = lower(text)
        end = 0x80 if text.isascii() else 0x110000 if BEYOND_LATIN.search(text) else LATIN
        return b"".join(map(ids.__getitem__, pre_tokens(end).findall(text)))

    def encode(text: str) -> bytes:
        if not text.isascii() and BEYOND_LATIN.search(text) and unknown_characters().search(text):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind).tobytes()
        if specials is None or not any(m in text for m in marks):
            return plain(text)
        return b"".join(marks[p] if k % 2 else plain(p) for k, p in enumerate(specials.split(text)))

    return encode
