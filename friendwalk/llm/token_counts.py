"""Token counts for a lower-casing word tokenizer, without encoding most words.

Most words of a text are whole entries of the vocabulary. Before the job
starts, every vocabulary entry that closes a word is encoded alone; those
that come out as one token are proven whole. While counting, a pre-token in
that set is one token by a single look-up, and only the others go through
the merges, once per distinct pre-token and task.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from friendwalk.llm.byte_pairs import BYTE_TO_CHAR, LETTER, NUMBER, character_classes
from friendwalk.llm.texts import with_text_columns

# The tokenizer's split into pre-tokens; white space is dropped.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def whole_tokens(path: str) -> list[str]:
    """Pre-tokens that the tokenizer at ``path`` encodes as exactly one token, proven by encoding each alone."""
    tokenizer = _tokenizer(path)
    to_byte = {c: b for b, c in enumerate(BYTE_TO_CHAR)}
    pattern, found = regex.compile(PRE_TOKENS), []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if entry.endswith(WORD_END) and all(c in to_byte for c in entry[:-len(WORD_END)]):
            word = bytes(to_byte[c] for c in entry[:-len(WORD_END)]).decode("utf-8", "replace")
            if pattern.fullmatch(word):
                found.append(word)
    encoded = tokenizer.encode_batch(found, add_special_tokens=False)
    return sorted(w for w, e in zip(found, encoded) if len(e.ids) == 1 and lower(w) == w)


# Capitals that Python lowers by their place in a word, or does not know as capitals yet.
LOWERED = {"Σ": "σ", "\ua7cb": "\u0264", "\ua7dc": "\u019b"}


def lower(text: str) -> str:
    """NFC form in lower case, each character by itself (a final sigma stays a plain sigma)."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    for capital, small in LOWERED.items():
        text = text.replace(capital, small)
    return text.lower()


@lru_cache(maxsize=1)
def disputed_characters() -> re.Pattern:
    """Finds letters and numbers that are so in one Unicode version only: the tokenizer's or that of ``regex``."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    everything, classes, found = "".join(map(chr, points)), character_classes(), np.zeros(0x110000, bool)
    for pattern, name in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        found ^= classes[:-1] == name
        found[[ord(c) for c in regex.findall(pattern, everything)]] ^= True
    edges = np.flatnonzero(np.diff(found, prepend=False, append=False)).reshape(-1, 2).tolist()
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in edges) + "]" if edges else "(?!)")


class _Counts(dict):
    """Tokens of each pre-token; the unknown ones are merged once and remembered up to a bound."""

    def __init__(self, whole: list[str], path: str):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.room = _tokenizer(path).model, len(whole) + 400_000

    def __missing__(self, piece: str) -> int:
        spelled = "".join(map(BYTE_TO_CHAR.__getitem__, piece.encode("utf-8", "surrogatepass")))
        count = len(self.model.tokenize(spelled))
        if len(self) < self.room and len(piece) < 100:
            self[piece] = count
        return count


def count_tokens(documents: DataFrame, path: str, max_tokens: int = 2048) -> DataFrame:
    """``documents`` plus ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    Special tokens written out in a text count as one token each, as the
    tokenizer reads them by default. A null or empty text has no tokens. The
    rare text with letters that only some Unicode versions know is encoded as
    a whole.
    """
    whole = documents.sparkSession.sparkContext.broadcast(whole_tokens(path))

    def make():
        counts = _Counts(whole.value, path)
        find = regex.compile(PRE_TOKENS).findall
        disputed = disputed_characters()
        marks = [t.content for t in _tokenizer(path).get_added_tokens_decoder().values()]
        specials = regex.compile("|".join(map(regex.escape, marks))) if marks else None

        def count(text: str) -> int:
            if not text.isascii() and disputed.search(text):
                return len(_tokenizer(path).encode(text, add_special_tokens=False).ids)
            extra, parts = 0, [text]
            if specials is not None and any(m in text for m in marks):
                parts = specials.split(text)
                extra = len(parts) - 1
            return extra + sum(sum(map(counts.__getitem__, find(lower(p)))) for p in parts)

        return lambda texts: [[count(t) for t in texts]]

    return (with_text_columns(documents.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")),
                              "n_tokens long", make)
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
