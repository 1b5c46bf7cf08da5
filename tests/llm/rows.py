"""Rows made up for the tests of the document operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up to upset splitting, lower-casing and matching; no text in it is real.
ODD_TEXTS = [
    None, "", " ", "\n\n\n", "a", "a a a a a", "It's we'll 'tis ''s I'd've x's't 'S 'LL", "  two  spaces \n\n and\tтаб ",
    "ΑΣ ΣΑΣ σς İstanbul ǅ ﬁ ½ ² ٣٤ 漢字かな 🙂🙂 é é", "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|>",
    "x" * 30_000, "ab " * 5_000, "7" * 3_000, "1 2-3 " * 3_000, " nbsp em\u0085nel\x1cfs ls", "''''''ss '", "a\rb\r\n c",
    "mail a.b@c.d@e.f_x@y.z to +1 (555) 123-4567. or 10.0.0.1.2.3.4 256.1.1.1 4111 1111 1111 1111",
    "iban GB82 WEST 1234 5698 7654 32 and 4111-1111-1111-1112 ssn 078-05-1120 password=abc12345xyz",
    "\U00018fb8\ub51b\U00018cff\uac00 \ua7cba\ua7dc \U00016ea0\u0eda",  # letters that not every Unicode version has
]


def random_text(rng: random.Random, words: int) -> str:
    stock = ["the", "cat", "Sat", "on", "1999", "mat,", "it's", "été", "x@y.org", "+49 (30) 1234567", "1.2.3.4", "$$$", "\n"]
    return "".join(rng.choice(stock) + rng.choice([" ", " ", "  ", "\n", ""]) for _ in range(words))


def odd_documents(spark):
    """Odd and random texts with null ids, null columns, repeated rows and a clashing extra column."""
    rng = random.Random(3)
    texts = ODD_TEXTS + [random_text(rng, rng.randrange(1, 400)) for _ in range(60)]
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", None) for k, t in enumerate(texts)]
    rows += rows[:12] + [(None, "a text without an id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
