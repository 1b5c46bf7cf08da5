"""Personal data spans against Python's regular expressions; redaction; no Python in the plan."""

from __future__ import annotations

import random
import re

from friendwalk.llm import personal_data
from friendwalk.llm.texts import read_documents
from tests.conftest import tables
from tests.llm.rows import SCHEMA, odd_documents


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
]


def plain_spans(text):
    return [(m.start(), rank, m.end()) for rank, (_, pattern, valid) in enumerate(PLAIN)
            for m in re.finditer(pattern, text) if valid(m[0])]


def check(documents):
    n = 0
    for r in personal_data.with_personal_spans(documents).collect():
        spans = [(s["start"], s["rank"], s["end"]) for s in r["personal_spans"] if s["rank"] < 4]
        text = r["text"] or ""
        if not (len(text) > 20_000 and text.isalpha()):  # the plain patterns need minutes for one long word
            assert spans == sorted(plain_spans(text)), text[:200]
        n += len(spans)
    return n


def test_base_spans_match_plain_patterns(spark):
    # Made-up digits, addresses and separators in random order.
    rng = random.Random(6)
    parts = ["1", "23", "255", ".", ".", "-", " ", "+", "@", "a", "b.c", "_", "4111 1111 1111 1111", "(", ")", "é🙂", "\n", "%"]
    made = [(k, "".join(rng.choice(parts) for _ in range(rng.randrange(1, 80))), None, None, None) for k in range(3000)]
    assert check(spark.createDataFrame(made, SCHEMA)) > 500
    assert check(odd_documents(spark)) > 10
    assert check(read_documents(spark, tables("sf0.01"))) > 20


def test_further_kinds_need_a_checksum_or_context(spark):
    # All numbers are published examples or made up.
    text = ("GB82 WEST 1234 5698 7654 32, GB82 WEST 1234 5698 7654 33, ssn: 078-05-1120, " + "x " * 30
            + "078-05-1120 password=abc12345xyz")
    rows = spark.createDataFrame([(1, text, None, None, None)], SCHEMA)
    spans = personal_data.with_personal_spans(rows).first()["personal_spans"]
    assert [(s["kind"], s["start"]) for s in spans] == [
        ("iban", 0), ("ssn", text.index("078")), ("secret", text.index("password"))]


def masked(spark, text):
    return personal_data.redact(spark.createDataFrame([(1, text, None, None, None)], SCHEMA)).first()["text"]


def test_accounts_end_before_capital_words_and_other_accounts(spark):
    # Published example accounts.
    assert masked(spark, "AT61 1904 3002 3457 3201 BIC X, ES9121000418450200051332 BIC, BE68 5390 0754 7034 KBC BANK, "
                         "AT611904300234573201 GB82 WEST 1234 5698 7654 32 NO93 8601 1117 947 DNB") == (
        "[IBAN] BIC X, [IBAN] BIC, [IBAN] KBC BANK, [IBAN] [IBAN] [IBAN] DNB")


def test_context_reaches_past_an_earlier_match(spark):
    # Made-up numbers; the last one is more than 40 characters after the word.
    assert masked(spark, "SSN 123-45-6789, 234-56-7890, 345-67-8901, 456-78-9012") == (
        "SSN [SSN], [SSN], [SSN], 456-78-9012")


def test_secrets_are_found_under_names_of_any_case(spark):
    # Made-up secrets.
    assert masked(spark, 'API_KEY=abc12345xyz DB_PASSWORD=abc12345xyz Token = "abc12345xyz" secret: abc12345xyz') == (
        '[SECRET] DB_[SECRET] [SECRET]" [SECRET]')


def test_redaction_masks_spans_and_keeps_the_rest(spark):
    rows = [(1, "write é🙂 a@b.org now", "en", "s", 5), (2, None, None, None, None), (3, "", None, None, None),
            (4, "+1 (555) 123-4567,10.0.0.1", None, None, None)]
    found = {r["doc_id"]: r["text"] for r in personal_data.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "write é🙂 [EMAIL] now", 2: None, 3: "", 4: "[PHONE],[IP]"}
    assert personal_data.redact(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_has_no_python(spark):
    plan = personal_data.redact(odd_documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
