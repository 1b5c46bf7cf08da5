"""Personal data in texts, found with Spark SQL functions only.

Per kind, a regular expression proposes spans, a validator confirms them
(ranges of address parts, digit counts, the Luhn sum of card numbers, the
modulo-97 sum of bank accounts), and words shortly before a span adjust its
score. Spans count Unicode characters from 0, the end exclusive.

The expressions never step back inside a run of characters, so a text
without white space takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
NEARBY = 40  # characters before a span that are searched for context words


def _always(_: Column) -> Column:
    return F.lit(True)


def _digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether a bank account number (letters A-Z and digits) has remainder 1 modulo 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), step) == 1


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)


def _account(value: Column) -> Column:
    account = F.replace(value, F.lit(" "), F.lit(""))
    return F.when(F.length(account).between(15, 34), mod97_valid(account)).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what a text must hold at all, what proposes spans, and how they score."""

    name: str
    present: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# Characters of a bank account number by country, so that a capital word or another number after it is not taken along.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Accounts in groups of four, with or without blanks; other countries' may have any length."""
    known = [rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
             for n, countries in ACCOUNT_LENGTHS.items()]
    other = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# Address parts up to 255, leading zeros allowed.
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

KINDS = (
    Kind("email", lambda t: t.contains("@"),
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _always, 0.9, "mail|contact"),
    Kind("ip", lambda t: t.rlike(r"[0-9]\.[0-9]"), r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(_IP_PARTS), 0.7, "ip|host|address|server"),
    Kind("card", lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){11}"), r"[0-9](?:[ -]?[0-9])++",
         _card, 0.8, "card|visa|credit|payment"),
    Kind("phone", lambda t: t.contains("+"), r"\+[0-9][ ().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    Kind("iban", lambda t: t.rlike(r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"),
         _account_pattern(), _account, 0.9, "iban|account|bank"),
    Kind("ssn", lambda t: t.rlike(r"[0-9]-[0-9]{2}-[0-9]"), r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, "ssn|social|security"),
    Kind("secret", lambda t: t.rlike("[=:]"),
         r"(?i:password|passwd|secret|token|api_?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_./+-]{8,}+",
         lambda v: v.rlike("[0-9]"), 0.6, "login|user|key"),
)
#: The first four kinds follow from their patterns and validators alone; context never drops them.
BASE_KINDS = tuple(k.name for k in KINDS[:4])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def gathered(items: Column, start: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The arrays of ``kind`` that ``step`` gives for each item in order, joined into one.

    ``step`` takes the state and an item and returns the next state and an
    array. Items are worked through in blocks of about the square root of
    their number, since adding to an array copies it.
    """
    def block(state: Column, part: Column) -> Column:
        def add(inner: Column, item: Column) -> Column:
            carry, more = step(inner["carry"], item)
            return F.struct(carry.alias("carry"), F.concat(inner["out"], more).alias("out"))

        done = F.aggregate(part, F.struct(state["carry"].alias("carry"), F.array().cast(f"array<{kind}>").alias("out")), add)
        return bound(done, lambda d: F.struct(
            d["carry"].alias("carry"), F.concat(state["out"], F.array(d["out"])).alias("out")))

    def run(found: Column) -> Column:
        size = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(found)))).cast("int")
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / size).cast("int")),
                            lambda k: F.slice(found, k * size + 1, size))
        return F.aggregate(parts, F.struct(start.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("out")),
                           block, lambda state: F.flatten(state["out"]))

    return bound(items, run)


def spans_of(text: Column, rank: int, min_score: float) -> Column:
    """The confirmed spans of one kind in a text, in order."""
    kind = KINDS[rank]
    found = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(state: Column, x: Column) -> tuple[Column, Column]:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.substring(F.concat(state["before"], x["gap"]), -NEARBY, NEARBY)
        near = F.lower(before).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, 0.1 if rank < 4 else 0.3).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))
        kept = kind.valid(x["value"]) if rank < 4 else kind.valid(x["value"]) & (score >= min_score)
        after = F.substring(F.concat(before, x["value"]), -NEARBY, NEARBY)
        return F.struct(end.alias("at"), after.alias("before")), F.when(kept, F.array(span)).otherwise(F.array()).cast(SPANS)

    spans = gathered(F.filter(found, lambda x: x["value"].isNotNull()), F.struct(F.lit(0).alias("at"), F.lit("").alias("before")),
                     SPANS.removeprefix("array<").removesuffix(">"), step)
    return F.when(kind.present(text), spans).otherwise(F.array().cast(SPANS))


def _with_spans(documents: DataFrame, name: str, min_score: float) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[spans_of(text, k, min_score) for k in range(len(KINDS))])
    return documents.withColumn(name, F.array_sort(found))


def with_personal_spans(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``documents`` plus ``personal_spans``: start, rank of the kind, end, kind and score, by start.

    A null or empty text has none. Spans of different kinds may overlap. An
    existing column of that name is replaced.
    """
    return _with_spans(documents, "personal_spans", min_score)


def count_of(spans: Column, rank: int) -> Column:
    """Number of spans of the kind with this rank."""
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    # A text's characters are counted from its start, so it is cut from short pieces.
    size = 1_000
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))

    def mask(short: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / size).cast("int")
            near = F.array_join(F.slice(short, first + 1, F.floor(end / size).cast("int") - first + 1), "")
            return F.substring(near, start - first * size + 1, end - start)

        def step(at: Column, s: Column) -> tuple[Column, Column]:
            mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.greatest(at, s["end"]), F.when(s["start"] >= at, F.array(between(at, s["start"]), mark)).otherwise(F.array())

        end = F.length(text)
        last = F.struct(end.alias("start"), F.lit(0).alias("rank"), end.alias("end"), F.lit("").alias("kind"),
                        F.lit(0.0).alias("score"))
        parts = gathered(F.concat(spans, F.array(last)), F.lit(0), "string", step)
        return F.array_join(F.slice(parts, 1, F.size(parts) - 1), "")

    return bound(pieces, mask)


def redact(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``documents`` with every personal span of the text replaced by its kind in brackets, as in ``[EMAIL]``.

    Overlapping spans become one, named by the first. All rows and columns
    stay; null texts stay null.
    """
    marked = _with_spans(documents, "_spans", min_score)
    text = F.when(F.size("_spans") > 0, masked(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return marked.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])
