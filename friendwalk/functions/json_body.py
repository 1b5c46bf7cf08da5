"""Column expressions over friend-list response bodies.

A body is accepted as JSON only when it is strict JSON: white space around it
is allowed, single quotes, trailing text and a key repeated within one object
are not. The variant parser is strict about quotes and repeated keys but stops
after the first complete value, so a body is parsed as the first element of a
list with a closing element behind it: only one whole value leaves that element
in second and last place.

No body is too large or too deep. Sizes are bounded by Spark's strings alone.
The parsers follow about a thousand nested brackets; a deeper body is cut into
layers that they can follow (see ``layers``).

List elements are read with the JSON reader into ``array<string>``: a string
element gives its text, a number its digits (no 64-bit limit), an object or
array its compact JSON text with members in body order, and null stays null.
The variant type is not used for element text because it stores object
members sorted by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space.
JSON_WHITESPACE = " \t\r\n"
# A JSON string literal (possessive, so long strings do not recurse per character).
STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# A bare number after anything that holds none; string literals are stepped over whole.
NUMBER_PATTERN = r'\G((?:[^"0-9-]++|' + STRING_LITERAL_PATTERN + r')*+)(-?[0-9][0-9.eE+-]*+)'
# Two private-use characters, which no real body holds, in front of a number kept as text.
NUMBER_MARK = "\ue000\ue001"
# Private-use characters around the number of a layer that was cut out of a text.
LAYER_OPEN, LAYER_CLOSE = "\ue000\ue002", "\ue003"
# The element behind a parsed body.
END = "\ue000\ue004"
# Nested brackets to a layer, well below the parsers' limit of 1000.
LAYER_DEPTH = 400
# A bracket, or the text up to the next one; string literals are stepped over whole.
BRACKET_OR_TEXT = r'[\[\]{}]|(?:[^\[\]{}"]++|' + STRING_LITERAL_PATTERN + '|")++'
# Strict JSON of any length.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1)}

# The one payload shape the crawl reads: {"response": {"items": [...]}}.
ITEMS_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("items", T.ArrayType(T.StringType())),
    ])),
])

# Variant types of a number; 2.0 and 2e0 are as whole as 2.
_NUMBER_TYPES = r"\A(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\z"


def trimmed(body: Column) -> Column:
    """The body without JSON white space at either end."""
    return F.btrim(body, F.lit(JSON_WHITESPACE))


def strict_variant(body: Column) -> Column:
    """The body parsed as a variant when it is strict JSON that the parser can follow, else null."""
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]')), "variant", STRICT)
    alone = (F.try_variant_get(parsed, "$[1]", "string") == END) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def nesting(text: Column) -> Column:
    """How deep the brackets of a text are nested, string literals aside; null when they do not add up."""
    brackets = F.regexp_replace(F.regexp_replace(text, STRING_LITERAL_PATTERN, ""), r"[^\[\]{}]++", "")

    def step(state: Column, bracket: Column) -> Column:
        now = state["now"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"), F.least(state["least"], now).alias("least"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"), F.lit(0).alias("least"))
    return F.when(F.length(brackets) > 0, F.aggregate(F.split(brackets, ""), start, step, lambda s: F.when(
        (s["now"] == 0) & (s["least"] == 0), s["most"])))


def _layer(number: Column) -> Column:
    return F.concat(F.lit(LAYER_OPEN), number.cast("string"), F.lit(LAYER_CLOSE))


def _cut(text: Column, member: str | None = None) -> Column:
    """A text whose brackets add up, cut into layers.

    A layer begins every ``LAYER_DEPTH`` brackets, and with the value of every
    member named ``member`` when compact JSON is given. ``done`` has the layers'
    ``text``, inner ones first, and whether each is such a ``value``;
    ``around`` is what lies outside all brackets.
    """
    layer = "struct<text:string,depth:int,value:boolean>"

    def step(state: Column, token: Column) -> Column:
        depth, open_, done = state["depth"], state["open"], state["done"]
        top, under = F.element_at(open_, -1), F.slice(open_, 1, F.size(open_) - 1)
        opens, closes = token.isin("[", "{"), token.isin("]", "}")
        value = F.lit(False) if member is None else (
            top["text"].endswith(f'"{member}":') & ~top["text"].endswith(f'\\"{member}":'))

        def longer(of: Column, by: Column) -> Column:
            return F.struct(F.concat(of["text"], by).alias("text"), of["depth"].alias("depth"), of["value"].alias("value"))

        name = F.concat(F.lit('"'), _layer(F.size(done) + 1), F.lit('"'))
        ends = closes & (depth - 1 == top["depth"])
        return F.struct(
            (depth + F.when(opens, 1).when(closes, -1).otherwise(0)).alias("depth"),
            F.when(opens & ((depth % LAYER_DEPTH == 0) | value), F.concat(open_, F.array(F.struct(
                token.alias("text"), depth.alias("depth"), value.alias("value")))))
            .when(ends, F.concat(F.slice(under, 1, F.size(under) - 1), F.array(longer(F.element_at(under, -1), name))))
            .otherwise(F.concat(under, F.array(longer(top, token)))).cast(f"array<{layer}>").alias("open"),
            F.when(ends, F.concat(done, F.array(longer(top, token)))).otherwise(done).cast(f"array<{layer}>").alias("done"))

    outside = F.array(F.struct(F.lit("").alias("text"), F.lit(-1).alias("depth"), F.lit(False).alias("value")))
    start = F.struct(F.lit(0).alias("depth"), outside.cast(f"array<{layer}>").alias("open"),
                     F.array().cast(f"array<{layer}>").alias("done"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(BRACKET_OR_TEXT), F.lit(0)), start, step,
                       lambda s: F.struct(s["done"].alias("done"), s["open"][0]["text"].alias("around")))


def layers(body: Column) -> Column:
    """A deeper body than the parsers follow, cut into texts that they can follow; null when it is not strict JSON.

    The last text is the outermost. A string literal with the number of an
    earlier text stands where that text was cut out (see ``whole_text``).
    """
    def strict(cut: Column) -> Column:
        alone = trimmed(cut["around"]) == F.concat(F.lit('"'), _layer(F.size(cut["done"])), F.lit('"'))
        texts = cut["done"]["text"]
        return F.when(alone & F.forall(texts, lambda t: strict_variant(t).isNotNull()), texts)

    # The cut is bound to a name, so that it is made once.
    return F.when(nesting(body) > LAYER_DEPTH, F.transform(F.array(_cut(body)), strict)[0])


def whole_text(text: Column, cut: Column) -> Column:
    """The text of a JSON element with the ``layers`` in ``cut`` back in their places, as compact JSON."""
    def fill(filled: Column, number: Column) -> Column:
        layer = F.from_json(F.concat(F.lit("["), mark_numbers(F.get(cut, number - 1)), F.lit("]")), "array<string>", STRICT)[0]
        name = _layer(number)
        return F.replace(F.replace(filled, F.concat(F.lit('"'), name, F.lit('"')), layer), name, layer)

    # An outer layer holds inner ones, which have smaller numbers.
    filled = F.aggregate(F.sequence(F.size(cut), F.lit(1), F.lit(-1)), text, fill)
    return unmark_numbers(F.when(text.contains(LAYER_OPEN), filled).otherwise(text))


def member_children(text: Column, member: str) -> Column:
    """The children, as texts, of every member named ``member`` at any depth of a compact JSON text.

    Takes time with the square of a text's length; meant for deep parts of few bodies.
    """
    def children(cut: Column) -> Column:
        texts = cut["done"]["text"]
        found = F.transform(F.filter(cut["done"], lambda t: t["value"]), lambda t: F.when(
            t["text"].startswith("{"), F.map_values(F.from_json(mark_numbers(t["text"]), "map<string,string>", STRICT)))
            .otherwise(F.from_json(mark_numbers(t["text"]), "array<string>", STRICT)))
        return F.transform(F.flatten(found), lambda child: whole_text(child, texts))

    # The cut is bound to a name, so that it is made once.
    return F.transform(F.array(_cut(text, member)), children)[0]


def _may_be_deep(body: Column) -> Column:
    """Whether a body that does not parse may be too deep rather than malformed: one cut short ends in no bracket of its own."""
    return trimmed(body).rlike(r"(?s)\A(?:\{.*\}|\[.*\])\z")


def is_strict_json(body: Column) -> Column:
    """True when the body is strict JSON of any size and depth; false for null, empty or malformed text."""
    return strict_variant(body).isNotNull() | (F.coalesce(_may_be_deep(body), F.lit(False)) & layers(body).isNotNull())


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` in the expression once, so that it is neither planned nor computed again."""
    return F.transform(F.array(value), use)[0]


def read_json(body: Column) -> Column:
    """``text`` and ``cut`` of a body that is strict JSON, else null.

    ``text`` is the body itself and ``cut`` null. For a body deeper than the
    parsers follow, ``cut`` has its ``layers`` and ``text`` the outermost one.
    """
    whole = F.struct(body.alias("text"), F.lit(None).cast("array<string>").alias("cut"))
    deep = bound(layers(body), lambda cut: F.when(cut.isNotNull(), F.struct(F.element_at(cut, -1).alias("text"), cut.alias("cut"))))
    return F.when(strict_variant(body).isNotNull(), whole).when(_may_be_deep(body), deep)


def mark_numbers(body: Column) -> Column:
    """Strict JSON with every bare number as a marked string, so that readers keep its digits as written.

    Only bodies with a fraction, an exponent or a negative zero need it; others stay as they are.
    """
    marked = F.regexp_replace(body, NUMBER_PATTERN, f'$1"{NUMBER_MARK}$2"')
    return F.when(body.rlike("[0-9][.eE]|-0"), marked).otherwise(body)


def unmark_numbers(text: Column) -> Column:
    """The text of a JSON element with the numbers of ``mark_numbers`` as they were written."""
    bare = F.regexp_replace(F.regexp_replace(text, f'"{NUMBER_MARK}([^"]*)"', "$1"), f"^{NUMBER_MARK}", "")
    return F.when(text.contains(NUMBER_MARK), bare).otherwise(text)


def is_object_text(body: Column) -> Column:
    """True when the first non-blank character is '{'."""
    return F.substring(trimmed(body), 1, 1) == "{"


def response_items(read: Column) -> Column:
    """The list at member items of top-level member response, or null; takes a result of ``read_json``."""
    def items(json: Column) -> Column:
        def found(text: Column) -> Column:
            listed = F.from_json(text, ITEMS_SCHEMA, STRICT)["response"]["items"]
            changed = json["cut"].isNotNull() | text.contains(NUMBER_MARK)
            return F.when(changed, F.transform(listed, lambda item: whole_text(item, json["cut"]))).otherwise(listed)

        return bound(mark_numbers(json["text"]), found)

    return bound(read, items)


def declared_count(variant: Column) -> Column:
    """Member count of top-level member response when it is a whole 64-bit number, else null."""
    path = "$.response.count"
    kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    number = F.try_variant_get(variant, path, "decimal(38,10)")
    whole = kind.rlike(_NUMBER_TYPES) & (number == F.floor(number))
    return F.when(whole, F.try_variant_get(variant, path, "bigint"))


def has_top_level_member(variant: Column, name: str) -> Column:
    """True when the parsed body has a top-level member ``name`` (a JSON null counts)."""
    return F.try_variant_get(variant, f"$.{name}", "variant").isNotNull()


def fetch_outcome(status: Column, body: Column, valid: Column, items: Column) -> Column:
    """The outcome of one fetch: accepted, or the first reason it is rejected.

    transport (no status), status (outside 200-399), no_body (null or empty),
    service_error (the body mentions error, case-sensitive), bad_json (not
    strict JSON), no_list (no array at response.items), accepted.
    """
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(~status.between(200, 399), F.lit("status"))
        .when(body.isNull() | (F.length(body) == 0), F.lit("no_body"))
        .when(body.contains("error"), F.lit("service_error"))
        .when(~valid, F.lit("bad_json"))
        .when(items.isNull(), F.lit("no_list"))
        .otherwise(F.lit("accepted"))
    )


def is_retryable(status: Column, outcome: Column) -> Column:
    """A transport failure, a 429, or any 5xx status is worth fetching again."""
    return (outcome == "transport") | (status == 429) | status.between(500, 599)
