"""Column expressions over ids and topic record values.

Ids are opaque text and compare as exact text (binary UTF-8 order). These
helpers only classify or encode them; nothing here trims or normalizes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal id: 1 to 20 ASCII digits and nothing else. \A and \z anchor
# at the absolute ends, so a trailing line break does not slip through.
DECIMAL_ID_PATTERN = r"\A[0-9]{1,20}\z"
# Leading-zero ids: 2 to 20 ASCII digits starting with 0.
LEADING_ZERO_PATTERN = r"\A0[0-9]{1,19}\z"
# Padding: first or last character is a space, tab, carriage return or line feed.
PADDED_PATTERN = r"\A[ \t\r\n]|[ \t\r\n]\z"


def is_decimal_id(text: Column) -> Column:
    """True when ``text`` is 1 to 20 ASCII digits; null stays null."""
    return text.rlike(DECIMAL_ID_PATTERN)


def value_text(value: Column) -> Column:
    """The UTF-8 text of a binary record value, or null when absent or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def value_kind(value: Column) -> Column:
    """Classify a binary record value, first match wins.

    null, not_utf8, empty, padded, leading_zero, digits, other. Full-width
    digits are not ASCII digits and so count as other.
    """
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(F.octet_length(value) == 0, F.lit("empty"))
        .when(text.rlike(PADDED_PATTERN), F.lit("padded"))
        .when(text.rlike(LEADING_ZERO_PATTERN), F.lit("leading_zero"))
        .when(text.rlike(DECIMAL_ID_PATTERN), F.lit("digits"))
        .otherwise(F.lit("other"))
    )


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 text, keeping only A-Z a-z 0-9 - . _ ~ as they are.

    Built on the JVM's form encoder, which already emits upper-case %XX for
    every other byte except three: it writes a space as '+', keeps '*', and
    encodes '~'. A literal '+' in the input is encoded as %2B, so every '+'
    left in the output stands for a space.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
