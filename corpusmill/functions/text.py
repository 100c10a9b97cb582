"""Text metrics, cleaning and normalization. Lengths are measured in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    contains,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    split,
    trim,
    unhex,
    when,
    zip_with,
)

from corpusmill.functions.expressions import lookup

# The characters with the Unicode White_Space property; Java's (?U)\s matches the same set.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Markup noise: HTML entities, short tags and control characters.
ENTITY = "&(?:[A-Za-z]+|#[0-9]+);"
TAG = "<[^>]{1,60}>"
CONTROL_CODES = (*range(0x00, 0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0x7F)

# Matches a control character or a tag. Java checks a class of individually listed characters with
# one table lookup, so starting with such a class is twice as fast as a plain alternation.
_CONTROL_OR_TAG = "[<{}](?:(?<!<)|{})".format(
    "".join(rf"\x{code:02X}" for code in CONTROL_CODES), TAG.removeprefix("<")
)

# Named entities supported by decode_entities.
NAMED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&nbsp;": " ",
}

# Texts below MIN_LENGTH are too short to train on; texts above MAX_LENGTH are unusually long.
MIN_LENGTH = 20
MAX_LENGTH = 5000


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~rlike(text, lit(r"(?U)\S"))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"(?U)\S+"))


def letter_count(text: Column | str, script: str) -> Column:
    """Count the letters of a Unicode script, such as ``Latin`` or ``Cyrillic``."""
    matches = regexp_extract_all(text, lit(rf"[\p{{L}}&&\p{{Is{script}}}]+"), 0)
    return length(array_join(matches, ""))


def has_noise(text: Column | str) -> Column:
    """Return whether the text has an entity or tag. A substring check usually skips the regex."""
    return (contains(text, lit("&")) & rlike(text, lit(ENTITY))) | (
        contains(text, lit("<")) & rlike(text, lit(TAG))
    )


def _decode_decimal_entity(entity: Column) -> Column:
    """Decode a decimal entity such as ``&#8217;``, or return null if it is not a valid character."""
    code_point = regexp_extract(entity, "[0-9]+", 0).try_cast("int")
    is_scalar_value = (code_point < 0xD800) | code_point.between(0xE000, 0x10FFFF)
    # Prepend a byte order mark (BOM) so the decoder does not mistake an actual U+FEFF for one.
    encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return when(is_scalar_value, decode(encoded, "UTF-32"))


def decode_entities(text: Column) -> Column:
    """Decode common named entities and all decimal entities in a single pass.

    Decoding is not recursive: ``&amp;lt;`` becomes ``&lt;``.
    """

    def append_decoded_entity(segment: Column, entity: Column) -> Column:
        decoded = coalesce(
            lookup(NAMED_ENTITIES, entity), _decode_decimal_entity(entity), entity
        )
        return concat_ws("", segment, decoded)

    parts = zip_with(
        split(text, ENTITY),
        regexp_extract_all(text, lit(ENTITY), 0),
        append_decoded_entity,
    )
    return when(contains(text, lit("&")), array_join(parts, "")).otherwise(text)


def clean_text(text: Column) -> Column:
    """Decode entities, replace tags and control characters with spaces, then clean up whitespace."""
    plain_text = regexp_replace(decode_entities(text), _CONTROL_OR_TAG, " ")
    return strip(regexp_replace(plain_text, r"(?U)\s\s+", " "))


def _collapse_whitespace(text: Column) -> Column:
    # Single ASCII spaces are already normalized, and skipping them avoids most replacements.
    return trim(regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Normalize text for comparisons that ignore case and whitespace differences."""
    return _collapse_whitespace(lower(text))


def normalize_punctuation(text: Column | str) -> Column:
    """Normalize text for comparisons that ignore punctuation, case and whitespace differences."""
    return _collapse_whitespace(regexp_replace(lower(text), r"\p{P}+", ""))


def digest(text: Column | str) -> Column:
    """Return the text's 32-byte SHA-256 hash for use as a grouping or join key."""
    return unhex(sha2(text, 256))
