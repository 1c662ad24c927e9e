"""Text expressions: UTF-8 repair, dump-line tokens, integers, URL segments.

All of them are native Catalyst expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace stripped from both ends of a dump line: space, tab, CR, LF.
DUMP_EDGE_CHARS = " \t\r\n"

# An optionally signed run of ASCII decimal digits.
SIGNED_DECIMAL = r"^[+-]?[0-9]+\z"


def decode_utf8(raw: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes U+FFFD.

    Casting binary to string keeps the bytes as they are, and
    ``make_valid_utf8`` then substitutes invalid sequences the way the
    Unicode substitution practice (and Python's ``errors="replace"``) does.
    Valid input round-trips byte for byte.
    """
    return F.make_valid_utf8(raw.cast("string"))


def strip_dump_whitespace(line: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (a plain trim, no regex)."""
    return F.trim(line, F.lit(DUMP_EDGE_CHARS))


def dump_tokens(line: Column) -> Column:
    """Strip the line, then split on single spaces, keeping empty tokens."""
    return F.split(strip_dump_whitespace(line), " ", -1)


def strict_long(token: Column) -> Column:
    """Parse an optionally signed decimal integer that fits 64 bits, else NULL.

    Points, exponents, underscores, whitespace and empty tokens give NULL,
    and so do values beyond the 64-bit range (``try_cast`` overflows to NULL).
    """
    return F.when(token.rlike(SIGNED_DECIMAL), token.try_cast("bigint"))


def title_path_segment(title: Column) -> Column:
    """Percent-encode a title as one URL path segment (RFC 3986 unreserved kept).

    The UTF-8 bytes of every character other than A-Z, a-z, 0-9, '-', '.',
    '_' and '~' are written as '%XX' with uppercase hex, so '/' becomes %2F
    and a space %20.  ``url_encode`` does form encoding, which differs only
    in writing a space as '+', keeping '*' and encoding '~'; those three are
    fixed up afterwards (a literal '+' in the title is already %2B).
    """
    encoded = F.url_encode(title)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


# Lifts the parser's default limit on the length of one string.
LARGE_JSON = {"maxStringLen": str(2**31 - 1)}


# Also refuses what the parser would let pass beyond the JSON standard.
STRICT_JSON = {**LARGE_JSON, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """True if the text is exactly one JSON value, however large; NULL text is not.

    Inside brackets one value is an array of one element, and behind a key it is
    an object of one entry.  Cut-off text, an empty text and several values fail
    either way.  The parser stops where the outer value ends, so text that
    closes it early passes one of the two tests, but never both.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.coalesce((F.size(in_array) == 1) & (F.size(in_object) == 1), F.lit(False))
