"""White space handling that matches Unicode-aware Python ``str.strip``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.isspace() accepts: tab, line feed, vertical tab, form feed,
# carriage return, U+001C to U+001F, space, U+0085, no-break space, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and ideographic space. The class is valid in Java and RE2.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Leading or trailing runs of that class; \z anchors at the very end, also before a newline.
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


# The same 29 characters as a plain set, for trimming without a regular expression.
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"])


def has_whitespace(col: Column) -> Column:
    return col.rlike(WHITESPACE_CLASS)


def strip_leading(col: Column) -> Column:
    """Remove white space at the start."""
    return F.ltrim(col, F.lit(WHITESPACE_CHARS))


def first_word(col: Column) -> Column:
    """The text before the first white space, white space at the start aside."""
    return F.regexp_replace(strip_leading(col), rf"(?s){WHITESPACE_CLASS}.*", "")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space as ``str.strip()`` does.

    ``btrim`` with a character set walks the string once from each end; it gives the same
    result as :data:`STRIP_PATTERN` at a fraction of the cost of a regular expression.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))
