"""Label cleaning and display, as the edit form and the widget do it.

The form accepts at most 24 UTF-16 code units, then trims white space; the
widget shows a fallback text for an empty label.  White space here means the
C0 controls U+0009-000D and U+001C-001F plus the Unicode separator
categories, wider than Spark's ``trim``, so ``btrim`` strips an explicit set
of characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LABEL_UTF16 = 24  # input length cap of the label field, in UTF-16 code units

# Characters stripped from both ends of a label: U+0009-000D, U+001C-001F and
# every character of the Unicode separator categories Zs, Zl and Zp.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Literal texts the widget shows.
SHOWN_WHEN_EMPTY = "COUNTDOWN"
SHOWN_WHEN_UNSET = "TAP TO SET"
SHOWN_WHEN_REACHED = "EVENT REACHED"


def strip_space(col: Column) -> Column:
    """Remove white space (as defined above) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def cap_utf16(col: Column, max_units: int = MAX_LABEL_UTF16) -> Column:
    """Longest prefix of whole code points whose UTF-16 length is at most ``max_units``.

    The text is encoded as UTF-16BE and cut at ``2 * max_units`` bytes; if the
    cut falls after a high surrogate, that half pair is dropped too.
    """
    encoded = F.encode(col, "UTF-16BE")
    limit = 2 * max_units
    head = F.substring(encoded, 1, limit)
    last_unit_high = F.hex(F.substring(head, limit - 1, 1))
    split_pair = (F.octet_length(head) == limit) & last_unit_high.between("D8", "DB")
    cut = F.when(split_pair, F.substring(head, 1, limit - 2)).otherwise(head)
    # A text of at most 24 UTF-8 bytes has at most 24 UTF-16 units: no encoding needed.
    return (
        F.when(F.octet_length(col) <= max_units, col)
        .when(F.octet_length(encoded) <= limit, col)
        .otherwise(F.decode(cut, "UTF-16BE"))
    )


def clean_label(col: Column) -> Column:
    """Stored form of a typed label: NULL to '', cap to 24 UTF-16 units, then strip."""
    return strip_space(cap_utf16(F.coalesce(col, F.lit(""))))


def shown_label(col: Column) -> Column:
    """Label the widget shows for a set deadline: the fallback when blank."""
    return F.when(
        strip_space(F.coalesce(col, F.lit(""))) == "", F.lit(SHOWN_WHEN_EMPTY)
    ).otherwise(col)
