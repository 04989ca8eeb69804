"""Column functions for cleaning raw text lines.

All of them are plain Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII tab, LF, VT,
# FF, CR, the information separators 0x1C-0x1F, space, NEL, no-break space,
# ogham space mark, the U+2000-U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# The same characters as a text.
WHITESPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Any character but a line feed: what "." means in a line-oriented grammar.
NOT_NEWLINE = r"[^\n]"

REPLACEMENT_CHAR = "\ufffd"
SET_ASIDE = "\ufdd0\ufdd1"  # code points that stand for no character


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; keep interior text."""
    return F.btrim(col, F.lit(WHITESPACE))


def strip_long_text(col: Column) -> Column:
    """The same for long texts, few of which end with white space.

    Trimming the end looks at the whole text, so it is left out where nothing stands there to remove.
    """
    ends = reduce(or_, [col.endswith(c) for c in WHITESPACE])
    return F.when(ends, strip_whitespace(col)).otherwise(F.ltrim(col, F.lit(WHITESPACE)))


def drop_invalid_utf8(col: Column) -> Column:
    """Remove byte sequences that are not valid UTF-8.

    Valid strings pass through untouched; only an invalid one is repaired, by
    turning each bad sequence into U+FFFD and then deleting those marks. Marks
    that the line itself holds are put aside meanwhile.
    """
    mark, aside = F.lit(REPLACEMENT_CHAR), F.lit(SET_ASIDE)
    repaired = F.replace(F.make_valid_utf8(F.replace(col, mark, aside)), mark, F.lit(""))
    return F.when(F.is_valid_utf8(col), col).otherwise(F.replace(repaired, aside, mark))


def contains_any(col: Column, needles) -> Column:
    """True when the text contains any of the literal substrings (case-sensitive)."""
    needles = list(needles)
    if not needles:
        return F.lit(False)
    cond = col.contains(needles[0])
    for n in needles[1:]:
        cond = cond | col.contains(n)
    return cond
