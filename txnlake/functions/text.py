"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad … hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    Spark's one-argument ``trim`` removes only the space character; trimming a
    character set touches only the ends of the text, so long values cost no
    more than short ones.
    """
    return F.trim(c, F.lit(WHITE_SPACE))
