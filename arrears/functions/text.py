"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Spark's one-argument trim() only removes ASCII spaces.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def ustrip(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def ustrip_or_null(col: Column | str) -> Column:
    """Strip, and turn an empty result into null."""
    s = ustrip(col)
    return F.when(s != "", s)
