"""Word cutting for free-text lines.

A line without any space character (U+0020) is one word, even when empty. Otherwise it is
cut at every space; empty pieces at its end are dropped while leading and inner empty
pieces stay, as the empty word. Tabs, carriage returns and punctuation belong to words,
and case and Unicode form are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing spaces only; ``\z`` is the true end of the text, unlike ``$``.
_TRAILING_SPACES = r" +\z"


def words(line: Column | str) -> Column:
    """The array of words of ``line`` under the rules above."""
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(c, _TRAILING_SPACES, "")
    return (
        F.when(~c.contains(" "), F.array(c))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
