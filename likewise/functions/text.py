"""Regular-expression helpers for title and field search.

Search patterns are user input. They are validated inside the JVM with
``try_reflect`` on ``java.util.regex.Pattern.compile`` so that one bad pattern
is classified rather than failing the whole job, and matching uses Java's
regex engine (the one ``rlike`` runs) with Unicode-aware, simple one-to-one
case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CASE_INSENSITIVE plus UNICODE_CASE: simple case folding, so 'ß' never matches 'ss'.
_CASE_FLAGS = "(?iu)"


def is_valid_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression, else false."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return pattern.isNotNull() & compiled.isNotNull()


def case_insensitive(pattern: Column) -> Column:
    """Prefix a pattern with the case-insensitive Unicode flags."""
    return F.concat(F.lit(_CASE_FLAGS), pattern)


def matches(text: Column, pattern: Column) -> Column:
    """Unanchored, case-insensitive regex match; ``''`` matches every text.

    Null text never matches. Only call on patterns that passed
    ``is_valid_regex``: an invalid pattern raises inside ``rlike``.
    """
    return F.coalesce(F.regexp_like(text, case_insensitive(pattern)), F.lit(False))
