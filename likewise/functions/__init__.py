"""Column expressions; everything here stays inside the JVM."""

from likewise.functions.nested import (
    CAST_SCHEMA,
    CREW_SCHEMA,
    NAMED_SCHEMA,
    clean_alphanumeric,
    clean_spaces,
    first_director,
    leading_names,
    leading_strings,
    parse_json_array,
)
from likewise.functions.text import case_insensitive, is_valid_regex, matches

__all__ = [
    "CAST_SCHEMA",
    "CREW_SCHEMA",
    "NAMED_SCHEMA",
    "case_insensitive",
    "clean_alphanumeric",
    "clean_spaces",
    "first_director",
    "is_valid_regex",
    "leading_names",
    "leading_strings",
    "matches",
    "parse_json_array",
]
