"""Text tokenization and cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# Word delimiters: five ASCII whitespace characters and eight punctuation marks.
WORD_DELIMITER_PATTERN = r"""[ \t\n\r\f,;.:!?"']"""
UNICODE_SPACE_PATTERN = r"\p{IsWhite_Space}"
# Letters, combining marks, decimal digits and the underscore.
TERM_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches; unlike `$`, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def remove_characters(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of each character in `characters`."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def translate_characters(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace characters, running the slow `translate` only on values that contain a match."""
    text = col(text) if isinstance(text, str) else text
    if not replacements:
        return text
    pattern = (
        "[" + "".join(rf"\x{{{ord(character):x}}}" for character in replacements) + "]"
    )
    translated = translate(text, "".join(replacements), "".join(replacements.values()))
    return when(text.rlike(pattern), translated).otherwise(text)


def split_non_empty(text: Column | str, separator: str) -> Column:
    """Split on the regular expression `separator` and drop empty strings."""
    return array_remove(split(text, separator), "")


def terms(text: Column | str) -> Column:
    """Tokenize into lowercase terms, keeping accented words intact and splitting on apostrophes."""
    return split_non_empty(lower(text), f"[^{TERM_CHARACTERS}]+")


def ends_match(word: Column) -> Column:
    """Check whether a word has at least two characters and the same first and last character."""
    return (length(word) >= 2) & word.endswith(substring(word, 1, 1))


def split_field(
    text: Column | str, separator: str, index: int, limit: int = -1
) -> Column:
    """Split the text and return the field at zero-based `index`, or null if out of range.

    With a `limit`, the last field contains the remainder of the text.
    """
    return get(split(text, separator, limit), index)


def join_fields(columns: Sequence[str], separator: str = " ") -> Column:
    """Concatenate columns with `separator`, treating nulls as empty strings."""
    return array_join(array(*columns), separator, null_replacement="")


def clean_label(text: Column | str) -> Column:
    """Trim a spreadsheet label and strip its numbering: `03- Nord` becomes `Nord`."""
    return regexp_replace(trim(text), "[0-9]+- ", "")


def before_footnote(text: Column | str) -> Column:
    """Return the trimmed text before the first `[footnote]` marker."""
    return trim(substring_index(text, "[", 1))


def content_words(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Return the sorted distinct lowercase words, removing commas, colons and `stop_words`."""
    words = split_non_empty(remove_characters(lower(text), ",:"), r"\s+")
    return sort_array(array_except(words, lit(list(stop_words))))


def tag_list(text: Column | str) -> Column:
    """Parse `{a,"b c"}` into tags, keeping order and duplicates. Null yields an empty array."""
    return split_non_empty(remove_characters(coalesce(text, lit("")), '{}|"'), ",")
