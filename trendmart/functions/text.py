"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
)

# The characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

# Delimiters used in a profile's list fields.
LIST_SEPARATORS = ";,|"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = col(text) if isinstance(text, str) else text
    # Trimming a set of characters is slow, so skip it for text that starts and ends with visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null and empty strings with ``default``."""
    return coalesce(nullif(text, lit("")), lit(default))


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def distinct_words(text: Column | str) -> Column:
    """Split on whitespace and return the distinct non-empty tokens."""
    return array_distinct(array_remove(split(text, f"{WHITE_SPACE_PATTERN}+"), ""))


def terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def split_list_tokens(text: Column | str) -> Column:
    """Split a delimited list into distinct, trimmed, lowercase tokens. Null yields an empty array."""
    word_pattern = f"[^{LIST_SEPARATORS}{WHITE_SPACE_PATTERN}]++"
    tokens = regexp_extract_all(
        lower(or_empty(text)),
        lit(f"{word_pattern}(?:{WHITE_SPACE_PATTERN}++{word_pattern})*+"),
        0,
    )
    return array_distinct(tokens)


def search_text(*fields: Column | str) -> Column:
    """Concatenate the fields with single spaces and lowercase them to build the text used for topic matching."""
    return lower(concat_ws(" ", *map(or_empty, fields)))


def slugify(topic: Column | str) -> Column:
    """Convert a topic to a filename-safe slug. Different topics may map to the same slug."""
    sanitized = regexp_replace(lower(topic), "[^a-z0-9_.-]+", "_")
    return default_if_empty(btrim(sanitized, lit("_")), "topic")


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def path_sort_key(path: Column | str) -> Column:
    """Return a sort key that compares paths segment by segment, so that "a/z" sorts before "a-b/c"."""
    return replace(path, lit("/"), lit("\0"))


def extract_topic_from_file_name(path: Column | str) -> Column:
    """Derive a topic from a video file name: drop the extension, service name and date, and turn separators into spaces."""
    name = lower(regexp_replace(file_name(path), r"\.json\z", ""))
    for pattern in ("youtube", r"\d{4}-\d{2}-\d{2}"):
        name = regexp_replace(name, pattern, "")
    return regexp_replace(name, f"[_{WHITE_SPACE_PATTERN}-]+", " ")
