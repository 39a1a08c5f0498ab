"""Column expressions for delimited text: splitting, id lists and packed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written in decimal, optionally signed, with nothing around it.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _pattern(delimiter: str) -> str:
    """A Java regular expression matching ``delimiter`` literally."""
    return "".join(c if c.isalnum() else "\\" + c for c in delimiter)


def split_keep_leading(text: Column, delimiter: str) -> Column:
    """Split on a one-character delimiter the way a line-oriented tokenizer does.

    Trailing empty tokens are dropped while leading and inner ones are kept:
    ``'a b  '`` gives ``[a, b]`` and ``' a  b'`` gives ``['', a, '', b]``. An
    empty text gives one empty token, a text made only of delimiters gives no
    token, and NULL stays NULL. Spark's own ``split`` keeps trailing empties,
    which would inflate token counts, so they are stripped first.
    """
    pattern = _pattern(delimiter)
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def integer_or_null(text: Column) -> Column:
    """The text as a bigint when, without surrounding spaces, it is an integer.

    Missing-value markers (``NULL``, ``null``, empty text) and any other text
    give NULL, as does a number outside the bigint range.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def integer_items(text: Column) -> Column:
    """Parse a comma-joined id list into ``array<bigint>``.

    Items are trimmed; empty and non-integer items are skipped; repeats stay in
    order. NULL text gives NULL and an empty text an empty array.
    """
    items = F.transform(F.split(text, ",", -1), lambda item: integer_or_null(item))
    return F.filter(items, lambda item: item.isNotNull())


def kv_entries(text: Column) -> Column:
    """Split a packed ``k=v|k=v`` record into its entries, unchanged."""
    return F.split(text, r"\|", -1)


def kv_pairs(text: Column) -> Column:
    """The counting ``[key, value]`` pairs of a packed ``k=v|k=v`` record, in order.

    An entry counts only if it splits on ``=`` into exactly two parts once
    trailing ``=`` are ignored, so ``a=`` and ``a=1=2`` never count and
    ``a=1=`` gives ``1``. Entries are not trimmed.
    """
    return F.filter(
        F.transform(kv_entries(text), lambda entry: split_keep_leading(entry, "=")),
        lambda parts: F.size(parts) == 2,
    )


def pair_value(pairs: Column, key: str) -> Column:
    """The value of the first pair with ``key``, or NULL."""
    return F.get(F.filter(pairs, lambda parts: parts[0] == F.lit(key)), 0)[1]


def kv_field(text: Column, key: str) -> Column:
    """The value of ``key`` in a packed record: its first counting entry wins; NULL when none."""
    return pair_value(kv_pairs(text), key)


def kv_replace_first(text: Column, key: str, value: str) -> Column:
    """Rewrite the first entry whose text before its first ``=`` equals ``key``.

    Later matches stay as they are and nothing is inserted when no entry
    matches. All other entries, empty ones included, are rejoined with ``|``
    unchanged, so the record is otherwise preserved byte for byte.
    """
    entries = kv_entries(text)
    keys = F.transform(entries, lambda entry: F.substring_index(entry, "=", 1))
    position = F.array_position(keys, key)
    rewritten = F.transform(
        entries,
        lambda entry, i: F.when(i + 1 == position, F.lit(f"{key}={value}")).otherwise(entry),
    )
    return F.array_join(rewritten, "|")


def strip_one_comma(text: Column) -> Column:
    """Remove at most one comma from the start and one from the end."""
    return F.regexp_replace(F.regexp_replace(text, r"\A,", ""), r",\z", "")


def is_empty_text(text: Column) -> Column:
    """True for NULL or the empty text; spaces are not empty."""
    return F.coalesce(text, F.lit("")) == ""


def pad_to_two(text: Column) -> Column:
    """Keep a two-character code as is, otherwise prefix one ``0``."""
    return F.when(F.length(text) == 2, text).otherwise(F.concat(F.lit("0"), text))
