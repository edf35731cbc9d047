"""Turn lines of text into rows of named fields.

A sentence template is a fixed prefix followed by non-empty slots separated
by fixed texts, the last slot running to the end of the line - the shape of
the regular expression ``^P(.+)S1(.+)S2...(.+)$`` with greedy groups.  A
backtracking regex engine needs time far beyond linear for such a pattern
(each greedy group backs off character by character and retries everything
after it).  Greedy groups put every separator at its latest position that
still leaves room for the ones after it.  Those positions are found from the
end of the line: the last separator at its last occurrence, the one before it
at its last occurrence in what is left, and so on.  Each search ends after
one slot, so a line costs about as much as reading it a few times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters a regex "." does not match.
_LINE_BREAKS = "\n\r\u0085\u2028\u2029"
_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def template_regex(prefix: str, separators: Sequence[str]) -> str:
    """The anchored regular expression of a template, with greedy ``(.+)`` slots."""

    def esc(text: str) -> str:
        return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)

    return "^" + esc(prefix) + "(.+)" + "".join(esc(s) + "(.+)" for s in separators) + r"\z"


def matches(text: Column, pattern: str) -> Column:
    """True when ``text`` matches ``pattern``; NULL text never matches."""
    return F.coalesce(text.rlike(pattern), F.lit(False))


def _cut_last_slot(df: DataFrame, separator: str, slot: str) -> DataFrame:
    """Move what follows the last ``separator`` of ``_head`` to the column ``slot``.

    ``_head`` keeps the text before the separator and ``_n`` its length.  A separator
    at the very end does not count, as its slot would be empty.  ``_n`` falls below 1
    when there is none, and then stays there.
    """
    head, n = F.col("_head"), F.col("_n")
    after = F.length(F.substring_index(head, separator, -1))
    earlier = F.length(F.substring_index(F.substring(head, F.lit(1), n - 1), separator, -1)) + 1
    found = df.withColumn("_end", n - F.when(head.endswith(separator), earlier).otherwise(after) - len(separator))
    return found.withColumns({
        slot: F.substring("_head", F.col("_end") + len(separator) + 1, F.col("_n")),
        "_head": F.substring("_head", F.lit(1), F.col("_end")),
        "_n": F.col("_end"),
    }).drop("_end")


def _barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator.

    Filters on the columns it emits stay above it, so a later test of the
    split result reads a column instead of being rewritten into a copy of
    the whole split expression below it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def split_template(
    df: DataFrame, column: str, prefix: str, separators: Sequence[str], out: str = "slots"
) -> DataFrame:
    """Add ``out``: the slot texts of ``column`` as an array, or NULL when it does not fit.

    Equal to the groups of :func:`template_regex` for every line.  A ``.`` does
    not match a line break, so a line holding one fits only a template that has
    line breaks itself; those lines are handed to the regex.
    """
    text, pattern = F.col(column), template_regex(prefix, separators)
    slots = [f"_slot{i}" for i in range(len(separators) + 1)]
    staged = df.withColumns({"_head": text, "_n": F.length(text)})
    for separator, slot in zip(reversed(separators), reversed(slots)):
        staged = _cut_last_slot(staged, separator, slot)
    first = F.substring("_head", F.lit(len(prefix) + 1), F.col("_n"))
    broken = reduce(Column.__or__, [text.contains(c) for c in _LINE_BREAKS])
    fits = text.startswith(prefix) & (F.col("_n") > len(prefix)) & ~broken
    resolved = F.when(fits, F.array(first, *slots[1:]))
    if set(_LINE_BREAKS) & set("".join((prefix, *separators))):
        by_regex = F.array(*[F.regexp_extract(text, pattern, i + 1) for i in range(len(slots))])
        resolved = resolved.when(broken & matches(text, pattern), by_regex)
    return _barrier(staged.select(*[F.col(c) for c in df.columns], resolved.alias(out)))


def extract_template(
    lines: DataFrame,
    prefix: str,
    separators: Sequence[str],
    fields: Sequence[str],
    column: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep lines fitting the template and split them into ``fields``; others are dropped."""
    split = split_template(lines.select(*{column, *keep}), column, prefix, separators, "_slots")
    return split.where(F.col("_slots").isNotNull()).select(
        *[F.col(k) for k in keep], *[F.col("_slots")[i].alias(name) for i, name in enumerate(fields)]
    )


def extract_records(
    lines: DataFrame,
    pattern: str,
    fields: Sequence[str],
    column: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep the lines matching any regular expression and split them into its groups.

    The general path for patterns that are not templates: one native
    ``regexp_extract`` per field after an ``rlike`` test (a non-matching line
    would otherwise give empty strings).
    """
    text = F.col(column)
    return lines.where(matches(text, pattern)).select(
        *[F.col(k) for k in keep],
        *[F.regexp_extract(text, pattern, i + 1).alias(name) for i, name in enumerate(fields)],
    )
