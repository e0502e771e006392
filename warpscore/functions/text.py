"""Text and code expressions: field access, keyword rules, code lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip_nul(text: Column | str) -> Column:
    """Remove NUL characters, which some exported lines carry mid-field.

    A byte-level search and replace, run only on lines that hold a NUL; it is
    an order of magnitude cheaper per line than a per-character translation.
    """
    col = as_column(text)
    nul = F.lit("\u0000")
    return F.when(col.contains(nul), F.replace(col, nul, F.lit(""))).otherwise(col)


def field(fields: Column | str, position: int) -> Column:
    """Zero-based field of a split line; negative positions count from the end.

    Null when the line has too few fields, so short rows never raise.
    """
    index = position + 1 if position >= 0 else position
    return F.try_element_at(as_column(fields), F.lit(index))


def field_by_period(fields: Column | str, choices: Sequence[tuple[Column, int]], default: int) -> Column:
    """Pick a field position by condition, for files whose layout drifted over time."""
    expr = None
    for condition, position in choices:
        expr = (F.when(condition, field(fields, position)) if expr is None
                else expr.when(condition, field(fields, position)))
    if expr is None:
        return field(fields, default)
    return expr.otherwise(field(fields, default))


def classify_keywords(text: Column | str, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Label of the first rule with a keyword inside the lower-cased text; else null.

    Matching is by substring, so rule order decides overlaps: with noise
    first, 'School noise' is noise.
    """
    lowered = F.lower(as_column(text))
    expr = None
    for label, keywords in rules:
        hit = None
        for keyword in keywords:
            test = lowered.contains(keyword.lower())
            hit = test if hit is None else (hit | test)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr


def contains_flag(text: Column | str, token: str) -> Column:
    """Case-sensitive test for ``token``; null and empty text are False."""
    return F.coalesce(as_column(text).contains(token), F.lit(False))


def contains_any(text: Column | str, needles: Sequence[str]) -> Column:
    """True when the text holds any of the needles."""
    col = as_column(text)
    expr = F.lit(False)
    for needle in needles:
        expr = expr | col.contains(needle)
    return F.coalesce(expr, F.lit(False))


def contains_ci(text: Column | str, needle: str) -> Column:
    """Case-insensitive substring test; an empty needle keeps everything."""
    return F.lower(F.coalesce(as_column(text), F.lit(""))).contains(needle.lower())


def decode_codes(code: Column | str, mapping: Mapping[object, str]) -> Column:
    """Map codes to names through a literal map; unknown codes give null."""
    pairs = []
    for key, name in mapping.items():
        pairs.extend([F.lit(str(key)), F.lit(name)])
    lookup = F.create_map(*pairs)
    return F.try_element_at(lookup, as_column(code).cast("string"))


def prefix(text: Column | str, width: int) -> Column:
    """The first ``width`` characters, or the whole text when shorter."""
    return F.substring(as_column(text), 1, width)
