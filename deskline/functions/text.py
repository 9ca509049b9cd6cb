"""Text normalization and labelling helpers shared by the call and ticket pipelines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    length,
    lit,
    lower,
    regexp_replace,
    transform,
    translate,
    trim,
    when,
)

# Spanish letters with diacritics and their ASCII equivalents.
_ACCENTED_CHARS = "ÁÉÍÓÚÜÑáéíóúüñ"
_UNACCENTED_CHARS = "AEIOUUNaeiouun"


def first_match(cases: Iterable[tuple[Column, str]], default: Column | str) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    case_expr = None
    for condition, label in cases:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def all_matches(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return an array of the labels of all true conditions."""
    return array_compact(array(*[when(condition, label) for condition, label in cases]))


def strip_accents(text: Column) -> Column:
    return translate(text, _ACCENTED_CHARS, _UNACCENTED_CHARS)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null or empty."""
    return text.isNull() | (text == "")


def normalize_phone(phone: Column, min_digits: int) -> Column:
    """Extract the ASCII digits of a free-text phone number, or return null if there are fewer than ``min_digits``."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= min_digits, digits)


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an e-mail address for comparison."""
    return lower(trim(email))


def normalize_title(title: Column) -> Column:
    """Lowercase a title, then collapse and trim its whitespace. Accents are preserved."""
    return trim(regexp_replace(lower(title), r"\s+", " "))


def path_prefixes(segments: Column, separator: str) -> Column:
    """Return all prefixes of a path, shortest first: a, a/b, a/b/c."""
    return transform(
        segments,
        lambda _, index: array_join(F.slice(segments, 1, index + 1), separator),
    )
