"""Column expressions for tickets, their actors and their categories."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, rlike, substring_index, trim, when

from deskline.functions.text import first_match, strip_accents
from deskline.settings import TicketRules

PATH_SEPARATOR = ">"


def status_label(status: Column, rules: TicketRules) -> Column:
    """Map a status code to its label. Unknown codes are returned as strings."""
    return first_match(
        [(status == code, label) for code, label in rules.statuses],
        status.cast("string"),
    )


def full_name(first_name: Column, surname: Column) -> Column:
    """Join the first name and surname with a space, without trimming. Returns null if either is null."""
    return concat(first_name, lit(" "), surname)


def actor_name(user_id: Column, email: Column, user_name: Column) -> Column:
    """Return the display name of a ticket actor. User 0 has no account, so the e-mail address is used instead."""
    return when(user_id == 0, email).otherwise(trim(user_name))


def category_level(path: Column, level: int) -> Column:
    """Return the trimmed segment of a category path at ``level``, or the last segment if the path is shorter."""
    return trim(
        substring_index(
            substring_index(path, PATH_SEPARATOR, level), PATH_SEPARATOR, -1
        )
    )


def category_class(path: Column, rules: TicketRules) -> Column:
    """Map a category path to its reporting class, ignoring case and, by default, accents."""

    def contains(text: Column, keyword: str) -> Column:
        pattern = lit(f"(?iu){re.escape(keyword)}")
        if rules.fold_accents:
            return rlike(strip_accents(text), strip_accents(pattern))
        return rlike(text, pattern)

    cases = [
        (contains(category_level(path, level), keyword), label)
        for level, keyword, label in rules.classes
    ]
    return first_match(cases, rules.unclassified)
