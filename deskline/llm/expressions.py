"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform

from deskline.operators.projection import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col(quoted(name))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and malformed UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]
