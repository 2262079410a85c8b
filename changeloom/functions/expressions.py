"""Small general-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    inline,
    lit,
    regexp_like,
    rtrim,
    struct,
    substring_index,
    when,
)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap new columns for ``select`` so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push below a generator, so expensive expressions are wrapped in one.
    """
    return inline(array(named_struct(**columns)))


def named_struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))


def source_table(topic: Column | str) -> Column:
    """Extract a topic's last dot-separated segment, ignoring trailing dots; null if only dots."""
    only_dots = regexp_like(topic, lit(r"\A\.+\z"))
    return when(~only_dots, substring_index(rtrim(topic, lit(".")), ".", -1))


def is_kind(*kinds: str) -> Column:
    return _is_one_of("kind", kinds)


def is_write_type(*write_types: str) -> Column:
    return _is_one_of("write_type", write_types)


def _is_one_of(column: str, values: tuple[str, ...]) -> Column:
    # A SQL expression takes one JVM call; ``isin`` makes several per value.
    return expr(f"{column} IN ({', '.join(map(repr, values))})")
