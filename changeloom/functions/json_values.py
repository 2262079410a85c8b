"""Typed JSON access that distinguishes missing fields from nulls, and numbers from strings.

Payloads have no fixed schema: field names may differ only by case, and a key may be a number in
one message and a string in the next. VARIANT preserves these differences, but extracting its
fields costs three times as much as ``from_json``, which yields only their text. So
:func:`parse_json_document` reads the requested fields as text and adds a VARIANT only for the few
documents where that text is ambiguous. :class:`JsonValue` reads from both representations.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)

from changeloom.functions.expressions import with_pushdown_barrier

# JSON types, keyed by the first three letters of the SQL type Spark infers for a parsed value.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array', 'VOI', 'null')"""
_UNPADDED_NUMBER = r"\A[+-]?[0-9][0-9.E+-]*\z"
_PADDED_DECIMAL = r"\A[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]*)?[\x00-\x20]*\z"
_UNSAFE_FIELD_CHARS = re.compile(r"""['"`\\?^]""")
_CORRUPT_RECORD_COLUMN = "^^misfit"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


class ReadType(Enum):
    """The type a JSON field is read as."""

    TEXT = auto()
    INTEGER = auto()
    EXACT_INTEGER = auto()


type Shape = Mapping[str, Shape | ReadType]


@dataclass(frozen=True)
class JsonValue:
    """Accessor for a parsed JSON field: ``JsonValue("payload")["transaction"]["id"].text()``.

    The document is stored in two columns: the VARIANT ``name`` and the struct ``name_texts``.
    """

    name: str
    path: tuple[str, ...] = ()

    def __getitem__(self, member: str) -> JsonValue:
        if _UNSAFE_FIELD_CHARS.search(member):
            raise ValueError(f"a JSON path cannot name the member {member!r}")
        return JsonValue(self.name, (*self.path, member))

    def is_present(self) -> Column:
        """Check whether the field exists, even as JSON null. Unset fields require the VARIANT."""
        return expr(f"{self._text} IS NOT NULL OR {self._is('variant')}")

    def is_set(self) -> Column:
        """Check whether a text or integer field exists and is not JSON null."""
        return expr(f"{self._text} IS NOT NULL")

    def is_object(self) -> Column:
        """Check whether a field with a nested schema is a JSON object."""
        return self.is_set()

    def is_anything(self) -> Column:
        """Check whether a field with a nested schema is non-null, even if it is not an object."""
        return expr(f"{self._text} IS NOT NULL OR {self._is('string')}")

    def text_if_set(self) -> Column:
        """Return a string, number or boolean as text, or '' for an object or array."""
        return expr(self._text_if_set)

    def text(self) -> Column:
        """Like :meth:`text_if_set`, but return '' for a missing or null field."""
        return expr(f"coalesce({self._text_if_set}, '')")

    def exact_integer(self) -> Column:
        """Return the value if it is a JSON integer literal that fits in 64 bits, else null."""
        is_integer = (
            f"coalesce(schema_of_variant({self._as('variant')}) = 'BIGINT', true)"
        )
        return expr(f"IF({is_integer}, {self._text}, NULL)")

    def integer(self) -> Column:
        """Cast a number (truncated toward zero) or integer string to BIGINT; null on failure."""
        # The casts reject fractional strings; the pattern also rejects padding and booleans.
        value = f"coalesce({self._as('bigint')}, try_cast({self._text} AS BIGINT))"
        return expr(f"IF({self._text} RLIKE r'{_UNPADDED_NUMBER}', {value}, NULL)")

    def lenient_integer(self) -> Column:
        """Like :meth:`integer`, but also accept booleans and padded or decimal strings."""
        integer_part = f"regexp_extract({self._text}, r'{_PADDED_DECIMAL}', 1)"
        return expr(
            f"coalesce({self._as('bigint')}, try_cast({integer_part} AS BIGINT))"
        )

    def texts(self) -> Column:
        """Return the parsed text: a string, or a struct for a field with a nested schema."""
        return expr(self._text)

    def variant(self) -> Column:
        """Return the field as a VARIANT; null if it is missing or the document has no VARIANT."""
        return expr(self._as("variant"))

    def members(self) -> Column:
        """Return the :meth:`variant` as a map of all its fields, or null if it is not an object."""
        return expr(self._as("map<string, variant>"))

    @property
    def _text(self) -> str:
        return ".".join(
            [
                f"`{self.name}_texts`",
                *(f"`{_case_safe_field_name(name)}`" for name in self.path),
            ]
        )

    @property
    def _text_if_set(self) -> str:
        return f"IF({self._is('struct<>')} OR {self._is('array<variant>')}, '', {self._text})"

    def _as(self, sql_type: str) -> str:
        path = "".join(f'["{member}"]' for member in self.path)
        return f"try_variant_get(`{self.name}`, '${path}', '{sql_type}')"

    def _is(self, sql_type: str) -> str:
        return f"{self._as(sql_type)} IS NOT NULL"


def parse_json_document(
    df: DataFrame,
    json_column: str,
    root: JsonValue,
    schema: Shape,
    force_variant: Column,
) -> DataFrame:
    """Parse the first JSON value in ``json_column`` and add it as the document ``root``.

    Duplicate keys keep their last value. For invalid JSON, ``root`` is not present.

    Args:
        df: Input DataFrame.
        json_column: Name of the column containing JSON text.
        root: Root accessor, which determines the output column names.
        schema: The fields to read and their types.
        force_variant: Condition that forces VARIANT parsing. It may check which fields are set.
    """
    # Spark has no per-call option for this, and it reads the setting when the query runs.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = f"{root.name}_texts"
    fallback = f"{root.name}_again"
    full_schema = {**schema, _CORRUPT_RECORD_COLUMN: ReadType.TEXT}
    source_ddl = f"struct<{_build_fields_ddl(full_schema, str)}>"
    case_safe_ddl = f"struct<{_build_fields_ddl(full_schema, _case_safe_field_name)}>"

    is_valid = expr(
        f"{texts} IS NOT NULL AND {texts}.`{_CORRUPT_RECORD_COLUMN}` IS NULL"
    )
    parsed = from_json(json_column, source_ddl, _STRICT_JSON).cast(case_safe_ddl)
    variant = when(
        ~is_valid | _is_ambiguous_parse(root, schema) | force_variant,
        try_parse_json(json_column),
    )
    reparsed = try_variant_get(root.name, "$", source_ddl).cast(case_safe_ddl)
    recovered = expr(_recover_corrupt_fields(texts, fallback, full_schema))
    return (
        df.withColumn(texts, parsed)
        .select("*", with_pushdown_barrier(**{root.name: variant}))
        .withColumn(fallback, when(~is_valid, reparsed))
        .select(
            *df.columns,
            root.name,
            with_pushdown_barrier(
                **{texts: when(is_valid, col(texts)).otherwise(recovered)}
            ),
        )
    )


def _recover_corrupt_fields(primary: str, fallback: str, read: Shape | ReadType) -> str:
    """Build SQL that recovers a corrupt record's unparsed fields from the VARIANT.

    The ``from_json`` result is preferred as it is exact; VARIANT rounds integers over 38 digits.
    """
    if read is ReadType.EXACT_INTEGER:
        return fallback
    if not _has_exact_integer(read):
        return f"IF({fallback} IS NULL OR {primary} IS NULL, {fallback}, {primary})"
    fields = (
        f"{_recover_corrupt_fields(f'{primary}.{name}', f'{fallback}.{name}', field_type)} AS {name}"
        for name, field_type in (
            (f"`{_case_safe_field_name(member)}`", field_type)
            for member, field_type in read.items()
        )
    )
    return f"IF({fallback} IS NULL, NULL, struct({', '.join(fields)}))"


def _has_exact_integer(read: Shape | ReadType) -> bool:
    if isinstance(read, ReadType):
        return read is ReadType.EXACT_INTEGER
    return any(map(_has_exact_integer, read.values()))


def _case_safe_field_name(member: str) -> str:
    """Escape uppercase letters so ``Id`` and ``id`` stay distinct when Spark ignores case."""
    return "".join(f"^{letter}" if letter.isupper() else letter for letter in member)


def _build_fields_ddl(schema: Shape, format_name: Callable[[str], str]) -> str:
    def to_sql_type(read: Shape | ReadType) -> str:
        if isinstance(read, ReadType):
            return "bigint" if read is ReadType.EXACT_INTEGER else "string"
        return f"struct<{_build_fields_ddl(read, format_name)}>"

    return ", ".join(
        f"`{format_name(member)}` {to_sql_type(read)}"
        for member, read in schema.items()
    )


def _iter_text_fields(
    target_type: ReadType, value: JsonValue, schema: Shape
) -> Iterator[str]:
    for member, field_type in schema.items():
        if field_type is target_type:
            yield value[member]._text
        elif not isinstance(field_type, ReadType):
            yield from _iter_text_fields(target_type, value[member], field_type)


def _is_ambiguous_parse(root: JsonValue, schema: Shape) -> Column:
    """Check whether a text field may be an object or array, or an integer field has non-digits."""
    concat_args = ", ".join(["''", *_iter_text_fields(ReadType.INTEGER, root, schema)])
    conditions = [f"concat_ws({concat_args}) RLIKE '[^0-9]'"]
    for text in _iter_text_fields(ReadType.TEXT, root, schema):
        conditions.append(f"startswith({text}, '{{') OR startswith({text}, '[')")
    return expr(" OR ".join(conditions))


def json_type(value: Column) -> Column:
    """Return a VARIANT's type: string, number, boolean, object, array, null or absent (SQL null)."""
    prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(expr(_JSON_TYPES)[prefix], lit("absent"))


def scalars_differ(left: Column, right: Column) -> Column:
    """Check whether two VARIANT values differ in JSON type or, for scalars, in value.

    Numbers are compared exactly, or as doubles if either uses exponent notation.
    """
    left_type = json_type(left)
    has_exponent = lit("DOUBLE").isin(schema_of_variant(left), schema_of_variant(right))
    return (
        when(left_type != json_type(right), True)
        .when(~left_type.isin("string", "number", "boolean"), False)
        .when(has_exponent, left.cast("double") != right.cast("double"))
        .otherwise(left.cast("string") != right.cast("string"))
    )
