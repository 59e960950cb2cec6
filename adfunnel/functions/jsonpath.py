"""Reading JSON text with known fields, without Python in the row path.

Payloads arrive either as JSON objects or as the same object encoded in a
JSON string.  Reading a field with a STRING type yields the object's JSON text
in the first case and the string's content in the second, so one more parse
handles both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def text_struct(names: Sequence[str], *, corrupt: bool = False) -> T.StructType:
    """A struct of STRING fields; numbers and objects are read as their JSON text."""
    fields = [T.StructField(n, T.StringType()) for n in names]
    if corrupt:
        fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def read_fields(text: Column, names: Sequence[str]) -> Column:
    """A struct of the named top-level fields of a JSON object text, as strings."""
    return F.from_json(text, text_struct(names))


def read_object(text: Column, names: Sequence[str]) -> Column:
    """Like read_fields, plus the raw text in ``_corrupt_record`` when the text is not an object."""
    return F.from_json(text, text_struct(names, corrupt=True), {"columnNameOfCorruptRecord": CORRUPT})


def is_json_object(parsed: Column) -> Column:
    """True when ``read_object`` saw a JSON object ('{}' included)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def decimal_number(text: Column) -> Column:
    """DOUBLE of a field read as text that holds a number, else NULL."""
    return F.when(text.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"), text.try_cast("double"))


def text_map(text: Column) -> Column:
    """A JSON object as map<string,string>; nested values keep their JSON text."""
    return F.from_json(text, T.MapType(T.StringType(), T.StringType()))


def parsed_once(**columns: Column) -> Column:
    """Columns for a ``select`` that are worked out once per row.

    The optimiser copies an expression into every condition on its result; it can't do so past a generator.
    """
    return F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items()))))
