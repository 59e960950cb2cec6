"""The fact relay: report facts as unquoted tab-separated lines, and back.

Several report jobs share one flattening by reading this relay.  Lines have
no quoting and no NULL marker, so NULL and '' both travel as an empty field;
a line without exactly the expected number of fields, or with an unreadable
typed field, is skipped on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEP = "\t"


def _field_text(name: str, dtype: str):
    c = F.col(name)
    if dtype == "date":
        c = F.date_format(c, "yyyy-MM-dd")
    elif dtype.startswith("timestamp"):
        c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(""))


def to_lines(rows: DataFrame) -> DataFrame:
    """One ``value`` line per row: fields in column order joined by tabs."""
    return rows.select(F.concat_ws("\t", *[_field_text(n, t) for n, t in rows.dtypes]).alias("value"))


def _read_back(lines: DataFrame, schema: StructType) -> DataFrame:
    """The fields of every line, with ``_ok``: whether all of them can be read."""
    parts = F.split(F.col("value"), "\t", -1)
    df = lines.select(parts.alias("_p"))
    cols, ok = [], F.size("_p") == len(schema.fields)
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(F.col("_p"), F.lit(i + 1))
        text = F.when(raw != "", raw)
        typ = field.dataType.simpleString()
        value = text if typ == "string" else text.try_cast(typ)
        if typ != "string":
            ok = ok & (text.isNull() | value.isNotNull())
        cols.append(value.alias(field.name))
    return df.select(*cols, ok.alias("_ok"))


def from_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``schema`` read back from tab-separated ``value`` lines; bad lines are dropped."""
    return _read_back(lines, schema).filter("_ok").drop("_ok")


def line_counts(lines: DataFrame, schema: StructType) -> DataFrame:
    """One row: the number of ``lines`` and of those ``skipped`` when they are read back."""
    return _read_back(lines, schema).agg(F.count("*").alias("lines"), F.count_if(~F.col("_ok")).alias("skipped"))
