"""CSV in and out.

Records are found in parallel (see :mod:`roadprep.sources.csv_records`), then read with
inferred or declared types. Writing produces a folder of part files, each with a
header, in the job's lossy text format: nothing is quoted, NULL is empty, commas
become ``;`` and line breaks become spaces.
"""

from __future__ import annotations

import csv
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadprep.functions import col
from roadprep.functions.values import DECIMAL_PATTERN, is_integral
from roadprep.session import replace_output
from roadprep.sources.csv_records import read_records, split_fields

# Options of the lossy sink: quoting off, NULL and empty text both empty,
# white space kept, timestamps with one fractional digit.
LOSSY_WRITE_OPTIONS = {
    "header": "true",
    "quote": "\u0000",
    "escapeQuotes": "false",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# How a field must look to be of a type.
_FORMS = {T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", T.BooleanType: r"(?i)^(true|false)$",
          T.TimestampType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"}


def typed_field(text: Column, dtype: T.DataType) -> Column:
    """A field as its declared type; NULL if it does not look like one.

    Numbers are whole or decimal, or 'NaN'; dates and times are as in '2020-02-01 17:42:00';
    a date alone is also a timestamp.
    """
    if isinstance(dtype, T.StringType):
        return text
    if is_integral(dtype):
        fits = text.rlike(r"^[+-]?[0-9]+$")
    elif type(dtype) in _FORMS:
        fits = text.rlike(_FORMS[type(dtype)])
        if isinstance(dtype, T.TimestampType):
            fits = fits | text.rlike(_FORMS[T.DateType])
    else:
        fits = text.rlike(DECIMAL_PATTERN.replace(r"\s*", "")) | (text == "NaN")
    return F.when(fits, text.try_cast(dtype))


def header_names(headers: DataFrame) -> list[str]:
    """The column names of the files (see :func:`read_records`), which must all be the same."""
    found = [row[0] for row in headers.select("record").distinct().limit(2).collect()]
    if len(found) > 1:
        raise ValueError(f"the files have different headers: {found}")
    return next(csv.reader(found), [])


# Types that inference tries, each with the types whose values it can also hold.
_INFERRED = [(T.IntegerType(), ()), (T.LongType(), (0,)), (T.DoubleType(), (0, 1)), (T.BooleanType(), ()),
             (T.DateType(), ()), (T.TimestampType(), (4,))]


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, giving each column the narrowest type that all its values fit.

    The types tried are int, bigint, double, boolean, date and timestamp; a column of
    other or mixed values is text. Records with missing fields end in NULLs; extra fields
    are left out.
    """
    headers, records = read_records(spark, path)
    names = header_names(headers)
    fields = records.select(split_fields(F.col("record")).alias("fields"))
    numbered = fields.select(F.posexplode(F.slice("fields", 1, len(names) or 1)).alias("column", "text"))
    kinds = dict(numbered.groupBy("column").agg(F.bit_or(_fitting(F.col("text")))).collect())
    return fields.select(*[typed_field(F.get("fields", F.lit(i)), _narrowest(kinds.get(i))).alias(name)
                           for i, name in enumerate(names)])


def _fitting(text: Column) -> Column:
    """A bit for the first type that a value fits, or one more for none; NULL fits all."""
    kinds = F.when(text.isNull(), 0)
    for bit, (kind, _) in enumerate(_INFERRED):
        kinds = kinds.when(typed_field(text, kind).isNotNull(), 1 << bit)
    return kinds.otherwise(1 << len(_INFERRED))


def _narrowest(kinds: int | None) -> T.DataType:
    for bit, (kind, narrower) in enumerate(_INFERRED):
        if kinds and not kinds & ~(1 << bit | sum(1 << other for other in narrower)):
            return kind
    return T.StringType()


def ingest_csv(records: DataFrame, schema: T.StructType, header: list[str]) -> DataFrame:
    """The records (see :func:`read_records`) with the declared columns, source_file, record and reason.

    Columns are found by their name in the header, whatever its order; a header that
    lacks one or has another is an error. ``reason`` is NULL for a good record. It is
    field_count for one with another number of fields than the header, and bad_value for
    one with a field that is not of its declared type.
    """
    if header and sorted(header) != sorted(schema.names):
        odd = sorted(set(header) ^ set(schema.names)) or "repeated columns"
        raise ValueError(f"the header does not name the declared columns: {odd}")
    fields = records.select("source_file", "record", split_fields(F.col("record")).alias("fields"))
    columns = [(F.get("fields", F.lit(header.index(field.name) if header else i)), field)
               for i, field in enumerate(schema.fields)]
    bad = [text.isNotNull() & typed_field(text, field.dataType).isNull() for text, field in columns
           if not isinstance(field.dataType, T.StringType)]
    reason = (F.when(F.size("fields") != len(columns), F.lit("field_count"))
              .when(reduce(or_, bad, F.lit(False)), F.lit("bad_value")))
    return fields.select(*[typed_field(text, field.dataType).alias(field.name) for text, field in columns],
                         "source_file", "record", reason.alias("reason"))


def lossy_text(c: Column, dtype: T.DataType) -> Column:
    """A value as the lossy sink writes it; NULL stays NULL (written empty)."""
    if isinstance(dtype, T.StringType):
        return F.translate(c, ",\r\n", ";  ")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.S")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return F.translate(c.cast("string"), ",\r\n", ";  ")


def lossy_frame(df: DataFrame) -> DataFrame:
    """All columns as text in the lossy format, names unchanged."""
    return df.select(*[lossy_text(col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_lossy_csv(df: DataFrame, path: str) -> None:
    """Write a folder of headed CSV part files in the lossy format.

    The target folder is replaced whole, so a rerun after a stop never leaves
    parts of an earlier run behind. Rows are written by the tasks that hold
    them; nothing passes through the driver.
    """
    replace_output(lossy_frame(df).write.options(**LOSSY_WRITE_OPTIONS), df, path, "csv")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of a folder of files, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def written_data_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Data lines of a folder written by :func:`write_lossy_csv`, headers left out."""
    header = ",".join(columns)
    return read_lines(spark, path).where(F.col("line") != F.lit(header))
