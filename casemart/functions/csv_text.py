"""Native Spark expressions for parsing the CSV dialect of landing files.

Commas separate fields; LF, CRLF or CR ends a record; empty lines are skipped. A field that starts
with a double quote may contain commas, line breaks and doubled quotes until its closing quote. All
other quotes and all backslashes are treated as literals.

Spark's built-in CSV reader is unsuitable for a landing directory: it maps all files to one header
by position, cannot distinguish records with too few fields from those with too many, does not
detect unclosed quotes, and rewrites quoted CRLFs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    substr,
    transform,
    when,
)

# Tokens parsed as null when they match the entire field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
BYTE_ORDER_MARK = "\ufeff"
CSV_SUFFIX = ".csv"

# A field is zero or more adjacent "..." spans followed by unquoted text; adjacent spans form an
# escaped quote. The first pattern always matches and the second never backtracks, so matching runs
# in linear time and does not overflow the stack on long inputs.
_FIELD = r'(?:"[^"]*"?)*+[^,\r\n]*'
_CLOSED_FIELD = r'(?:"(?>[^"]*)")*+(?!")(?>[^,\r\n]*)'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def is_csv_name(file_name: Column) -> Column:
    """Return whether the file name ends with `.csv` (case-sensitive)."""
    return file_name.endswith(CSV_SUFFIX)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, without their line terminators."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    unquoted = regexp_replace(field, r'\G"([^"]*)(?:"|\z)(?=("?))', "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def header_names(text: Column) -> Column:
    """Return the unquoted fields of the first record, or null if there is none."""
    return transform(split_fields(first_record(text)), unquote)


def field_values(fields: Column) -> Column:
    """Unquote each field, converting empty strings and missing-value tokens to null."""
    values = transform(fields, unquote)
    return transform(values, lambda value: when(~value.isin(*MISSING_TOKENS), value))


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text ends inside a quoted field."""
    return ~text.rlike(rf"\A{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+\z")


def is_well_formed(text: Column, width: Column) -> Column:
    """Check in one pass that all quotes are closed and no record has more than `width` fields."""
    record_pattern = f"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{0,%1$d}}+"
    return regexp_like(
        text,
        format_string(rf"\A{record_pattern}(?:[\r\n]{record_pattern})*+\z", width - 1),
    )
