"""Expressions for decoding and parsing CSV text stored in a column.

Spark's CSV source applies one header and one encoding to all files in a scan, and it cannot read files that
arrive as table rows. These expressions support a different schema and encoding per file without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    format_string,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    substring,
    when,
)

UTF8 = "utf-8"
UTF8_BOM = "utf-8-bom"
LATIN1 = "latin-1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Field values that exports use for null. They are matched exactly, before any trimming.
NULL_TOKENS = (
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

RECORDS_PER_CHUNK = 1024

# A quote opens a quoted section only at the start of a field or right after a closing quote. An unclosed section
# extends to the end of the text. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
# For single characters they are written as atomic groups, which Java runs in a tighter loop.
FIELD_PATTERN = r'(?:"(?>[^"]*)(?:"|\z))*+(?>[^,\r\n]*)'
CLOSED_FIELD_PATTERN = r'(?:"(?>[^"]*)")*+(?!")(?>[^,\r\n]*)'
UNQUOTED_FIELDS_PATTERN = r'(?:[^"\r\n]*,)?+'
RECORD_PATTERN = rf"(?=[^\r\n]){UNQUOTED_FIELDS_PATTERN}{FIELD_PATTERN}(?:,{UNQUOTED_FIELDS_PATTERN}{FIELD_PATTERN})*+"
FIRST_RECORD_PATTERN = rf"^[\r\n]*+({RECORD_PATTERN})"


def detect_encoding(content: Column) -> Column:
    """Detect a file's encoding. Any invalid UTF-8 byte causes the whole file to be treated as Latin-1."""
    return (
        when(~is_valid_utf8(content.cast("string")), LATIN1)
        .when(
            substring(content, 1, len(BYTE_ORDER_MARK)) == lit(BYTE_ORDER_MARK),
            UTF8_BOM,
        )
        .otherwise(UTF8)
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes to a string, stripping the byte order mark."""
    return (
        when(encoding == LATIN1, decode(content, "ISO-8859-1"))
        .when(
            encoding == UTF8_BOM,
            substr(content, lit(len(BYTE_ORDER_MARK) + 1)).cast("string"),
        )
        .otherwise(content.cast("string"))
    )


def first_record(text: Column | str) -> Column:
    """Return the first CSV record, or '' if there is none."""
    return regexp_extract(text, FIRST_RECORD_PATTERN, 1)


def drop_first_record(text: Column | str) -> Column:
    """Remove the first record from CSV text."""
    return regexp_replace(text, FIRST_RECORD_PATTERN, "")


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, preserving line breaks inside quoted fields and skipping empty lines."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_record_chunks(text: Column | str) -> Column:
    """Split CSV text into chunks of up to `RECORDS_PER_CHUNK` complete records."""
    return regexp_extract_all(
        text, lit(rf"(?:{RECORD_PATTERN}[\r\n]*+){{1,{RECORDS_PER_CHUNK}}}+"), 0
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(
        rf"^(?:{CLOSED_FIELD_PATTERN}(?:[,\r\n]|\z))*+\z"
    )


def record_remainder(text: Column | str) -> Column:
    """Return the rest of the current record for text that starts inside a quoted field."""
    return substr(first_record(concat(lit('"'), text)), lit(2))


def split_fields(record: str) -> Column:
    """Split a record into raw fields, keeping their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(col(record).contains('"'), quote_aware_split).otherwise(
        split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def is_null_token(field: Column) -> Column:
    """Check whether a raw field is a null token, quoted or unquoted."""
    return field.isin(*NULL_TOKENS, *[f'"{token}"' for token in NULL_TOKENS])


def parse_field(field: Column) -> Column:
    """Unquote a raw field, converting null tokens to null."""
    return when(~is_null_token(field), unquote(field))


def records_are_well_formed(text: Column | str, max_fields: Column) -> Column:
    """Check that no record has more than `max_fields` fields and that all quotes are closed."""
    pattern = rf"^(?:{CLOSED_FIELD_PATTERN}(?:,{CLOSED_FIELD_PATTERN}){{0,%d}}+(?:[\r\n]++|\z))*+\z"
    return rlike(text, format_string(pattern, max_fields - 1))
