"""Parsing of uploaded profile CSV files, using each file's own header.

Spark's CSV source assumes the same column order for all files in a scan, but the order varies by team.
Whole files are therefore split into records and fields with regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from trendmart.functions.text import or_empty
from trendmart.operators.profiles import PROFILE_FIELDS

# A quote is special only at the start of a field. Possessive quantifiers prevent stack overflows on long fields.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def _body_without_bom() -> Column:
    return regexp_replace(or_empty("body"), r"\A\x{FEFF}", "")


def _fields(record: Column | str) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf'\A"({_QUOTED_PATTERN})"?', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_header() -> Column:
    first_record = regexp_extract(_body_without_bom(), _RECORD_PATTERN, 1)
    return when(first_record == "", array()).otherwise(
        transform(_fields(first_record), _unquote)
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Check that each file's header has all six profile columns, and report missing and extra columns."""
    required = lit(list(PROFILE_FIELDS))
    missing = array_except(required, "header")
    extra = array_except("header", required)
    return files.withColumn("header", _parse_header()).select(
        "file_path",
        (size(missing) == 0).alias("accepted"),
        array_join(sort_array(missing), ",").alias("missing_columns"),
        array_join(sort_array(extra), ",").alias("extra_columns"),
    )


def parse_profile_records(files: DataFrame) -> DataFrame:
    """Extract the six raw fields of each record, numbered from 1 per file. Skips files with an incomplete header."""
    column_positions = array(
        *(array_position("header", name).cast("int") for name in PROFILE_FIELDS)
    )
    records = when(
        array_min("places") > 0,
        regexp_extract_all(_body_without_bom(), lit(_RECORD_PATTERN), 1),
    )
    parsed = (
        files.withColumn("header", _parse_header())
        .withColumn("places", column_positions)
        .select("file_path", "places", posexplode(records).alias("record_no", "record"))
        .filter(col("record_no") > 0)
        .withColumn("fields", _fields("record"))
    )
    values = (
        try_element_at("fields", col("places")[index])
        for index in range(len(PROFILE_FIELDS))
    )
    return parsed.select(
        "file_path",
        col("record_no").cast("bigint"),
        *(_unquote(value).alias(name) for name, value in zip(PROFILE_FIELDS, values)),
    )


def build_persona_csv(profiles: DataFrame, file_path: str) -> DataFrame:
    """Serialize the small, fixed list of personas as a single CSV file in upload format, ordered by ``line_no``."""
    quote = lit('"')
    fields = (
        concat(quote, replace(or_empty(name), quote, lit('""')), quote)
        for name in PROFILE_FIELDS
    )
    lines = sort_array(
        collect_list(struct("line_no", concat_ws(",", *fields).alias("line")))
    )["line"]
    body = concat_ws("\n", lit(",".join(PROFILE_FIELDS)), lines, lit(""))
    return profiles.agg(lit(file_path).alias("file_path"), body.alias("body"))
