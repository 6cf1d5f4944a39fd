"""Strict parser for CSV sales exports with one record per line.

Spark's CSV source is permissive in ways that corrupt sales data: it accepts an unclosed quote, parses `1,204.50` and
`1e3` as numbers, and skips a header only at the top of a file. Files are therefore read as text, which Spark splits
across tasks, and a line is passed to `from_csv` only if it exactly matches the declared format.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, left, length, struct, when
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillroll.functions.parsing import get_type_pattern
from tillroll.sources.files import Location
from tillroll.sources.schemas import EXPORTED_SALE_SCHEMA
from tillroll.sources.scratch import materialize

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_TEXT_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# Lines never contain LF, so using it for the parser's other special characters preserves CR and NUL as literal text.
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n", "charToEscapeQuoteEscaping": "\n"}
# Marker and metadata files created by job committers and file systems.
_MARKER_FILE_PATTERN = re.compile(
    r".*/(_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.[^/]*\.crc|\.DS_Store)"
)


class HiddenExports(ValueError):
    """Raised when the export folder contains hidden files that Spark would silently skip."""


@dataclass(frozen=True)
class ParsedExports:
    """Valid records in `sales`, and the `file_name`, `line_text` and `reason` of invalid lines in `rejected`."""

    sales: DataFrame
    rejected: DataFrame


def _build_field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _TEXT_FIELD_PATTERN
    value_pattern = f"(?:{get_type_pattern(data_type)})?"
    return f'(?>"{value_pattern}"|{value_pattern})'


def _matches_field_patterns(line: Column, field_patterns: list[str]) -> Column:
    return line.rlike(r"\A" + ",".join(field_patterns) + r"\z")


def parse_export_lines(
    lines_df: DataFrame, schema: StructType = EXPORTED_SALE_SCHEMA
) -> ParsedExports:
    """Parse each (`file_name`, `line_text`) row independently, in a single pass.

    Empty lines and headers are skipped wherever they appear. Empty fields become null and values are not trimmed.
    An invalid line is rejected in full as `malformed_line` (broken quoting or wrong field count) or as
    `invalid_value` (a number, timestamp or boolean that is badly formatted or out of range for its type).
    """
    line = col("line_text")
    is_header = _matches_field_patterns(
        line, [rf'(?:\Q{name}\E|"\Q{name}\E")' for name in schema.names]
    )
    is_well_formed = _matches_field_patterns(
        line, [_build_field_pattern(field.dataType) for field in schema]
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    split_df = lines_df.filter((line != "") & ~is_header).withColumn(
        "texts",
        when(is_well_formed, from_csv(line, string_schema.toDDL(), _CSV_OPTIONS)),
    )

    raw_fields = col("texts")
    typed_df = split_df.withColumns(
        {
            field.name: raw_fields[field.name].try_cast(field.dataType)
            for field in schema
        }
    )
    is_rejected = raw_fields.isNull()
    for field in schema:
        if not isinstance(field.dataType, StringType):
            is_rejected |= raw_fields[field.name].isNotNull() & col(field.name).isNull()
    reason = when(
        _matches_field_patterns(line, [_TEXT_FIELD_PATTERN] * len(schema)),
        "invalid_value",
    ).otherwise("malformed_line")
    rejection = when(
        is_rejected, struct("file_name", "line_text", reason.alias("reason"))
    )

    parsed_df = materialize(
        typed_df.select(*schema.names, rejection.alias("rejection")), "parsed-exports"
    )
    return ParsedExports(
        sales=parsed_df.filter(col("rejection.reason").isNull()).drop("rejection"),
        rejected=parsed_df.filter(col("rejection.reason").isNotNull()).select(
            "rejection.*"
        ),
    )


def read_exports(
    spark: SparkSession, folder: str, schema: StructType = EXPORTED_SALE_SCHEMA
) -> ParsedExports:
    """Parse every file under `folder`. Lines may end in LF or CRLF; `file_name` is the file's full path.

    Spark skips files and folders whose names start with an underscore or a dot. To prevent silent data loss, these
    raise `HiddenExports` unless they are known markers such as _SUCCESS.
    """
    if hidden := [
        path
        for path in Location(spark, folder).hidden_paths()
        if not _MARKER_FILE_PATTERN.fullmatch(path)
    ]:
        raise HiddenExports(
            f"rename these so that they can be read, or move them away: {', '.join(hidden)}"
        )
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    value = col("value")
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        when(value.endswith("\r"), left(value, length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
    )
    return parse_export_lines(lines_df, schema)
