"""Parse uploaded CSV files: each line is either cast to the raw schema or rejected with a reason.

Spark's CSV reader is unsuitable: it maps all files in a folder by position using a single header,
silently repairs malformed quoting and cannot report why a line failed. Instead, files are read as
text, which keeps large files splittable, and each line is mapped to columns using its own file's
header. A record is one physical line unless ``multi_line`` is set.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillmart.functions.columns import pushdown_barrier
from tillmart.scale.joins import KEY_ROWS, key_row_count, lookup_join
from tillmart.scale.staging import materialize
from tillmart.schema import CSV_HEADERS, RAW_SCHEMA

UPLOAD_ENCODING = "ISO-8859-1"
QUARANTINE_SCHEMA = "file_name string, line_text string, reason string"

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^",\n]*+)'
# Match complete fields up to a line ending; fall back to the physical line if quoting is malformed.
RECORD_PATTERN = rf"\G(?!\z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?|[^\n]*+)(?:\n|\z)"
NUMERIC_PATTERNS = {
    "quantity": r"\A[+-]?\d+\z",
    "price": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z",
}
COMPRESSED_FILE_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def read_file_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    encoding: str = UPLOAD_ENCODING,
    multi_line: bool = False,
) -> DataFrame:
    """Read and decode the lines of the files at ``path``, with source file metadata.

    Lines end with LF or CRLF. With ``multi_line``, quoted fields may contain line breaks; each
    file must then fit in the memory of one task.
    """
    raw_bytes = F.col("value").cast("binary")
    line = F.decode(raw_bytes, encoding)
    if multi_line:
        line = F.explode(F.regexp_extract_all(line, F.lit(RECORD_PATTERN), 1))
    lines_df = reader.text(path, wholetext=multi_line, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_bytes"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        (F.octet_length(raw_bytes) + 1).alias("line_bytes"),
        F.lit(BOM_UTF8.decode(encoding, "replace").lstrip("\ufeff")).alias("mark"),
        line.alias("line_text"),
    )
    text = F.col("line_text")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines_df.withColumn("line_text", text_without_cr)


def parse_files(lines_df: DataFrame) -> DataFrame:
    """Parse and validate a batch from :func:`read_file_lines`, as in :func:`parse_lines`."""
    return _validate_lines(_map_file_fields(lines_df))


def read_uploads(
    spark: SparkSession,
    path: str,
    encoding: str = UPLOAD_ENCODING,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, then parse and validate it as in :func:`parse_lines`."""
    return parse_files(read_file_lines(spark.read, path, encoding, multi_line))


def replace_non_latin1_chars(archived_df: DataFrame) -> DataFrame:
    """Replace non-Latin-1 characters in archived lines with ``?``, matching their Latin-1 files."""
    return archived_df.withColumn(
        "line_text", F.regexp_replace("line_text", r"[^\x00-\xFF]", "?")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate ``(file_name, line_no, line_text)`` rows.

    Each file's header is the row with its lowest ``line_no``. Returns one row per line, for
    :func:`get_accepted_lines` and :func:`get_rejected_lines`: the eight expected columns as strings
    named after their CSV headers, and a ``reason`` if the line cannot be loaded.
    """
    headers_df = _extract_headers(
        lines_df.withColumn("line_bytes", F.lit(0)), ["file_name"]
    )
    return _validate_lines(
        _map_fields_to_headers(
            lines_df, headers_df.withColumn("shown_name", F.col("file_name"))
        )
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines cast to the raw schema, with ``file_name`` as the last column."""
    typed_cols = [
        F.col(CSV_HEADERS[f.name]).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA
    ]
    return parsed_df.filter(F.col("reason").isNull()).select(*typed_cols, "file_name")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the full text of each invalid line with the first applicable rejection reason.

    Each file's header and empty lines are skipped, not rejected. Repeated headers are rejected.
    """
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    rejected_df = _filter_data_lines(
        rejected_df.select("source", "file_name", "line.*", "reason")
    )
    return rejected_df.select("file_name", "line_text", "reason")


def ingest_csv(
    spark: SparkSession,
    path: str,
    encoding: str = UPLOAD_ENCODING,
    multi_line: bool = False,
) -> DataFrame:
    """Read all non-empty data lines into string columns named after their CSV headers.

    Extra columns are collected as ``header=value`` in ``other_columns``. A line that cannot be
    split or mapped to its header has null values, a ``reason`` and its full ``line_text``.
    """
    mapped_df = _map_file_fields(
        read_file_lines(spark.read, path, encoding, multi_line)
    )
    is_parsed = F.col("reason").isNull()
    return _filter_data_lines(mapped_df.select("*", "line.*").drop("line")).select(
        "file_name",
        *[
            F.when(is_parsed, F.col(header)).alias(header)
            for header in CSV_HEADERS.values()
        ],
        F.when(is_parsed, F.col("others")).alias("other_columns"),
        "reason",
        F.when(~is_parsed, F.col("line_text")).alias("line_text"),
    )


def conform_schema(source_df: DataFrame) -> DataFrame:
    """Rename, reorder and cast the CSV columns to match the raw schema, dropping other columns.

    All rows are retained. The last column, ``reason``, flags rows that must not be loaded: it holds
    the source's ``reason`` if set, or else any numeric parse error. Invalid numbers become null.
    """
    reasons = (
        ["reason", _invalid_number_reason()]
        if "reason" in source_df.columns
        else [_invalid_number_reason()]
    )
    return source_df.select(
        *map(_cast_raw_column, RAW_SCHEMA.names), F.coalesce(*reasons).alias("reason")
    )


def _map_file_fields(lines_df: DataFrame) -> DataFrame:
    # Line numbers are only needed to locate the header: the first line of the first split.
    line_no = F.when(F.col("in_first_split"), F.monotonically_increasing_id())
    numbered_df = lines_df.withColumns(
        {"file_name": F.col("file_path"), "line_no": line_no}
    )
    # Spark strips the BOM, although in Latin-1 it is three characters of the first column name.
    # Detect it as file size minus total line bytes, which overcounts by one if there is no final LF.
    has_bom = (F.col("file_bytes") - F.col("line_bytes")).isin(
        len(BOM_UTF8) - 1, len(BOM_UTF8)
    )
    has_bom &= ~F.col("file_name").rlike(COMPRESSED_FILE_PATTERN)
    escaped_name = F.replace(
        F.substring_index("file_name", "/", -1), F.lit("+"), F.lit("%2B")
    )
    headers_df = _extract_headers(
        numbered_df, ["file_name", "file_bytes", "mark"]
    ).withColumns(
        {
            "header": F.concat(F.when(has_bom, F.col("mark")).otherwise(""), "header"),
            "shown_name": F.url_decode(escaped_name),
        }
    )
    return _map_fields_to_headers(numbered_df, headers_df)


def _extract_headers(lines_df: DataFrame, file_cols: list[str]) -> DataFrame:
    """Return each file's first line as ``header`` if it is a candidate, with line and byte counts."""
    line = F.col("line_text")
    # Selecting one string per group forces a sort-based aggregation, so first collapse lines that
    # cannot be a valid header into one row per file.
    is_header_candidate = F.col("line_no").isNotNull() & line.contains(
        CSV_HEADERS["stock_code"]
    )
    total_bytes = F.sum("line_bytes").alias("line_bytes")
    return (
        lines_df.groupBy(*file_cols, F.when(is_header_candidate, line).alias("header"))
        .agg(F.min("line_no").alias("line_no"), total_bytes, key_row_count())
        .groupBy(*file_cols)
        .agg(
            F.min_by("header", "line_no").alias("header"),
            total_bytes,
            F.sum(KEY_ROWS).alias(KEY_ROWS),
        )
    )


def _map_fields_to_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Map fields to columns by file header, setting ``reason`` for a malformed header or line."""
    names = F.col("names")
    required = F.lit(list(CSV_HEADERS.values()))
    all_present_once = F.forall(
        required, lambda name: F.size(F.filter(names, lambda n: n == name)) == 1
    )
    is_valid_header = all_present_once & (
        F.array_join("fields", ",") == F.col("header")
    )
    positions = F.transform(
        required, lambda name: (F.array_position(names, name) - 1).cast("int")
    )
    layouts_df = (
        headers_df.withColumn("fields", _split(F.col("header")))
        .withColumn("names", F.transform("fields", _unquote_field))
        .withColumn("positions", F.when(is_valid_header, positions))
        .select("file_name", "shown_name", "names", "positions", KEY_ROWS)
    )

    line, fields = F.col("line_text"), F.col("fields")
    value_cols = [
        _unquote_field(F.get(fields, F.col("positions")[i])).alias(header)
        for i, header in enumerate(CSV_HEADERS.values())
    ]
    extra_positions = F.array_except(
        F.sequence(F.lit(0), F.size(names) - 1), "positions"
    )
    extra_fields = F.transform(
        extra_positions,
        lambda i: F.concat_ws("=", names[i], _unquote_field(F.get(fields, i))),
    )
    is_malformed = (F.array_join(fields, ",") != line) | (
        F.size(fields) != F.size(names)
    )
    reason = F.when(F.col("positions").isNull(), "bad_header").when(
        is_malformed, "bad_shape"
    )
    return (
        lookup_join(lines_df, layouts_df, ["file_name"], spread_by=["line_text"])
        .withColumn("fields", pushdown_barrier(_split(line)))
        .select(
            F.col("file_name").alias("source"),
            F.col("shown_name").alias("file_name"),
            *value_cols,
            extra_fields.alias("others"),
            reason.alias("reason"),
            F.struct("line_no", line).alias("line"),
        )
    )


def _validate_lines(mapped_df: DataFrame) -> DataFrame:
    """Add rejection reasons for invalid numbers, and keep the full text of rejected lines only."""
    return (
        mapped_df.drop("others")
        .withColumn(
            "reason", pushdown_barrier(F.coalesce("reason", _invalid_number_reason()))
        )
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and each source file's header, which must be present in ``lines_df``."""
    lines_df = materialize(lines_df)
    headers_df = lines_df.groupBy("source").agg(
        F.min("line_no").alias("header_no"), key_row_count()
    )
    is_header = (F.col("line_no") == F.col("header_no")).eqNullSafe(True)
    joined_df = lookup_join(lines_df, headers_df, ["source"], spread_by=["line_text"])
    return joined_df.filter(~is_header & (F.col("line_text") != ""))


def _split(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _cast_raw_column(name: str) -> Column:
    """Cast a CSV column to its raw schema type. Malformed or out-of-range numbers become null."""
    text = F.col(CSV_HEADERS[name])
    valid_text = (
        F.when(text.rlike(NUMERIC_PATTERNS[name]), text)
        if name in NUMERIC_PATTERNS
        else text
    )
    return valid_text.try_cast(RAW_SCHEMA[name].dataType).alias(name)


def _invalid_number_reason() -> Column:
    reasons = [
        F.when(
            F.col(CSV_HEADERS[name]).isNotNull() & _cast_raw_column(name).isNull(),
            f"bad_{name}",
        )
        for name in NUMERIC_PATTERNS
    ]
    return F.coalesce(*reasons)
