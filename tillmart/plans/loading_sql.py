"""The loading jobs in DuckDB SQL."""

from tillmart.plans.cleaning_sql import RAW_COLUMNS
from tillmart.plans.customers_sql import RFM_CUSTOMERS_SQL
from tillmart.schema import CSV_HEADERS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_HEADERS = list(CSV_HEADERS.values())
_VALUES = ", ".join(
    f"""fields[list_position(names, '{name}')] AS "{name}" """ for name in _HEADERS
)

# Every non-empty line after its file's header, with its string fields and any rejection reason.
VALIDATED_UPLOADS = rf"""(
    WITH split AS (
        SELECT file_name, line_no, text AS line_text,
               if(regexp_full_match(text || ',', '(?:{_CSV_FIELD_PATTERN})*'),
                  [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN}', 1)], NULL) AS fields
        FROM (SELECT *, regexp_replace(line_text, '[^\x00-\xff]', '?', 'g') AS text
              FROM upload_lines)),
    bound AS (
        SELECT *, {_VALUES}
        FROM (SELECT *, first_value(fields) OVER in_file AS names FROM split
              WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
              QUALIFY row_number() OVER in_file > 1 AND line_text <> ''))
    SELECT * EXCLUDE (line_no, fields, names),
           [concat_ws('=', names[i], fields[i]) FOR i IN range(1, len(names) + 1)
            IF ifnull(names[i], '') NOT IN {tuple(_HEADERS)}] AS other_columns,
           CASE WHEN list_sort([n FOR n IN names IF n IN {tuple(_HEADERS)}])
                     IS DISTINCT FROM list_sort({_HEADERS}) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
                WHEN Quantity IS NOT NULL AND NOT (regexp_full_match(Quantity, '[+-]?\d+')
                     AND try_cast(Quantity AS INT) IS NOT NULL) THEN 'bad_quantity'
                WHEN Price IS NOT NULL AND NOT (regexp_full_match(Price, '[+-]?(\d+\.?\d*|\.\d+)')
                     AND try_cast(Price AS DECIMAL(12, 4)) IS NOT NULL) THEN 'bad_price'
           END AS reason
    FROM bound)"""

RAW_FULL_REFRESH_SQL = f"SELECT {RAW_COLUMNS} FROM invoice_lines"
LOAD_RAW_TO_DATABASE_SQL = RAW_FULL_REFRESH_SQL
LOAD_SEGMENTS_TO_DATABASE_SQL = RFM_CUSTOMERS_SQL

UPLOAD_QUARANTINE_SQL = f"""
SELECT file_name, line_text, reason FROM {VALIDATED_UPLOADS} WHERE reason IS NOT NULL"""
