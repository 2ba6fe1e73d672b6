"""DuckDB reference queries for the clean layer, and SQL fragments shared by the other queries."""

RAW_COLUMNS = "invoice, stock_code, description, quantity, invoice_date_text, price, customer_id, country"
IS_CANCELLED = "left(invoice, 1) IN ('C', 'c')"
IS_SALE = f"(NOT {IS_CANCELLED} AND quantity > 0 AND price > 0 AND trim(customer_id, ' ') <> '')"
IS_RETURN = f"(quantity < 0 OR {IS_CANCELLED})"
UNITS = "abs(quantity::BIGINT)"
MONEY = "DECIMAL(33, 4)"


def pct(numerator: str, denominator: str) -> str:
    """Build a percentage expression that rounds once, to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_num, scaled_denom = (
        f"(({expr}) * 10000)::HUGEINT" for expr in (numerator, denominator)
    )
    return f"(((20000 * {scaled_num} + {scaled_denom}) // nullif(2 * {scaled_denom}, 0))::BIGINT * 0.01)::DECIMAL(5, 2)"


def _blank_to_null_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE (nullif(trim(description, ' '), '') AS description,
                      nullif(trim(customer_id, ' '), '') AS customer_id)
    FROM {source}"""


def _parse_invoice_time_sql(source: str) -> str:
    return rf"""
    SELECT * EXCLUDE (parts), invoice_datetime::DATE AS invoice_date,
           date_trunc('month', invoice_datetime)::DATE AS invoice_month
    FROM (
        SELECT *, try_strptime(
            concat_ws(' ', CASE WHEN length(parts.y) = 4 THEN nullif(parts.y, '0000')
                                WHEN parts.y >= '70' THEN '19' || parts.y
                                ELSE '20' || parts.y END, parts.m, parts.d, parts.t),
            '%Y %m %d %H:%M') AS invoice_datetime
        FROM (
            SELECT *, regexp_extract(invoice_date_text,
                '^ *(\d\d?)/(\d\d?)/(\d\d|\d\d\d\d) (\d\d?:\d\d?) *$',
                ['m', 'd', 'y', 't']) AS parts
            FROM {source}))"""


def _line_revenue_sql(source: str) -> str:
    return f"""
    SELECT *, (quantity * price::DECIMAL(23, 4))::DECIMAL(23, 4) AS line_revenue FROM {source}"""


def _quality_flags_sql(source: str) -> str:
    return f"""
    SELECT *, ({IS_CANCELLED} IS TRUE)::INT AS is_cancelled_invoice,
           (quantity < 0 IS TRUE)::INT AS is_negative_quantity,
           (price <= 0 IS TRUE)::INT AS is_zero_or_negative_price,
           (trim(customer_id, ' ') <> '' IS NOT TRUE)::INT AS is_missing_customer
    FROM {source}"""


def _valid_sale_flag_sql(source: str) -> str:
    return f"SELECT *, ({IS_SALE} IS TRUE)::INT AS is_valid_sales_row FROM {source}"


def clean(source: str = "invoice_lines") -> str:
    """Build a subquery that applies all cleaning steps to a table or subquery."""
    for step in (
        _blank_to_null_sql,
        _parse_invoice_time_sql,
        _line_revenue_sql,
        _quality_flags_sql,
        _valid_sale_flag_sql,
    ):
        source = f"({step(source)})"
    return source


def sales(source: str = "invoice_lines") -> str:
    """Build a subquery that selects the valid sales from a table or subquery."""
    return f"(SELECT * FROM {clean(source)} WHERE is_valid_sales_row = 1)"


CLEAN = clean()
SALES = sales()
CODED_SALES = f"(SELECT * FROM {SALES} WHERE stock_code IS NOT NULL)"
DATED_SALES = f"(SELECT * FROM {SALES} WHERE invoice_date IS NOT NULL)"
RETURNS = f"(SELECT * FROM {CLEAN} WHERE {IS_RETURN})"

CLEAN_COLUMNS = """
    invoice, stock_code, description, quantity, invoice_date_text, invoice_datetime, invoice_date,
    invoice_month, price, customer_id, country, line_revenue, is_cancelled_invoice,
    is_negative_quantity, is_zero_or_negative_price, is_missing_customer, is_valid_sales_row"""

BLANK_TO_NULL_SQL = _blank_to_null_sql("invoice_lines")
PARSE_INVOICE_TIME_SQL = _parse_invoice_time_sql("invoice_lines")
LINE_REVENUE_SQL = _line_revenue_sql("invoice_lines")
QUALITY_FLAGS_SQL = _quality_flags_sql("invoice_lines")
VALID_SALE_FLAG_SQL = _valid_sale_flag_sql("invoice_lines")
CLEAN_TRANSACTIONS_SQL = f"SELECT {CLEAN_COLUMNS} FROM {CLEAN}"
VALID_SALES_SQL = f"SELECT {CLEAN_COLUMNS} FROM {SALES}"
RETURN_LINES_SQL = f"SELECT {CLEAN_COLUMNS} FROM {RETURNS}"
