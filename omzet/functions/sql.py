"""The reports as SQL functions: scalar metrics and table-valued reports.

``register_sql_functions`` publishes the export tables as session views and
installs temporary SQL functions over them:

* scalar: the nine period metrics ``f(start_date, end_date)``,
  ``calendar_revenue(type, anchor_date)``, ``discount_amount(price)`` and
  ``double_value(n)``;
* table: ``resolve_periods(type, date1, date2 DEFAULT NULL)``,
  ``best_product(start_date, end_date)``, ``best_customer(start_date, end_date)``,
  ``sales_report(type, date1, date2 DEFAULT NULL)`` and
  ``sales_report_key_value(type, date1, date2 DEFAULT NULL)``.

They are SQL-bodied functions, so Spark inlines them into the calling query
and optimises the result like any other plan (no Python at run time). Their
definitions mirror the DataFrame operators and are tested against them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from omzet.functions.periods import resolve_sql, sql_literal
from omzet.sources.tables import SalesTables

VIEWS = {
    "orders": "sales_orders",
    "lines": "sales_lines",
    "customers": "sales_customers",
    "products": "sales_products",
}

_AMOUNT = "CAST(l.unit_price AS DOUBLE) * CAST(l.quantity AS DOUBLE) * (1.0D - CAST(l.discount AS DOUBLE))"
_PERIOD_LINES = (
    "FROM sales_orders o JOIN sales_lines l ON o.order_id = l.order_id "
    "WHERE o.order_date BETWEEN start_date AND end_date"
)
_PERIOD_ORDERS = "FROM sales_orders o WHERE o.order_date BETWEEN start_date AND end_date"

METRIC_FUNCTIONS = {
    "total_revenue": ("DOUBLE", f"SELECT COALESCE(SUM({_AMOUNT}), 0.0D) {_PERIOD_LINES}"),
    "order_count": ("BIGINT", f"SELECT COUNT(*) {_PERIOD_ORDERS}"),
    "customer_count": ("BIGINT", f"SELECT COUNT(DISTINCT o.customer_id) {_PERIOD_ORDERS}"),
    "order_product_pairs": (
        "BIGINT", f"SELECT COUNT(DISTINCT o.order_id, l.product_id) {_PERIOD_LINES}",
    ),
    "units_sold": ("BIGINT", f"SELECT COALESCE(SUM(l.quantity), 0L) {_PERIOD_LINES}"),
    "mean_revenue_per_order": (
        "DOUBLE",
        "SELECT COALESCE(try_divide(SUM(rev), COUNT_IF(n > 0)), 0.0D) FROM ("
        f"SELECT o.order_id, SUM({_AMOUNT}) AS rev, COUNT({_AMOUNT}) AS n {_PERIOD_LINES} GROUP BY o.order_id)",
    ),
    "mean_lines_per_order": (
        "BIGINT",
        "SELECT COALESCE(CAST(bround(AVG(n), 0) AS BIGINT), 0L) FROM ("
        f"SELECT o.order_id, COUNT(*) AS n {_PERIOD_LINES} GROUP BY o.order_id)",
    ),
    "mean_orders_per_customer": (
        "BIGINT",
        "SELECT COALESCE(CAST(bround(try_divide(COUNT(*), COUNT(DISTINCT o.customer_id)), 0) AS BIGINT), 0L) "
        f"{_PERIOD_ORDERS}",
    ),
    "mean_revenue_per_customer": (
        "DOUBLE",
        f"SELECT COALESCE(try_divide(SUM({_AMOUNT}), COUNT(DISTINCT o.customer_id)), 0.0D) {_PERIOD_LINES}",
    ),
}

_CALENDAR = f"""
CREATE OR REPLACE TEMPORARY FUNCTION calendar_revenue(type STRING, anchor_date DATE)
RETURNS DOUBLE
RETURN SELECT COALESCE(SUM({_AMOUNT}), 0.0D)
FROM sales_orders o JOIN sales_lines l ON o.order_id = l.order_id
WHERE CASE
  WHEN type = 'harian' THEN o.order_date = anchor_date
  WHEN type = 'mingguan' THEN o.order_date BETWEEN trunc(anchor_date, 'year')
       AND date_sub(add_months(trunc(anchor_date, 'year'), 12), 1)
       AND weekofyear(o.order_date) = weekofyear(anchor_date)
  WHEN type = 'bulanan' THEN o.order_date BETWEEN trunc(anchor_date, 'month') AND last_day(anchor_date)
  WHEN type = 'tahunan' THEN o.order_date BETWEEN trunc(anchor_date, 'year')
       AND date_sub(add_months(trunc(anchor_date, 'year'), 12), 1)
  ELSE FALSE END
"""

_COLUMN_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION discount_amount(price DOUBLE) RETURNS DOUBLE "
    "RETURN CAST(price AS DOUBLE) * 0.1D",
    "CREATE OR REPLACE TEMPORARY FUNCTION double_value(n BIGINT) RETURNS BIGINT RETURN n * 2",
]

_START, _END, _VALID = resolve_sql("type", "date1", "date2")
_RESOLVE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION resolve_periods(type STRING, date1 STRING, date2 STRING DEFAULT NULL)
RETURNS TABLE (type STRING, start_date DATE, end_date DATE, valid BOOLEAN)
RETURN SELECT type, {_START} AS start_date, {_END} AS end_date, {_VALID} AS valid
"""

_BEST_PRODUCT = """
CREATE OR REPLACE TEMPORARY FUNCTION best_product(start_date DATE, end_date DATE)
RETURNS TABLE (product_id BIGINT, product_name STRING, unit_price FLOAT)
RETURN
SELECT p.product_id, p.product_name, p.unit_price
FROM (SELECT l.product_id, SUM(l.quantity) AS units
      FROM sales_orders o JOIN sales_lines l ON o.order_id = l.order_id
      WHERE o.order_date BETWEEN start_date AND end_date
      GROUP BY l.product_id) u
JOIN sales_products p ON u.product_id = p.product_id
ORDER BY u.units DESC NULLS FIRST, p.product_id
LIMIT 1
"""

_BEST_CUSTOMER = f"""
CREATE OR REPLACE TEMPORARY FUNCTION best_customer(start_date DATE, end_date DATE)
RETURNS TABLE (customer_id STRING, company_name STRING, total_spending DOUBLE)
RETURN
SELECT c.customer_id, c.company_name, s.total_spending
FROM (SELECT o.customer_id, SUM({_AMOUNT}) AS total_spending
      FROM sales_orders o JOIN sales_lines l ON o.order_id = l.order_id
      WHERE o.order_date BETWEEN start_date AND end_date AND o.customer_id IS NOT NULL
      GROUP BY o.customer_id) s
JOIN sales_customers c ON s.customer_id = c.customer_id
ORDER BY s.total_spending DESC NULLS FIRST, c.customer_id
LIMIT 1
"""

_SALES_REPORT = f"""
CREATE OR REPLACE TEMPORARY FUNCTION sales_report(type STRING, date1 STRING, date2 STRING DEFAULT NULL)
RETURNS TABLE (type STRING, start_date DATE, end_date DATE, total_money DOUBLE,
               total_transaction BIGINT, total_product_sold BIGINT, total_customer BIGINT,
               mean_money_per_transaction DOUBLE, mean_product_per_transaction BIGINT,
               mean_transaction_per_customer BIGINT, mean_money_per_customer DOUBLE,
               best_sold_product STRING, best_customer STRING)
RETURN
WITH r AS (SELECT * FROM resolve_periods(type, date1, date2)
           WHERE CASE WHEN valid THEN TRUE ELSE CAST(raise_error('malformed period request') AS BOOLEAN) END),
po AS (SELECT o.order_id, o.customer_id FROM sales_orders o JOIN r
       ON o.order_date BETWEEN r.start_date AND r.end_date),
pl AS (SELECT po.order_id, po.customer_id, l.product_id, l.quantity, {_AMOUNT} AS amount
       FROM po JOIN sales_lines l ON po.order_id = l.order_id),
per_order AS (SELECT order_id, SUM(amount) AS rev, COUNT(amount) AS n_priced, COUNT(*) AS n_lines
              FROM pl GROUP BY order_id),
m_orders AS (SELECT COUNT(*) AS n, COUNT(DISTINCT customer_id) AS c FROM po),
m_lines AS (SELECT COALESCE(SUM(amount), 0.0D) AS revenue, COALESCE(SUM(quantity), 0L) AS units,
                   COUNT(DISTINCT customer_id) AS buyers FROM pl),
m_means AS (SELECT try_divide(SUM(rev), COUNT_IF(n_priced > 0)) AS mrpo,
                   CAST(bround(AVG(n_lines), 0) AS BIGINT) AS mlpo FROM per_order),
bp AS (SELECT p.product_name FROM (SELECT product_id, SUM(quantity) AS units FROM pl GROUP BY product_id) u
       JOIN sales_products p ON u.product_id = p.product_id
       ORDER BY u.units DESC NULLS FIRST, p.product_id LIMIT 1),
bc AS (SELECT c.company_name FROM (SELECT customer_id, SUM(amount) AS spend FROM pl
                                   WHERE customer_id IS NOT NULL GROUP BY customer_id) s
       JOIN sales_customers c ON s.customer_id = c.customer_id
       ORDER BY s.spend DESC NULLS FIRST, c.customer_id LIMIT 1)
SELECT r.type, r.start_date, r.end_date,
       m_lines.revenue, m_orders.n, m_lines.units, m_orders.c,
       COALESCE(m_means.mrpo, 0.0D), COALESCE(m_means.mlpo, 0L),
       COALESCE(CAST(bround(try_divide(m_orders.n, m_orders.c), 0) AS BIGINT), 0L),
       COALESCE(try_divide(m_lines.revenue, m_lines.buyers), 0.0D),
       bp.product_name, bc.company_name
FROM r CROSS JOIN m_orders CROSS JOIN m_lines CROSS JOIN m_means
     LEFT JOIN bp ON TRUE LEFT JOIN bc ON TRUE
"""

# Shortest text that reads back as the same double, in plain notation, in steps.
_DOUBLE_TEXT = [
    "CREATE OR REPLACE TEMPORARY FUNCTION shortest_scientific(x DOUBLE) RETURNS STRING RETURN coalesce("
    + ", ".join(
        f"CASE WHEN CAST(format_string('%.{p - 1}e', x) AS DOUBLE) = x THEN format_string('%.{p - 1}e', x) END"
        for p in (15, 16, 17)
    )
    + ", CAST(x AS STRING))",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION place_point(digits STRING, pt INT) RETURNS STRING RETURN
    CASE WHEN pt <= 0 THEN '0.' || repeat('0', -pt) || digits
         WHEN pt >= length(digits) THEN digits || repeat('0', pt - length(digits))
         ELSE substring(digits, 1, pt) || '.' || substring(digits, pt + 1) END""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION plain_number(body STRING) RETURNS STRING RETURN
    regexp_replace(regexp_replace(regexp_replace(place_point(
        regexp_replace(substring_index(body, 'e', 1), '[.]', ''),
        CASE WHEN body LIKE '%e%' THEN CAST(substring_index(body, 'e', -1) AS INT)
             ELSE length(substring_index(body, '.', 1)) - 1 END + 1),
      '([.][0-9]*?)0+$', '$1'), '[.]$', ''), '^0+([0-9])', '$1')""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION double_text(x DOUBLE) RETURNS STRING RETURN
    CASE WHEN x IS NULL THEN NULL WHEN x = 0 THEN '0'
         WHEN x < 0 THEN '-' || plain_number(regexp_replace(lower(shortest_scientific(x)), '^-', ''))
         ELSE plain_number(lower(shortest_scientific(x))) END""",
]


def _key_value_function() -> str:
    from omzet.operators.reports import KEY_VALUE_LABELS

    doubles = ("total_money", "mean_money_per_transaction", "mean_money_per_customer")

    def text(col: str) -> str:
        if col in ("start_date", "end_date"):
            return f"date_format(t.{col}, 'yyyy-MM-dd')"
        if col in doubles:
            return f"t.{col}_text"
        if col in ("best_sold_product", "best_customer"):
            return f"coalesce(t.{col}, 'N/A')"
        return f"CAST(t.{col} AS STRING)"

    texts = ", ".join(f"double_text(r.{c}) AS {c}_text" for c in doubles)
    rows = ",\n    ".join(f"named_struct('key', '{label}', 'value', {text(col)})" for label, col in KEY_VALUE_LABELS)
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION sales_report_key_value(type STRING, date1 STRING, date2 STRING DEFAULT NULL)
RETURNS TABLE (key STRING, value STRING)
RETURN
WITH t AS (SELECT r.*, {texts} FROM sales_report(type, date1, date2) r)
SELECT kv.key, kv.value
FROM t LATERAL VIEW inline(array(
    {rows})) kv AS key, value
"""


def publish_tables(tables: SalesTables) -> None:
    """Publish the typed tables as the session views the SQL functions read."""
    tables.orders.createOrReplaceTempView(VIEWS["orders"])
    tables.lines.createOrReplaceTempView(VIEWS["lines"])
    tables.customers.createOrReplaceTempView(VIEWS["customers"])
    tables.products.createOrReplaceTempView(VIEWS["products"])


def metric_statements() -> list[str]:
    return [
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_date DATE, end_date DATE) "
        f"RETURNS {rtype} RETURN {body}"
        for name, (rtype, body) in METRIC_FUNCTIONS.items()
    ]


def function_statements() -> list[str]:
    """Every CREATE statement, in dependency order."""
    return [
        *metric_statements(),
        _CALENDAR,
        *_COLUMN_FUNCTIONS,
        _RESOLVE,
        _BEST_PRODUCT,
        _BEST_CUSTOMER,
        _SALES_REPORT,
        *_DOUBLE_TEXT,
        _key_value_function(),
    ]


FUNCTION_NAMES = (
    *METRIC_FUNCTIONS,
    "calendar_revenue",
    "discount_amount",
    "double_value",
    "resolve_periods",
    "best_product",
    "best_customer",
    "sales_report",
    "shortest_scientific",
    "place_point",
    "plain_number",
    "double_text",
    "sales_report_key_value",
)


def register_sql_functions(tables: SalesTables) -> None:
    """Publish the tables and install (or replace) every SQL function."""
    publish_tables(tables)
    for statement in function_statements():
        tables.spark.sql(statement)


def drop_sql_functions(spark: SparkSession) -> None:
    """Remove the SQL functions (those present; absent ones are skipped)."""
    for name in reversed(FUNCTION_NAMES):
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")


def install_function(spark: SparkSession, statement: str, replace: bool = False) -> None:
    """Install one function; without ``replace`` a taken name raises."""
    text = statement.strip()
    if not replace:
        text = text.replace("CREATE OR REPLACE TEMPORARY FUNCTION", "CREATE TEMPORARY FUNCTION", 1)
    spark.sql(text)


def metrics_by_sql(spark: SparkSession, start_date: str | None, end_date: str | None) -> DataFrame:
    """One row selecting the nine metric functions for literal bounds."""
    s, e = (f"CAST({sql_literal(bound)} AS DATE)" for bound in (start_date, end_date))
    calls = ", ".join(f"{name}({s}, {e}) AS {name}" for name in METRIC_FUNCTIONS)
    return spark.sql(f"SELECT {s} AS start_date, {e} AS end_date, {calls}")


def report_by_sql(spark: SparkSession, period_type: str | None, date1: str | None, date2: str | None = None) -> DataFrame:
    """``SELECT * FROM sales_report(...)`` for literal arguments (date2 optional)."""
    args = [sql_literal(x) for x in (period_type, date1)] + ([sql_literal(date2)] if date2 is not None else [])
    return spark.sql(f"SELECT * FROM sales_report({', '.join(args)})")


def sql_scalar_functions_job(spark: SparkSession, tables_dir: str, start_date: str = "1997-01-01", end_date: str = "1997-01-31") -> DataFrame:
    """Install the SQL functions over a folder of exports and select the nine metrics by SQL."""
    from omzet.sources.tables import read_tables

    register_sql_functions(read_tables(spark, tables_dir))
    return metrics_by_sql(spark, start_date, end_date)


def sql_table_functions_job(spark: SparkSession, tables_dir: str, period_type: str = "bulanan", date1: str = "1997-01", date2: str | None = None) -> DataFrame:
    """Install the SQL functions and select the wide report through ``sales_report(...)``."""
    from omzet.sources.tables import read_tables

    register_sql_functions(read_tables(spark, tables_dir))
    return report_by_sql(spark, period_type, date1, date2)


def function_lifecycle(tables: SalesTables, start_date: str = "1997-01-01", end_date: str = "1997-01-31") -> DataFrame:
    """Install, refuse a plain re-install, replace and drop the SQL functions.

    Returns the metrics row selected while the functions were installed, with
    ``plain_create_refused`` (a second plain CREATE of a taken name failed) and
    ``dropped`` (no function name resolves after the drop).
    """
    spark = tables.spark
    drop_sql_functions(spark)
    register_sql_functions(tables)
    try:
        install_function(spark, metric_statements()[0])
        refused = False
    except AnalysisException as error:
        if "ALREADY_EXISTS" not in (error.getCondition() or ""):
            raise
        refused = True
    install_function(spark, metric_statements()[0], replace=True)
    result = metrics_by_sql(spark, start_date, end_date)
    drop_sql_functions(spark)
    remaining = [n for n in FUNCTION_NAMES if spark.catalog.functionExists(n)]
    from pyspark.sql import functions as F

    return result.withColumns(
        {"plain_create_refused": F.lit(refused), "dropped": F.lit(not remaining)}
    )


def function_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from omzet.sources.tables import read_tables

    return function_lifecycle(read_tables(spark, tables_dir))
