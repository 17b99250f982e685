"""omzet: sales reporting on Spark.

Daily, weekly, monthly, yearly and date-range sales reports (revenue, orders,
customers, units, per-order and per-customer means, best product and top
customer) over a wholesale trader's order tables, plus customer activity views,
key-integrity audits, SQL functions, scheduled refresh jobs and streaming
versions of the daily report. Every operator returns a lazy DataFrame built from
Spark's own functions.
"""

from omzet.sources.tables import SalesTables, read_tables

__all__ = ["SalesTables", "read_tables"]
