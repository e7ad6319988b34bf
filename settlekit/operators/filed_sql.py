"""Reference SQL (DuckDB) for filed reports after a later delivery."""

from settlekit.operators.imports_sql import CA_ORDER_IMPORT, US_ORDER_IMPORT
from settlekit.operators.ledger_sql import MONTHLY_SUMMARY, MONTHLY_SUMMARY_CA
from settlekit.operators.orders_sql import CA_ORDER_DETAILS, US_ORDER_DETAILS

REPORTS = {("US", "summary"): MONTHLY_SUMMARY, ("US", "details"): US_ORDER_DETAILS, ("US", "import"): US_ORDER_IMPORT,
           ("CA", "summary"): MONTHLY_SUMMARY_CA, ("CA", "details"): CA_ORDER_DETAILS, ("CA", "import"): CA_ORDER_IMPORT}

# The ledger with the later files in place of earlier ones of the same name.
LEDGER = """(
    SELECT * FROM settlement_lines WHERE source_file NOT IN (SELECT source_file FROM late_settlement_lines)
    UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM late_settlement_lines
) AS settlement_lines"""


def changes(profile: str, report: str, sql: str) -> str:
    now = sql.replace("FROM settlement_lines", f"FROM {LEDGER}")
    count = lambda rows: f"(SELECT count(*) FROM {rows} r WHERE r.month = m.month)"
    return f"""
SELECT '{profile}' AS profile, '{report}' AS report, month, {count('filed')} AS filed_rows, {count('now')} AS current_rows,
       {count('(SELECT * FROM filed EXCEPT ALL SELECT * FROM now)')} AS withdrawn_rows,
       {count('(SELECT * FROM now EXCEPT ALL SELECT * FROM filed)')} AS added_rows
FROM (SELECT month FROM filed UNION SELECT month FROM now) m
""", now


def changed_months(profile: str, report: str, sql: str) -> str:
    counts, now = changes(profile, report, sql)
    return (f"SELECT *, withdrawn_rows + added_rows > 0 AS is_rewritten FROM "
            f"(WITH filed AS MATERIALIZED ({sql}), now AS MATERIALIZED ({now}) {counts})")


REFRESH_FILED_REPORTS = " UNION ALL ".join(changed_months(*key, sql) for key, sql in REPORTS.items())
