"""DuckDB SQL implementations of the warehouse queries."""

from staywise.plans.shared_sql import LABELLED, PROFILE_COLUMNS, churn_pct

_COLUMNS = f"customer_id, {PROFILE_COLUMNS}, churn".split(", ")
_FIELDS = [column.replace("_", "") for column in _COLUMNS]
_TABLES = ("customers", "accounts", "services", "churn_status")


def _parse_amount_sql(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({field}, ' '), '-?[0-9]{{1,7}}(\\.[0-9]+)?') "
        f"THEN trim({field}, ' ')::DECIMAL(10, 2) END"
    )


_VALID_CONDITIONS = {
    "gender": "gender IN ('Male', 'Female')",
    **{
        field: f"{field} IN ('Yes', 'No')"
        for field in (
            "partner",
            "dependents",
            "phoneservice",
            "paperlessbilling",
            "churn",
        )
    },
    "internetservice": "internetservice IN ('DSL', 'Fiber optic', 'No')",
    "contract": "contract IN ('Month-to-month', 'One year', 'Two year')",
    "seniorcitizen": "trim(seniorcitizen, ' ') IN ('0', '1')",
    "tenure": "regexp_full_match(trim(tenure, ' '), '[0-9]{1,9}')",
    "monthlycharges": f"coalesce({_parse_amount_sql('monthlycharges')} >= 0, false)",
    "totalcharges": f"coalesce({_parse_amount_sql('totalcharges')} >= 0, true)",
}
_MISSING_CONDITIONS = {
    **{field: f"coalesce({field}, '') = ''" for field in _FIELDS},
    "totalcharges": f"{_parse_amount_sql('totalcharges')} IS NULL",
}
_CAST_EXPRS = {
    "seniorcitizen": "trim(seniorcitizen, ' ')::INT",
    "tenure": "trim(tenure, ' ')::INT",
    "monthlycharges": _parse_amount_sql("monthlycharges"),
    "totalcharges": _parse_amount_sql("totalcharges"),
}

LATEST_VALID_ROWS = f"""
SELECT {", ".join(f"{_CAST_EXPRS.get(field, field)} AS {column}" for field, column in zip(_FIELDS, _COLUMNS))},
       (churn = 'Yes')::INT AS churn_flag, row_id, delivered_at
FROM subscriber_extract
WHERE {" AND ".join(f"{field} <> ''" for field in _FIELDS if field != "totalcharges")}
  AND {" AND ".join(_VALID_CONDITIONS.values())}
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY delivered_at DESC, row_id DESC) = 1"""

LOAD_WAREHOUSE = f"SELECT * EXCLUDE (row_id, delivered_at) FROM ({LATEST_VALID_ROWS})"

EXTRACT_BLANK_TOTALS = f"""
SELECT count(*) AS customers, count(*) - count(total_charges) AS blank_totals,
       count(*) FILTER (total_charges IS NULL AND tenure > 0) AS blank_after_billing,
       coalesce(bool_and(tenure = 0) FILTER (total_charges IS NULL), true) AS all_tenure_zero
FROM ({LOAD_WAREHOUSE})"""

EXTRACT_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, count(*) AS checked, count(*) FILTER ({_MISSING_CONDITIONS[field]}) AS missing,
               count(*) FILTER (NOT ({_MISSING_CONDITIONS[field]}) AND NOT {_VALID_CONDITIONS.get(field, "true")}) AS invalid
        FROM subscriber_extract"""
    for field in _FIELDS
)

EXTRACT_DUPLICATE_IDS = f"""
SELECT customerid AS customer_id, count(*) AS row_count, count(DISTINCT [{", ".join(_FIELDS)}]) AS versions,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM subscriber_extract WHERE customerid <> '' GROUP BY 1 HAVING count(*) > 1"""

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_FIELDS))
_CAPTURED_FIELDS = ", ".join(f"found.{field}" for field in _FIELDS)
_RECORD_FIELDS = [
    f"if(status = 'record', nullif(cells[{index}], ''), NULL) AS {field}"
    for index, field in enumerate(_FIELDS, 1)
]

PARSE_EXTRACT_LINES = f"""
WITH stripped AS (
    SELECT *, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS body FROM extract_lines),
matched AS (SELECT *, regexp_extract(body, '^{_CSV_RECORD_PATTERN}$', {_FIELDS}) AS found FROM stripped),
unquoted AS (
    SELECT *, [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN [{_CAPTURED_FIELDS}]] AS cells
    FROM matched)
SELECT line_id, file_name,
       CASE WHEN body = '' THEN 'blank' WHEN NOT regexp_full_match(body, '{_CSV_RECORD_PATTERN}') THEN 'malformed'
            WHEN cells[1] = 'customerID' THEN 'header' ELSE 'record' END AS status,
       {", ".join(_RECORD_FIELDS)}
FROM unquoted"""

CUSTOMER_360 = f"SELECT * FROM {LABELLED}"

VERIFY_WAREHOUSE = f"""
SELECT {", ".join(f"(SELECT count(*) FROM {table}) AS {table}_rows" for table in _TABLES)},
       (SELECT count(*) FROM {LABELLED}) AS view_rows,
       (SELECT count(*) - count(DISTINCT customer_id) FROM customers) AS duplicate_ids,
       (SELECT count(*) FROM accounts ANTI JOIN customers USING (customer_id)) AS orphan_accounts,
       (SELECT count(*) FROM services ANTI JOIN customers USING (customer_id)) AS orphan_services,
       (SELECT count(*) FROM churn_status ANTI JOIN customers USING (customer_id)) AS orphan_churn_status,
       (SELECT count(*) FROM accounts WHERE total_charges IS NULL) AS null_total_charges,
       (SELECT {churn_pct()} FROM churn_status) AS churn_rate_pct"""

MERGE_EXTRACT = f"""
WITH incoming AS ({LOAD_WAREHOUSE}), stored AS {LABELLED}
SELECT *, 'kept' AS change FROM stored ANTI JOIN incoming USING (customer_id)
UNION ALL
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'inserted'
               WHEN customer_id IN (SELECT customer_id FROM (FROM incoming INTERSECT FROM stored)) THEN 'unchanged'
               ELSE 'updated' END
FROM incoming"""

RELABEL_CHURN_STATUS = """
WITH winners AS (
    SELECT * FROM status_updates SEMI JOIN customers USING (customer_id)
    WHERE kind = 'revoke' OR (kind = 'label' AND churn IN ('Yes', 'No'))
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY recorded_at DESC, update_id DESC) = 1)
SELECT customer_id, churn, churn_flag, NULL::BIGINT AS update_id FROM churn_status ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT customer_id, churn, (churn = 'Yes')::INT, update_id FROM winners WHERE kind = 'label'"""

_ERASURE_CONDITION = """customer_id IN (
    SELECT customer_id FROM status_updates JOIN customers USING (customer_id) WHERE kind = 'erase')"""

ERASE_CUSTOMERS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (erased) AS rows_deleted,
               count(*) FILTER (NOT erased) AS rows_after
        FROM (SELECT {_ERASURE_CONDITION} AS erased FROM {table})"""
    for table in _TABLES
)
