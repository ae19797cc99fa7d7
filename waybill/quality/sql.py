"""DuckDB reference SQL for this package's queries, defined over the dataset's tables."""

from waybill.functions.sql import (
    INTEGER_PATTERN,
    IS_COMPLETE,
    NUMBER_PATTERN,
    to_decimal,
    money,
    parse_day,
    parse_value,
    split_record,
    utc_day,
)
from waybill.plans.sql import EXPORT_RECORDS_SQL, TYPED_FIELDS
from waybill.schema import (
    CANCELED,
    EARLY,
    FIELDS,
    HEADERS,
    NON_PRIVATE_FIELDS,
    LATE,
    ON_TIME,
    order_key_fields_first,
)

_DECLARED_FIELD_VALUES = ", ".join(
    f"({field_no}, '{field.header}', '{field.type.simpleString()}')"
    for field_no, field in enumerate(FIELDS, 1)
)

INFERRED_FIELD_TYPES_SQL = f"""
WITH declared(field_no, csv_header, declared_type) AS (VALUES {_DECLARED_FIELD_VALUES}),
     cells AS (SELECT unnest(fields) AS cell, generate_subscripts(fields, 1) AS place FROM ({EXPORT_RECORDS_SQL}))
SELECT field_no, csv_header, declared_type,
       CASE WHEN count(cell) = 0 OR NOT bool_and(regexp_full_match(cell, '{NUMBER_PATTERN}')) THEN 'string'
            WHEN NOT bool_and(regexp_full_match(cell, '{INTEGER_PATTERN}')) THEN 'double'
            WHEN count(TRY_CAST(cell AS INTEGER)) = count(cell) THEN 'int'
            WHEN count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(cell) AS filled_count,
       count(*) FILTER (NOT regexp_full_match(cell, '{NUMBER_PATTERN}')) AS non_numeric_count,
       inferred_type <> declared_type AS type_differs
FROM declared LEFT JOIN (FROM cells WHERE cell <> '') ON place = field_no
GROUP BY field_no, csv_header, declared_type
"""

_HAS_BAD_NUMBER = " OR ".join(
    f"(fields[{field_no}] <> '' AND {field.slug} IS NULL)"
    for field_no, field in enumerate(FIELDS, 1)
    if field.is_numeric
)

QUARANTINED_RECORDS_SQL = f"""
WITH records AS MATERIALIZED ({EXPORT_RECORDS_SQL}),
     judged AS MATERIALIZED (
         SELECT file_name, line_no,
                CASE WHEN len(fields) < 53 THEN 'too_few_fields'
                     WHEN len(fields) > 53 THEN 'too_many_fields'
                     WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
                     WHEN order_id IS NULL OR customer_id IS NULL THEN 'missing_id'
                     WHEN {parse_day("order_date_dateorders")} IS NULL THEN 'bad_order_date'
                     WHEN shipping_date_dateorders IS NOT NULL
                          AND {parse_day("shipping_date_dateorders")} IS NULL THEN 'bad_shipping_date'
                END AS reason,
                CAST(len(fields) AS INTEGER) AS field_count
         FROM (SELECT *, {TYPED_FIELDS} FROM records)
     )
SELECT * FROM judged WHERE reason IS NOT NULL
"""

_BRANCH_FILES_CTES = f"""
WITH split_files AS MATERIALIZED (
         SELECT file_name,
                [line FOR line IN regexp_split_to_array(regexp_replace(file_text, '^' || chr(65279), ''),
                                                        '\\r?\\n') IF trim(line, ' ') <> ''] AS lines
         FROM branch_exports
     ),
     branch_files AS MATERIALIZED (
         SELECT file_name, coalesce({split_record("lines[1]")}, []) AS header, lines[2:] AS records,
                {list(HEADERS)} AS standard
         FROM split_files
     )
"""

HEADER_DRIFT_SQL = f"""
{_BRANCH_FILES_CTES}
SELECT file_name, len(records) AS record_count, CAST(53 - len(places) AS INTEGER) AS missing_count,
       coalesce(array_to_string([name FOR name IN header IF name NOT IN standard], '|'), '')
       AS unknown_headers,
       places <> list_sort(places) AS is_reordered,
       list_has_all(header, ['Order Id', 'Customer Id', 'order date (DateOrders)']) AS is_loadable
FROM (SELECT *, [list_position(header, name) FOR name IN standard IF name IN header] AS places
      FROM branch_files)
"""

_FIELDS_BY_HEADER = ", ".join(
    parse_value(f"fields[list_position(header, '{field.header}')]", field.type)
    + f" AS {field.name}"
    for field in order_key_fields_first(NON_PRIVATE_FIELDS)
)

STANDARDIZED_BRANCH_LINES_SQL = f"""
{_BRANCH_FILES_CTES},
     branch_records AS MATERIALIZED (
         SELECT file_name, header, standard, record_no, {split_record("line")} AS fields
         FROM (SELECT *, unnest(records) AS line, generate_subscripts(records, 1) AS record_no
               FROM branch_files)
     )
SELECT file_name, CAST(record_no AS BIGINT) AS record_no, {_FIELDS_BY_HEADER},
       {parse_day("order_date_raw")} AS order_date, {parse_day("shipping_date_raw")} AS shipping_date,
       CAST(len([1 FOR place IN range(1, len(header) + 1)
                 IF header[place] NOT IN standard AND fields[place] <> '']) AS INTEGER) AS extra_count
FROM branch_records
"""

QUALITY_REPORT_SQL = f"""
SELECT rows_before, null_order_id, null_customer_id, null_order_date, dropped_incomplete,
       rows_before - dropped_incomplete - rows_after AS dropped_duplicate,
       rows_after, rows_before = rows_after AS all_passed
FROM (
    SELECT count(*) AS rows_before,
           count(*) - count(order_id) AS null_order_id,
           count(*) - count(customer_id) AS null_customer_id,
           count(*) - count(order_date) AS null_order_date,
           count(*) FILTER (NOT ({IS_COMPLETE})) AS dropped_incomplete,
           count(DISTINCT (order_id, order_item_id)) FILTER ({IS_COMPLETE}) AS rows_after
    FROM bronze_lines
)
"""

_SLUGS = sorted(field.slug for field in FIELDS)
_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{slug}]) > 1 THEN '{slug}' END" for slug in _SLUGS
)

KEY_CONFLICTS_SQL = f"""
SELECT order_id, order_item_id, count(*) AS row_count,
       count(DISTINCT ({", ".join(_SLUGS)})) AS version_count,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM bronze_lines
WHERE order_id IS NOT NULL
GROUP BY order_id, order_item_id
HAVING count(*) > 1
"""

COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{field.slug}' AS column_name,
       coalesce(max(frequency) FILTER (cell IS NULL), 0) AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(frequency) FILTER (cell IS NOT NULL), 0) AS top_count,
       CAST({"min(cell)" if field.is_numeric else "NULL"} AS DOUBLE) AS min_number,
       CAST({"max(cell)" if field.is_numeric else "NULL"} AS DOUBLE) AS max_number,
       CAST({"NULL" if field.is_numeric else "max(length(cell))"} AS INTEGER) AS max_length
FROM (SELECT {field.slug} AS cell, count(*) AS frequency FROM bronze_lines GROUP BY cell)
""" for field in FIELDS)

_DEDUP_ORDER_BY = ", ".join(f"{field.slug} NULLS LAST" for field in NON_PRIVATE_FIELDS)

LAYER_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT order_date, sales,
           CASE WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
                WHEN row_number() OVER (PARTITION BY {IS_COMPLETE}, order_id, order_item_id
                                        ORDER BY {_DEDUP_ORDER_BY}, order_date) = 1 THEN 'kept'
                ELSE 'duplicate' END AS fate
    FROM bronze_lines
)
SELECT order_date, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'kept') AS silver_rows,
       {money("sales")} AS bronze_revenue,
       {money("CASE WHEN fate <> 'kept' THEN sales END")} AS dropped_revenue,
       {money("CASE WHEN fate = 'kept' THEN sales END")} AS silver_revenue
FROM fates
GROUP BY order_date
"""

LATE_ARRIVALS_SQL = f"""
WITH loaded AS (SELECT *, {utc_day("ingestion_timestamp")} AS load_date FROM bronze_lines)
SELECT load_date, count(*) AS row_count, count(*) - count(order_date) AS undated_rows,
       count(DISTINCT order_date) AS days_touched,
       CAST(max(load_date - order_date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (load_date - order_date > 14) AS late_rows,
       count(order_id) FILTER (load_date > first_load) AS resent_rows
FROM (SELECT *, min(load_date) OVER (PARTITION BY order_id, order_item_id) AS first_load FROM loaded)
GROUP BY load_date
"""

_RULE_CONDITIONS = {
    "gross_amount": f"abs({to_decimal('sales')} - {to_decimal('order_item_product_price')} * order_item_quantity)"
    " <= 0.005",
    "net_amount": f"abs({to_decimal('order_item_total')} - {to_decimal('sales')}"
    f" + {to_decimal('order_item_discount')}) <= 0.005",
    "known_status": f"delivery_status IN {(LATE, ON_TIME, EARLY, CANCELED)}",
    "status_days": f"""CASE WHEN delivery_status IS NOT NULL AND delay IS NOT NULL
        THEN coalesce(list_position({[EARLY, ON_TIME, LATE]}, delivery_status) = sign(delay) + 2, true)
        END""",
    "late_flag": f"late_delivery_risk = CAST(delivery_status = '{LATE}' AS INTEGER)",
    "ship_after_order": "NOT shipping_date < order_date",
    "same_customer": "customer_id = order_customer_id",
    "coordinates": """CASE WHEN latitude + longitude IS NOT NULL
        THEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 END""",
}

RULE_FAILURES_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows
FROM (SELECT CAST(days_shipping_real AS BIGINT) - days_shipping_scheduled AS delay, {condition} AS holds
      FROM silver_lines)
""" for name, condition in _RULE_CONDITIONS.items())

DUPLICATE_ENTRIES_SQL = f"""
SELECT order_id, min(order_item_id) AS first_item_id, product_card_id, count(*) AS line_count,
       CAST(round(sum({to_decimal("sales")}) - {to_decimal("sales")}, 2) AS DOUBLE) AS surplus_revenue
FROM silver_lines
GROUP BY order_id, customer_id, order_date_raw, product_card_id, order_item_cardprod_id, product_name,
         order_item_quantity, sales, order_item_discount, order_profit_per_order
HAVING line_count > 1
"""

LABEL_VARIANTS_SQL = """
SELECT *, first(label) OVER alike AS usual_label, first(line_count) OVER alike AS usual_line_count
FROM (
    SELECT column_name, label, count(*) AS line_count
    FROM silver_lines UNPIVOT (label FOR column_name IN (market, order_region, department_name, category_name,
                                                         shipping_mode, delivery_status))
    GROUP BY column_name, label
)
WINDOW alike AS (PARTITION BY column_name, lower(nfc_normalize(trim(label, ' '))) ORDER BY line_count DESC, label)
QUALIFY label <> usual_label
"""
