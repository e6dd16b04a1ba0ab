"""DuckDB reference SQL for the queries in ``audits``.

Spelling groups and the repairs that depend on them have no reference SQL, because DuckDB cannot
apply Unicode decomposition without also dropping other marks.
"""

from fareledger.plans.lifecycle_sql import (
    APPROVALS,
    CANCELLATIONS,
    CUSTOMER_TOTALS,
    PURCHASE_KEY,
    PURCHASE_FACT,
)

NULL_PROFILE_SALES = """
SELECT column_name,
       CASE WHEN column_name IN ('sale_id', 'customer_id') THEN 'bigint'
            WHEN column_name = 'purchase_date' THEN 'date' ELSE 'string' END AS data_type,
       null_count
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ticket_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
"""

NULL_PROFILE_CUSTOMERS = """
SELECT column_name,
       CASE column_name WHEN 'customer_id' THEN 'bigint' WHEN 'signup_date' THEN 'date'
                        WHEN 'age' THEN 'int' ELSE 'string' END AS data_type,
       null_count
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM buyers)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
"""

FILLED_AGES = """
SELECT * REPLACE ('Não Informado' AS age), 'Não Classificado' AS age_band
FROM buyers
WHERE buyers.age IS NULL
"""

FILLED_DESTINATIONS = """
SELECT * REPLACE ('Não Informado' AS destination)
FROM ticket_sales sales
WHERE sales.destination IS NULL OR sales.destination = 'Não Informado'
"""

REPEATED_KEYS = """
SELECT *, distinct_rows > 1 AS is_conflict
FROM (
    SELECT 'sales' AS dataset, sale_id AS key_value, count(*) AS row_count,
           count(DISTINCT ticket_sales) AS distinct_rows
    FROM ticket_sales GROUP BY sale_id
    UNION ALL
    SELECT 'customers', customer_id, count(*), count(DISTINCT buyers)
    FROM buyers GROUP BY customer_id
)
WHERE key_value IS NOT NULL AND row_count > 1
"""

SALES_INTEGRITY = f"""
WITH signups AS (
    SELECT customer_id, min(signup_date) AS signup_date, true AS is_known FROM buyers GROUP BY 1
), bookings AS (
    SELECT customer_id, booking_ref, {CANCELLATIONS} > {APPROVALS} AS is_over_canceled
    FROM ticket_sales GROUP BY 1, 2
), figures AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (sale_id IS NULL OR customer_id IS NULL OR booking_ref IS NULL
                            OR purchase_date IS NULL OR purchase_type IS NULL) AS missing_key,
           count(*) - {APPROVALS} - {CANCELLATIONS} AS unknown_status,
           count(customer_id) - count(is_known) AS unknown_customer,
           count(*) FILTER (purchase_date < signup_date) AS before_signup,
           count(purchase_date)
               - count(*) FILTER (purchase_month = strftime(purchase_date, '%m/%Y'))
               AS month_mismatch,
           count(*) FILTER (is_over_canceled) AS over_canceled
    FROM ticket_sales
    LEFT JOIN signups USING (customer_id)
    LEFT JOIN bookings USING (customer_id, booking_ref)
)
SELECT check_name, failing_rows, total_rows
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failing_rows)
"""

FACT_RECONCILIATION = f"""
WITH source AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month_start,
           {APPROVALS} AS source_approved, -{CANCELLATIONS} AS source_canceled
    FROM ticket_sales GROUP BY 1
), fact AS (
    SELECT date_trunc('month', purchase_date)::DATE AS fact_month,
           coalesce(sum(approved_tickets), 0)::BIGINT AS fact_approved,
           coalesce(sum(canceled_tickets), 0)::BIGINT AS fact_canceled
    FROM ({PURCHASE_FACT}) GROUP BY 1
)
SELECT * EXCLUDE fact_month, source_approved - fact_approved AS approved_gap,
       source_canceled - fact_canceled AS canceled_gap
FROM source JOIN fact ON month_start IS NOT DISTINCT FROM fact_month
"""

UNCLASSIFIED_PURCHASE_REASONS = f"""
SELECT {PURCHASE_KEY},
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN total_bookings IS NULL THEN 'no_known_status'
            WHEN booking_ref IS NULL THEN 'no_booking_ref'
            WHEN approved_tickets + canceled_tickets > 0 AND total_purchases = 0
                THEN 'live_leg_of_canceled_booking'
       END AS reason
FROM ({PURCHASE_FACT}) LEFT JOIN ({CUSTOMER_TOTALS}) USING (customer_id)
WHERE purchase_class IS NULL
"""

FEED_DELIVERY_LAG = """
SELECT recorded_at::DATE AS recorded_on, count(lag) AS records, count(*) - count(lag) AS resends,
       count(*) FILTER (lag > 300) AS over_5_minutes, count(*) FILTER (lag > 21600) AS over_6_hours,
       count(*) FILTER (lag > 86400) AS over_1_day, max(lag) AS max_lag_seconds
FROM (
    SELECT recorded_at,
           if(row_number() OVER copies = 1, date_sub('second', recorded_at, received_at), NULL)
               AS lag
    FROM ticket_feed
    WINDOW copies AS (
        PARTITION BY recorded_at, sale_id, customer_id, booking_ref, purchase_date, purchase_month,
                     purchase_type, destination, sale_status
        ORDER BY received_at
    )
)
GROUP BY 1
"""
