"""DuckDB reference queries for ``feeds``, each processing the whole feed as a single batch."""

from fareledger.plans.lifecycle_sql import (
    APPROVALS,
    AGE_BAND_EXPR,
    CANCELLATIONS,
    CUSTOMER_TOTALS_OF_SALES,
    PURCHASE_KEY,
    PURCHASE_FACT,
    PURCHASE_FACT_OF_SALES,
)
from fareledger.plans.loading_sql import FAULTY_LINES, INGESTED_SALES_BY_FILE
from fareledger.plans.reports_sql import REPORT_COLUMNS

MERGED_SALES = """
SELECT *, NULL::BIGINT AS delivery_id FROM ticket_sales ANTI JOIN ticket_feed USING (sale_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, recorded_at) FROM ticket_feed WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC, delivery_id DESC) = 1
"""

WITH_MERGED_SALES = f"""
WITH sales AS MATERIALIZED (
    SELECT * REPLACE (coalesce(destination, 'Não Informado') AS destination) FROM ({MERGED_SALES})
)
"""

MERGED_PURCHASE_FACT = f"{WITH_MERGED_SALES} {PURCHASE_FACT_OF_SALES}"

MERGED_CUSTOMER_TOTALS = f"{WITH_MERGED_SALES} {CUSTOMER_TOTALS_OF_SALES}"

MERGED_CUSTOMER_DIMENSION = f"""
SELECT * REPLACE (coalesce(age::VARCHAR, 'Não Informado') AS age), {AGE_BAND_EXPR} AS age_band
FROM (
    SELECT * FROM buyers ANTI JOIN buyer_feed USING (customer_id)
    UNION ALL
    SELECT customer_id, signup_date, signup_month, age FROM buyer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY recorded_at DESC, delivery_id DESC
    ) = 1
)
"""

AGE_BAND_HISTORY = f"""
WITH states AS (
    SELECT customer_id, NULL::TIMESTAMP AS valid_from, max(age) AS age FROM buyers GROUP BY 1
    UNION ALL
    SELECT customer_id, recorded_at, first(age ORDER BY delivery_id DESC)
    FROM buyer_feed GROUP BY 1, 2
), runs AS (
    SELECT customer_id, valid_from, {AGE_BAND_EXPR} AS age_band
    FROM states
    WHERE customer_id IS NOT NULL
    QUALIFY age_band IS DISTINCT FROM
        lag(age_band) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, age_band, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM runs
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

AGE_BAND_AT_PURCHASE = f"""
WITH periods AS ({AGE_BAND_HISTORY})
SELECT sale_id, sales.customer_id, purchase_date, past.age_band AS band_at_purchase,
       past.version_no, latest.age_band AS current_band
FROM ({MERGED_SALES}) sales
LEFT JOIN periods past
  ON past.customer_id = sales.customer_id
 AND purchase_date >= coalesce(past.valid_from::DATE, '-infinity')
 AND purchase_date < coalesce(past.valid_to::DATE, 'infinity')
LEFT JOIN periods latest ON latest.customer_id = sales.customer_id AND latest.valid_to IS NULL
"""

REFRESHED_REPORT = f"""
SELECT {REPORT_COLUMNS}
FROM ({MERGED_PURCHASE_FACT}) LEFT JOIN ({MERGED_CUSTOMER_DIMENSION}) USING (customer_id)
WHERE year(purchase_date) >= 2024
"""

PURCHASE_CLASS_CHANGES = f"""
SELECT {PURCHASE_KEY},
       CASE WHEN min(sign) = 1 THEN 'inserted'
            WHEN max(sign) = -1 THEN 'deleted'
            WHEN count(DISTINCT [purchase_class]) = 2 THEN 'reclassified'
            WHEN count(DISTINCT [approved_tickets, canceled_tickets]) = 2 THEN 'recounted'
       END AS change_kind,
       max(purchase_class) FILTER (sign = -1) AS old_class,
       max(purchase_class) FILTER (sign = 1) AS new_class,
       coalesce(sum(sign * approved_tickets), 0)::BIGINT AS approved_change,
       coalesce(sum(sign * canceled_tickets), 0)::BIGINT AS canceled_change
FROM (
    SELECT *, -1 AS sign FROM ({PURCHASE_FACT})
    UNION ALL
    SELECT *, 1 FROM ({MERGED_PURCHASE_FACT})
)
GROUP BY {PURCHASE_KEY}
HAVING change_kind IS NOT NULL
"""

CLEANED_CSV_SALES = f"""
SELECT * REPLACE (coalesce(destination, 'Não Informado') AS destination)
FROM ({INGESTED_SALES_BY_FILE})
"""

FACT_WITHOUT_FAULTIEST_FILE = f"""
WITH sales AS MATERIALIZED (
    SELECT * FROM ({CLEANED_CSV_SALES})
    WHERE file_name IS DISTINCT FROM (
        SELECT file_name FROM ({FAULTY_LINES}) WHERE dataset = 'sales'
        GROUP BY file_name ORDER BY count(*) DESC, file_name LIMIT 1
    )
)
{PURCHASE_FACT_OF_SALES}
"""

FEED_WITHOUT_RESENDS = (
    "SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM ticket_feed"
)

HOURLY_AGE_BAND_SALES = f"""
SELECT date_trunc('hour', recorded_at) AS hour_start, age_band,
       {APPROVALS} AS approved, {CANCELLATIONS} AS canceled
FROM ({FEED_WITHOUT_RESENDS})
LEFT JOIN (
    SELECT customer_id, {AGE_BAND_EXPR} AS age_band
    FROM (SELECT customer_id, max(age) AS age FROM buyers GROUP BY 1)
) USING (customer_id)
GROUP BY 1, 2
HAVING approved + canceled > 0
"""

QUICK_CANCELLATIONS = """
SELECT DISTINCT customer_id, booking_ref,
       a.recorded_at AS approved_at, c.recorded_at AS canceled_at,
       date_sub('second', a.recorded_at, c.recorded_at) AS seconds_between
FROM ticket_feed a JOIN ticket_feed c USING (customer_id, booking_ref)
WHERE a.sale_status = 'SALE_APPROVED' AND c.sale_status = 'SALE_CANCELED'
  AND c.recorded_at BETWEEN a.recorded_at AND a.recorded_at + INTERVAL 1 HOUR
"""

DAILY_CLOSE = """
SELECT sale_day, count(*) FILTER (on_time) AS on_time_rows,
       count(*) FILTER (NOT on_time) AS late_rows,
       count(*) FILTER (on_time AND sale_status = 'SALE_APPROVED') AS approved,
       count(*) FILTER (on_time AND sale_status = 'SALE_CANCELED') AS canceled
FROM (
    SELECT *, recorded_at::DATE AS sale_day, received_at < sale_day + INTERVAL 30 HOUR AS on_time
    FROM ticket_feed
)
GROUP BY 1
"""
