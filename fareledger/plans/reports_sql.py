"""DuckDB equivalents of the ``reports`` queries."""

from fareledger.plans.lifecycle_sql import CUSTOMER_DIMENSION, PURCHASE_FACT

REPORT_COLUMNS = """
customer_id, booking_ref, destination, purchase_date, purchase_month, purchase_type, age_band,
approved_tickets, canceled_tickets, purchase_class
"""
TICKET_SUMS = """
coalesce(sum(approved_tickets), 0)::BIGINT AS approved_tickets,
coalesce(sum(canceled_tickets), 0)::BIGINT AS canceled_tickets
"""
NET_TICKETS = (
    "coalesce(sum(approved_tickets + canceled_tickets), 0)::BIGINT AS net_tickets"
)

PURCHASES_SINCE_YEAR = (
    f"SELECT * FROM ({PURCHASE_FACT}) WHERE year(purchase_date) >= 2024"
)

FACT_WITH_AGE_BAND = f"""
SELECT fact.*, age_band
FROM ({PURCHASE_FACT}) fact LEFT JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)
"""

PURCHASE_REPORT = f"""
SELECT {REPORT_COLUMNS} FROM ({FACT_WITH_AGE_BAND}) WHERE year(purchase_date) >= 2024
"""

REPORT_SUBTOTALS = f"""
SELECT grouping(age_band, purchase_type, purchase_class)::INT AS total_level,
       age_band, purchase_type, purchase_class,
       count(*) AS report_rows, count(DISTINCT customer_id) AS customers, {TICKET_SUMS}
FROM ({PURCHASE_REPORT})
GROUP BY CUBE (age_band, purchase_type, purchase_class)
HAVING count(*) > 0
"""

TOP_DESTINATIONS_BY_AGE_BAND = f"""
SELECT age_band,
       row_number() OVER (PARTITION BY age_band ORDER BY net_tickets DESC, destination)::INT
           AS sales_rank,
       destination, net_tickets, customers
FROM (
    SELECT age_band, destination, {NET_TICKETS}, count(DISTINCT customer_id) AS customers
    FROM ({PURCHASE_REPORT})
    GROUP BY age_band, destination
)
WHERE destination <> 'Não Informado' AND net_tickets > 0
QUALIFY sales_rank <= 10
"""

MONTHLY_CLASS_MIX = f"""
WITH mix AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month_start, purchase_class,
           count(*) AS purchase_rows, count(DISTINCT customer_id) AS customers, {NET_TICKETS}
    FROM ({PURCHASE_FACT})
    WHERE purchase_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT mix.*,
       mix.purchase_rows / sum(mix.purchase_rows) OVER (PARTITION BY mix.month_start) AS row_share,
       coalesce(earlier.purchase_rows, 0) AS rows_year_before
FROM mix
LEFT JOIN mix earlier ON earlier.month_start + INTERVAL 1 YEAR = mix.month_start
                     AND earlier.purchase_class IS NOT DISTINCT FROM mix.purchase_class
"""

DESTINATION_SCORECARD = f"""
SELECT destination,
       count(*) FILTER (purchase_class IN ('Primeira Compra', 'Primeira Compra(Única)'))
           AS first_rows,
       count(*) FILTER (purchase_class IN ('Recompra', 'Compra Única(Recompra)')) AS repeat_rows,
       count(purchase_class) - first_rows - repeat_rows AS lost_rows,
       count(*) - count(purchase_class) AS unclassified_rows,
       count(DISTINCT customer_id) AS customers, {TICKET_SUMS},
       -sum(canceled_tickets) / nullif(sum(approved_tickets), 0) AS cancel_rate
FROM ({PURCHASE_FACT})
GROUP BY destination
"""
