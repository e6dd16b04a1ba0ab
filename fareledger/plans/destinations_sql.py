"""DuckDB reference queries for the exact results in ``destinations``."""

from fareledger.plans.lifecycle_sql import APPROVALS, CANCELLATIONS, WITH_SALES

WITH_DAILY_TOTALS = f"""
{WITH_SALES}, days AS (
    SELECT destination, purchase_date AS sale_day, {CANCELLATIONS} AS canceled,
           {APPROVALS} - {CANCELLATIONS} AS net
    FROM sales WHERE purchase_date IS NOT NULL GROUP BY 1, 2
)
"""

DAILY_TICKET_TREND = f"""
{WITH_DAILY_TOTALS}
SELECT d.destination, d.sale_day, d.net AS net_tickets,
       (sum(past.net) FILTER (d.sale_day - past.sale_day < 7))::BIGINT AS net_7_days,
       (sum(past.net) FILTER (d.sale_day - past.sale_day < 28))::BIGINT AS net_28_days,
       (sum(past.net) FILTER (year(d.sale_day) = year(past.sale_day)))::BIGINT AS net_year_to_date
FROM days d
JOIN days past ON past.destination = d.destination AND d.sale_day - past.sale_day BETWEEN 0 AND 366
GROUP BY 1, 2, 3
"""

CANCELLATION_SPIKES = f"""
{WITH_DAILY_TOTALS}
SELECT d.destination, d.sale_day, d.canceled,
       avg(coalesce(past.canceled, 0)) AS baseline_mean,
       stddev_pop(coalesce(past.canceled, 0)) AS baseline_stddev
FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM days WHERE canceled >= 5) d
LEFT JOIN days past ON past.destination = d.destination AND past.sale_day = d.sale_day - d.back
GROUP BY 1, 2, 3
HAVING d.canceled > baseline_mean + 3 * baseline_stddev + 1e-9
"""

FREQUENT_DESTINATION_SETS = """
WITH visits AS (
    SELECT DISTINCT customer_id, destination FROM ticket_sales
    WHERE sale_status = 'SALE_APPROVED' AND customer_id IS NOT NULL AND destination IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY destination) / baskets AS share
    FROM (SELECT *, count(DISTINCT customer_id) OVER () AS baskets FROM visits)
    QUALIFY count(*) OVER (PARTITION BY destination) >= 10
), sets AS (
    SELECT a.destination AS destination_a, b.destination AS destination_b, NULL AS destination_c,
           a.baskets, a.share * b.share AS by_chance
    FROM items a JOIN items b USING (customer_id)
    WHERE a.destination < b.destination
    UNION ALL
    SELECT a.destination, b.destination, c.destination, a.baskets, a.share * b.share * c.share
    FROM items a JOIN items b USING (customer_id) JOIN items c USING (customer_id)
    WHERE a.destination < b.destination AND b.destination < c.destination
)
SELECT destination_a, destination_b, destination_c, count(*) AS customers,
       customers / baskets AS support, support / by_chance AS lift
FROM sets
GROUP BY destination_a, destination_b, destination_c, baskets, by_chance
HAVING customers >= 10 AND customers * 1000 >= baskets
"""

DESTINATION_MOVES = """
WITH trips AS (
    SELECT * FROM ticket_sales
    WHERE sale_status = 'SALE_APPROVED' AND customer_id IS NOT NULL AND booking_ref IS NOT NULL
      AND purchase_date IS NOT NULL AND destination IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, booking_ref
        ORDER BY purchase_date, sale_id NULLS FIRST, destination
    ) = 1
)
SELECT source, target, count(*) AS weight
FROM (
    SELECT destination AS source,
           lead(destination) OVER (PARTITION BY customer_id ORDER BY purchase_date, booking_ref)
               AS target
    FROM trips
)
WHERE source <> target
GROUP BY source, target
"""

EXACT_DISTINCT_BUYERS = f"""
{WITH_SALES}
SELECT destination, month_start, count(DISTINCT customer_id) AS distinct_buyers
FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS month_start FROM sales)
WHERE sale_status = 'SALE_APPROVED' AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY CUBE (destination, month_start)
HAVING count(*) > 0
"""
