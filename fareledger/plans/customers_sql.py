"""DuckDB reference queries for the exact results in ``customers``."""

from fareledger.plans.lifecycle_sql import (
    APPROVALS,
    CANCELLATIONS,
    FIRST_SALE_PER_CUSTOMER,
    LEG_KEY,
    WITH_SALES,
)

WITH_PURCHASES = f"""
WITH bookings AS (
    SELECT customer_id, booking_ref, min(purchase_date) AS day,
           date_trunc('month', day)::DATE AS month, {APPROVALS} - {CANCELLATIONS} AS net,
           {CANCELLATIONS} AS canceled,
           max(purchase_date) FILTER (sale_status = 'SALE_CANCELED') AS canceled_on
    FROM ticket_sales
    WHERE customer_id IS NOT NULL AND booking_ref IS NOT NULL
    GROUP BY 1, 2
), purchases AS (
    SELECT *, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INT AS gap
    FROM bookings WHERE net > 0 AND day IS NOT NULL
)
"""

CANCELLATION_MATCHING = f"""
{WITH_SALES}, numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY {LEG_KEY}, sale_status ORDER BY purchase_date NULLS FIRST, sale_id NULLS FIRST
    ) AS cancel_seq
    FROM sales
    WHERE customer_id IS NOT NULL AND booking_ref IS NOT NULL AND purchase_type IS NOT NULL
)
SELECT {LEG_KEY}, cancel_seq, c.sale_id AS canceled_sale_id, c.purchase_date AS canceled_on,
       a.sale_status IS NOT NULL AS is_matched, a.sale_id AS approved_sale_id,
       a.purchase_date AS approved_on, (c.purchase_date - a.purchase_date)::INT AS days_to_cancel
FROM (FROM numbered WHERE sale_status = 'SALE_CANCELED') c
LEFT JOIN (FROM numbered WHERE sale_status = 'SALE_APPROVED') a USING ({LEG_KEY}, cancel_seq)
"""

REBOOKING_AFTER_CANCELLATION = f"""
{WITH_PURCHASES}
SELECT b.customer_id, b.booking_ref, b.canceled_on, p.booking_ref AS rebooked_ref,
       p.day AS rebooked_on, (p.day - b.canceled_on)::INT AS days_to_rebook
FROM (FROM bookings WHERE net <= 0 AND canceled_on IS NOT NULL) b
LEFT JOIN purchases p
    ON p.customer_id = b.customer_id AND p.day >= b.canceled_on AND p.day <= b.canceled_on + 14
QUALIFY row_number() OVER (
    PARTITION BY b.customer_id, b.booking_ref ORDER BY p.day, p.booking_ref
) = 1
"""

FIRST_CANCELLATION_RECOVERY = f"""
{WITH_PURCHASES}, firsts AS (
    SELECT date_trunc('month', purchase_date)::DATE AS first_month,
           CASE WHEN net > 0 THEN 'effective' WHEN canceled > 0 THEN 'canceled' ELSE 'unpaid' END
               AS first_outcome,
           EXISTS (
               FROM bookings other
               WHERE other.customer_id = b.customer_id AND other.booking_ref <> b.booking_ref
                 AND other.net > 0
           ) AS returned
    FROM ({FIRST_SALE_PER_CUSTOMER}) f
    JOIN bookings b ON b.customer_id = f.customer_id AND b.booking_ref = f.first_booking_ref
    WHERE purchase_date IS NOT NULL
)
SELECT first_month, first_outcome, count(*) AS customers, count(*) FILTER (returned) AS came_back,
       came_back / customers AS comeback_rate
FROM firsts
GROUP BY 1, 2
"""

COHORT_RETENTION = f"""
{WITH_PURCHASES}, cohorts AS (
    SELECT customer_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM purchases GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
"""

SIGNUP_CONVERSION = f"""
{WITH_PURCHASES}, signups AS (
    SELECT customer_id, min(signup_date) AS signed_up FROM buyers
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY 1
), waits AS (
    SELECT signed_up, count(day) AS bought,
           if(min(day) < signed_up, 0, min(day) - signed_up) AS wait
    FROM signups LEFT JOIN purchases USING (customer_id)
    GROUP BY customer_id, signed_up
)
SELECT date_trunc('month', signed_up)::DATE AS signup_cohort, count(*) AS signups,
       count(wait) AS purchasers, count(*) FILTER (bought >= 2) AS repeat_purchasers,
       count(*) FILTER (wait <= 30) AS within_30_days, avg(wait) AS mean_wait_days
FROM waits
GROUP BY 1
"""

MONTHLY_CUSTOMER_FLOWS = f"""
{WITH_PURCHASES}, states AS (
    SELECT customer_id, (month + to_months(shift))::DATE AS month_start,
           bool_or(shift = 0) AS is_active, bool_or(shift = 1) AS was_active,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM (SELECT *, unnest([0, 1]) AS shift FROM purchases)
    GROUP BY 1, 2
)
SELECT month_start, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS reactivated,
       count(*) FILTER (NOT is_active) AS lapsed
FROM states
GROUP BY 1
"""

MONTH_END_CUSTOMER_STAGES = f"""
WITH months AS (
    SELECT DISTINCT last_day(purchase_date) AS month_end,
           date_trunc('month', purchase_date)::DATE - 1 AS previous_end
    FROM ticket_sales WHERE purchase_date IS NOT NULL
), standing AS (
    SELECT cutoff, customer_id,
           {APPROVALS} > if(booking_ref IS NULL, 0, {CANCELLATIONS}) AS stands
    FROM (SELECT month_end AS cutoff FROM months UNION SELECT previous_end FROM months)
    JOIN ticket_sales ON coalesce(purchase_date, '-infinity') <= cutoff
    WHERE customer_id IS NOT NULL AND sale_status IN ('SALE_APPROVED', 'SALE_CANCELED')
    GROUP BY cutoff, customer_id, booking_ref
), stages AS (
    SELECT cutoff, customer_id,
           CASE count(*) FILTER (stands) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'repeat' END
               AS stage
    FROM standing GROUP BY 1, 2
)
SELECT month_end, coalesce(earlier.stage, 'unseen') AS previous_stage, later.stage,
       count(*) AS customers
FROM months
JOIN stages later ON later.cutoff = month_end
LEFT JOIN stages earlier
    ON earlier.cutoff = previous_end AND earlier.customer_id = later.customer_id
GROUP BY 1, 2, 3
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
{WITH_PURCHASES}
SELECT day + since AS sale_day,
       count(DISTINCT customer_id) FILTER (since < 1) AS active_1,
       count(DISTINCT customer_id) FILTER (since < 7) AS active_7,
       count(DISTINCT customer_id) FILTER (since < 30) AS active_30,
       count(DISTINCT customer_id) AS active_90
FROM (SELECT customer_id, day, unnest(range(90))::INT AS since FROM purchases)
GROUP BY 1
"""

REPURCHASE_INTERVALS = f"""
{WITH_PURCHASES}
SELECT customer_id, count(*) AS purchases, min(day) AS first_date, max(day) AS last_date,
       min(gap) AS min_gap_days, max(gap) AS max_gap_days, avg(gap) AS mean_gap_days,
       median(gap) AS median_gap_days
FROM purchases
GROUP BY 1
HAVING count(*) >= 2
"""

REPURCHASE_GAP_QUANTILES = f"""
{WITH_PURCHASES}
SELECT quarter_start, gaps, sorted[(gaps * 50 + 99) // 100] AS p50,
       sorted[(gaps * 90 + 99) // 100] AS p90, sorted[(gaps * 99 + 99) // 100] AS p99
FROM (
    SELECT date_trunc('quarter', day)::DATE AS quarter_start, count(*) AS gaps,
           list(gap ORDER BY gap) AS sorted
    FROM purchases WHERE gap IS NOT NULL GROUP BY 1
)
"""

REPURCHASE_SURVIVAL = f"""
{WITH_PURCHASES}, durations AS (
    SELECT year(days[1])::INT AS first_year,
           (coalesce(days[2], DATE '2024-12-31') - days[1])::INT AS duration_days,
           count(days[2]) AS repurchased, count(*) - count(days[2]) AS censored
    FROM (
        SELECT list(day ORDER BY day) AS days
        FROM purchases WHERE day <= DATE '2024-12-31' GROUP BY customer_id
    )
    GROUP BY 1, 2
), risks AS (
    SELECT d.first_year, d.duration_days,
           sum(longer.repurchased + longer.censored)::BIGINT AS at_risk, d.repurchased, d.censored
    FROM durations d
    JOIN durations longer
        ON longer.first_year = d.first_year AND longer.duration_days >= d.duration_days
    GROUP BY ALL
)
SELECT *, product(1 - repurchased / at_risk) OVER (PARTITION BY first_year ORDER BY duration_days)
              AS survival
FROM risks
"""

CUSTOMER_VALUE_SCORES = f"""
{WITH_PURCHASES}, measures AS (
    SELECT customer_id, (DATE '2024-12-31' - max(day))::INT AS recency_days,
           count(*) AS purchases, sum(net)::BIGINT AS net_tickets
    FROM purchases WHERE day <= DATE '2024-12-31' GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_tickets) - 1) // count(*) OVER ())::INT AS volume_score
FROM measures
"""

CUSTOMER_CONCENTRATION = f"""
SELECT *, row_number() OVER ranking AS sales_rank,
       (sum(net_tickets) OVER ranking)::BIGINT AS running_tickets,
       running_tickets / sum(net_tickets) OVER () AS running_share
FROM (
    SELECT customer_id, {APPROVALS} - {CANCELLATIONS} AS net_tickets FROM ticket_sales GROUP BY 1
)
WHERE customer_id IS NOT NULL AND net_tickets > 0
WINDOW ranking AS (ORDER BY net_tickets DESC, customer_id)
"""
