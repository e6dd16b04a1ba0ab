"""DuckDB reference queries for the results in ``lifecycle``.

These use ticket-level joins, while the library pre-aggregates tickets and uses window functions, so
the two cross-check each other. Queries named ``*_OF_SALES`` read a relation called ``sales``.
"""

LEG_KEY = "customer_id, booking_ref, purchase_type, destination"
PURCHASE_KEY = "customer_id, booking_ref, purchase_date, destination, purchase_month, purchase_type"
APPROVALS = "count(*) FILTER (sale_status = 'SALE_APPROVED')"
CANCELLATIONS = "count(*) FILTER (sale_status = 'SALE_CANCELED')"
HISTORY_ORDER = (
    "purchase_date NULLS FIRST, sale_id NULLS FIRST, booking_ref NULLS FIRST"
)
AGE_BAND_EXPR = """
CASE WHEN age IS NULL THEN 'Não Classificado' WHEN age < 18 THEN '1-17' WHEN age < 30 THEN '18-29'
     WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 61 THEN '50-60' ELSE '+60' END
"""

AGE_BAND = f"SELECT *, {AGE_BAND_EXPR} AS age_band FROM buyers"

FILL_MISSING_AGE = (
    "SELECT * REPLACE (coalesce(age::VARCHAR, 'Não Informado') AS age) FROM buyers"
)

CUSTOMER_DIMENSION = f"""
SELECT * REPLACE (coalesce(age::VARCHAR, 'Não Informado') AS age) FROM ({AGE_BAND})
"""

FILL_MISSING_DESTINATION = """
SELECT * REPLACE (coalesce(destination, 'Não Informado') AS destination) FROM ticket_sales
"""

WITH_SALES = f"WITH sales AS ({FILL_MISSING_DESTINATION})"

LEG_COUNTS_OF_SALES = f"""
SELECT {LEG_KEY}, {APPROVALS} AS leg_approved, {CANCELLATIONS} AS leg_canceled FROM sales GROUP BY ALL
"""

TICKET_COUNTS_OF_SALES = f"""
SELECT tickets.*,
       CASE WHEN leg_seq = 1 THEN leg_approved ELSE 0 END AS approved_tickets,
       CASE WHEN leg_seq = 1 THEN -leg_canceled ELSE 0 END AS canceled_tickets
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {LEG_KEY}
        ORDER BY sale_id NULLS FIRST, purchase_date NULLS FIRST, purchase_month NULLS FIRST,
                 sale_status NULLS FIRST
    ) AS leg_seq
    FROM sales
) tickets
LEFT JOIN ({LEG_COUNTS_OF_SALES}) USING ({LEG_KEY})
"""

FIRST_SALE_OF_SALES = f"""
SELECT customer_id, purchase_date, sale_id, booking_ref AS first_booking_ref
FROM sales
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {HISTORY_ORDER}) = 1
"""

IS_FIRST_PURCHASE = """
CASE WHEN customer_id IS NOT NULL AND booking_ref IS NOT NULL
     THEN coalesce(booking_ref = first_booking_ref, false) END AS is_first_purchase
"""

BOOKING_BALANCE_OF_SALES = f"""
SELECT *, (approved > canceled)::INT AS is_effective
FROM (
    SELECT customer_id, booking_ref, {APPROVALS} AS approved, {CANCELLATIONS} AS canceled
    FROM sales WHERE booking_ref IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT customer_id, NULL, {APPROVALS}, 0 FROM sales WHERE booking_ref IS NULL GROUP BY 1
    UNION ALL
    SELECT customer_id, NULL, 0, {CANCELLATIONS} FROM sales WHERE booking_ref IS NULL GROUP BY 1
)
WHERE customer_id IS NOT NULL AND approved + canceled > 0
"""

CUSTOMER_TOTALS_OF_SALES = f"""
SELECT customer_id, count(*) AS total_bookings, sum(is_effective)::BIGINT AS total_purchases
FROM ({BOOKING_BALANCE_OF_SALES})
GROUP BY customer_id
"""

PURCHASE_ROLLUP_OF_SALES = f"""
SELECT {PURCHASE_KEY}, {IS_FIRST_PURCHASE}, total_purchases,
       sum(approved_tickets)::BIGINT AS approved_tickets,
       sum(canceled_tickets)::BIGINT AS canceled_tickets,
       coalesce(sum(approved_tickets) + sum(canceled_tickets) > 0, false)::INT AS net_status
FROM ({TICKET_COUNTS_OF_SALES})
LEFT JOIN (SELECT customer_id, first_booking_ref FROM ({FIRST_SALE_OF_SALES})) USING (customer_id)
LEFT JOIN ({CUSTOMER_TOTALS_OF_SALES}) USING (customer_id)
GROUP BY {PURCHASE_KEY}, first_booking_ref, total_purchases
"""

# Look up the class by effective booking count (capped at 2), first-purchase flag and net status.
PURCHASE_FACT_OF_SALES = f"""
SELECT {PURCHASE_KEY}, approved_tickets, canceled_tickets,
       CASE WHEN total_purchases = 0 AND net_status = 0 THEN 'Sem Compra' ELSE label END
           AS purchase_class
FROM ({PURCHASE_ROLLUP_OF_SALES})
LEFT JOIN (VALUES
    (1, true, 1, 'Primeira Compra(Única)'),
    (1, true, 0, 'Primeira Compra(Cancelada)'),
    (1, false, 1, 'Compra Única(Recompra)'),
    (1, false, 0, 'Compra Cancelada(Recompra)'),
    (2, true, 1, 'Primeira Compra'),
    (2, true, 0, 'Primeira Compra(Cancelada)'),
    (2, false, 1, 'Recompra'),
    (2, false, 0, 'Compra Cancelada')
) classes(standing, is_first, live, label)
ON standing = if(total_purchases > 2, 2, total_purchases)
   AND is_first = is_first_purchase AND live = net_status
"""

LEG_COUNTS = f"{WITH_SALES} {LEG_COUNTS_OF_SALES}"

LEG_COUNTS_ATTACHED = f"""
{WITH_SALES} SELECT * FROM sales LEFT JOIN ({LEG_COUNTS_OF_SALES}) USING ({LEG_KEY})
"""

TICKET_COUNTS = f"{WITH_SALES} {TICKET_COUNTS_OF_SALES}"

PURCHASE_SEQUENCE = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY {HISTORY_ORDER}) AS purchase_seq,
       purchase_date, sale_id, booking_ref
FROM ticket_sales
"""

FIRST_SALE_PER_CUSTOMER = f"{WITH_SALES} {FIRST_SALE_OF_SALES}"

FIRST_BOOKING_REFS = f"""
SELECT customer_id, coalesce(first_booking_ref, '') AS booking_refs,
       (first_booking_ref IS NOT NULL)::INT AS ref_count
FROM ({FIRST_SALE_PER_CUSTOMER})
"""

FIRST_PURCHASE_FLAG = f"""
SELECT sale_id, customer_id, booking_ref, purchase_date, first_booking_ref, {IS_FIRST_PURCHASE}
FROM ticket_sales
LEFT JOIN (SELECT customer_id, first_booking_ref FROM ({FIRST_SALE_PER_CUSTOMER}))
USING (customer_id)
"""

APPROVED_PER_BOOKING = f"""
SELECT customer_id, booking_ref, {APPROVALS} AS tickets
FROM ticket_sales GROUP BY ALL HAVING tickets > 0
"""

CANCELED_PER_BOOKING = f"""
SELECT customer_id, booking_ref, {CANCELLATIONS} AS tickets
FROM ticket_sales GROUP BY ALL HAVING tickets > 0
"""

BOOKING_BALANCE = f"{WITH_SALES} {BOOKING_BALANCE_OF_SALES}"

BOOKING_OUTCOMES = f"""
SELECT customer_id, booking_ref, min(purchase_date) AS booked_on,
       max(purchase_date) AS last_changed_on, {APPROVALS} AS approved, {CANCELLATIONS} AS canceled,
       CASE WHEN canceled > 0 THEN if(canceled < approved, 'partly_canceled', 'canceled')
            ELSE if(approved > 0, 'kept', 'unpaid') END AS outcome
FROM ticket_sales
WHERE customer_id IS NOT NULL AND booking_ref IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_TOTALS = f"{WITH_SALES} {CUSTOMER_TOTALS_OF_SALES}"

TOTAL_PURCHASES_ATTACHED = f"""
{WITH_SALES}
SELECT sales.*, total_purchases
FROM sales LEFT JOIN ({CUSTOMER_TOTALS_OF_SALES}) USING (customer_id)
"""

PURCHASE_ROLLUP = f"{WITH_SALES} {PURCHASE_ROLLUP_OF_SALES}"

PURCHASE_FACT = f"{WITH_SALES} {PURCHASE_FACT_OF_SALES}"

CUSTOMER_TICKET_TOTALS = f"""
SELECT customer_id, sum(approved_tickets)::BIGINT AS approved_tickets,
       sum(canceled_tickets)::BIGINT AS canceled_tickets
FROM ({TICKET_COUNTS})
GROUP BY customer_id
"""

PURCHASE_TIMELINE = f"""
SELECT customer_id, purchase_date, is_first_purchase
FROM ({FIRST_PURCHASE_FLAG})
ORDER BY customer_id NULLS FIRST, purchase_date NULLS FIRST
"""

DISTINCT_TOTALS = f"""
SELECT customer_id, total_purchases
FROM (SELECT DISTINCT customer_id FROM ticket_sales)
LEFT JOIN ({CUSTOMER_TOTALS}) USING (customer_id)
"""

STEP_VIEWS = f"""
{WITH_SALES}
SELECT counted.* EXCLUDE leg_seq, {IS_FIRST_PURCHASE}, total_purchases
FROM ({TICKET_COUNTS_OF_SALES}) counted
LEFT JOIN (SELECT customer_id, first_booking_ref FROM ({FIRST_SALE_OF_SALES})) USING (customer_id)
LEFT JOIN ({CUSTOMER_TOTALS_OF_SALES}) USING (customer_id)
"""
