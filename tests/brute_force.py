"""Pure-Python reference implementation of the classification rules, used to verify Spark results."""

from collections import Counter, defaultdict

from tests.support import APPROVED, CANCELED, Sale

# Classes for customers with purchases, keyed by (has multiple purchases, is first booking, is active).
_PURCHASE_CLASSES = {
    (False, True, True): "Primeira Compra(Única)",
    (False, True, False): "Primeira Compra(Cancelada)",
    (False, False, True): "Compra Única(Recompra)",
    (False, False, False): "Compra Cancelada(Recompra)",
    (True, True, True): "Primeira Compra",
    (True, True, False): "Primeira Compra(Cancelada)",
    (True, False, True): "Recompra",
    (True, False, False): "Compra Cancelada",
}


def _nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _count_status(tickets, status):
    return sum(ticket.sale_status == status for ticket in tickets)


def _classify_purchase(history, booking_ref, is_active):
    if history[0].customer_id is None or not _count_status(
        history, APPROVED
    ) + _count_status(history, CANCELED):
        return None
    num_purchases = sum(
        _count_status(tickets, APPROVED)
        > (0 if ref is None else _count_status(tickets, CANCELED))
        for ref, tickets in group_by(history, lambda t: t.booking_ref).items()
    )
    if num_purchases == 0:
        return None if is_active else "Sem Compra"
    if booking_ref is None:
        return None
    first_ticket = min(
        history,
        key=lambda t: _nulls_first_key(t.purchase_date, t.sale_id, t.booking_ref),
    )
    return _PURCHASE_CLASSES[
        num_purchases > 1, booking_ref == first_ticket.booking_ref, is_active
    ]


def purchase_fact(sales):
    """Compute the expected fact rows from ticket rows, as a multiset of tuples."""
    sales = [
        t._replace(destination="Não Informado") if t.destination is None else t
        for t in sales
    ]
    counts_by_key = defaultdict(list)
    legs = group_by(
        sales, lambda t: (t.customer_id, t.booking_ref, t.purchase_type, t.destination)
    )
    for (customer_id, ref, purchase_type, destination), tickets in legs.items():
        tickets.sort(
            key=lambda t: _nulls_first_key(t.sale_id, t.purchase_date, t.purchase_month)
        )
        for position, ticket in enumerate(tickets):
            counts = counts_by_key[
                customer_id,
                ref,
                ticket.purchase_date,
                destination,
                ticket.purchase_month,
                purchase_type,
            ]
            if position > 0:
                counts.append((0, 0))
            elif None not in (customer_id, ref, purchase_type):
                counts.append(
                    (
                        _count_status(tickets, APPROVED),
                        -_count_status(tickets, CANCELED),
                    )
                )
    sales_by_customer = group_by(sales, lambda t: t.customer_id)
    fact = Counter()
    for key, counts in counts_by_key.items():
        approved, canceled = (
            map(sum, zip(*counts, strict=True)) if counts else (None, None)
        )
        is_active = bool(counts) and approved + canceled > 0
        fact[
            *key,
            approved,
            canceled,
            _classify_purchase(sales_by_customer[key[0]], key[1], is_active),
        ] += 1
    return fact


def upsert_sales(sales, feed):
    """Return the ticket rows after upserting the latest feed record for each sale id."""
    sorted_feed = sorted(feed, key=lambda row: (row[2], row[0]))
    latest_by_id = {row[3]: Sale(*row[3:]) for row in sorted_feed if row[3] is not None}
    return [ticket for ticket in sales if ticket.sale_id not in latest_by_id] + list(
        latest_by_id.values()
    )
