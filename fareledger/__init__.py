"""Purchase-lifecycle analytics for a ticket seller, on Apache Spark.

The top-level API classifies each purchase as a first purchase, a repurchase or a cancellation, and
relates it to the customer's age. The subpackages add audits, reports, incremental loads, streaming
jobs and models.
"""

from fareledger.operators.classification import purchase_fact
from fareledger.operators.cleaning import customer_dim
from fareledger.operators.reporting import purchase_report
from fareledger.session import build_session

__all__ = ["build_session", "customer_dim", "purchase_fact", "purchase_report"]
