"""comptoir: retail and field-service business rules as Spark jobs.

Billing, repricing, catalog change replay, invoicing, validation on ingest,
quantity caps, loyalty-tier maintenance and transaction-log replay, written as
DataFrame plans (batch) and Structured Streaming queries (streams).
"""

__version__ = "0.1.0"
