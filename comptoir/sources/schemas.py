"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it from the files) keeps
types stable across files and catches a producer that changes a column type.
Money is always decimal; `_at` columns of type timestamp_ntz are local
business times, `timestamp` columns are UTC load instants.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_LONG, _INT, _TEXT = LongType(), IntegerType(), StringType()
_NTZ, _UTC = TimestampNTZType(), TimestampType()
_MONEY = DecimalType(12, 2)

_FIELDS = {
    "articles": [("article_id", _LONG), ("label", _TEXT), ("price", _MONEY), ("cost", _MONEY), ("created_at", _NTZ)],
    "patrons": [("patron_id", _LONG), ("last_name", _TEXT), ("first_name", _TEXT), ("card_tier", _TEXT), ("signed_up_at", _NTZ)],
    "purchases": [("purchase_id", _LONG), ("patron_id", _LONG), ("purchased_at", _NTZ), ("discount", DecimalType(3, 2)), ("store_id", _INT)],
    "purchase_lines": [
        ("purchase_id", _LONG), ("line_no", _INT), ("patron_id", _LONG), ("purchased_at", _NTZ),
        ("article_id", _LONG), ("unit_price", _MONEY), ("quantity", _INT), ("recorded_at", _UTC),
    ],
    "store_events": [("event_name", _TEXT), ("event_at", _NTZ), ("store_id", _INT), ("created_at", _UTC)],
    "registrations": [("registration_id", _LONG), ("patron_id", _LONG), ("event_name", _TEXT), ("registered_at", _NTZ)],
    "article_changes": [
        ("change_seq", _LONG), ("article_id", _LONG), ("op", _TEXT), ("changed_at", _UTC),
        ("label", _TEXT), ("price", _MONEY), ("cost", _MONEY),
    ],
    "job_roles": [("role_id", _INT), ("role_name", _TEXT), ("hourly_rate", DecimalType(7, 2))],
    "companies": [("company_id", _INT), ("company_name", _TEXT), ("multiplier", DecimalType(5, 2))],
    "technicians": [
        ("tech_id", _LONG), ("last_name", _TEXT), ("first_name", _TEXT), ("role_id", _INT),
        ("company_id", _INT), ("hired_at", _NTZ),
    ],
    "interventions": [("intervention_id", _LONG), ("tech_id", _LONG), ("patron_id", _LONG), ("started_at", _NTZ), ("ended_at", _NTZ)],
    "intervention_corrections": [("correction_seq", _LONG), ("intervention_id", _LONG), ("ended_at", _NTZ), ("corrected_at", _UTC)],
    "txn_log": [
        ("log_seq", _LONG), ("txn_id", _LONG), ("action", _TEXT), ("savepoint", _TEXT), ("patron_id", _LONG),
        ("requested_tier", _TEXT), ("logged_at", _UTC),
    ],
}

SCHEMAS: dict[str, StructType] = {
    name: StructType([StructField(col, dtype, True) for col, dtype in fields]) for name, fields in _FIELDS.items()
}

# Column combinations that identify one logical row; repeated deliveries of a
# row agree on these columns and on every other column too.
ROW_KEYS: dict[str, list[str]] = {
    "articles": ["article_id"],
    "patrons": ["patron_id"],
    "purchases": ["purchase_id"],
    "purchase_lines": ["purchase_id", "line_no"],
    "store_events": ["event_name"],
    "registrations": ["registration_id"],
    "article_changes": ["change_seq"],
    "job_roles": ["role_id"],
    "companies": ["company_id"],
    "technicians": ["tech_id"],
    "interventions": ["intervention_id"],
    "intervention_corrections": ["correction_seq"],
    "txn_log": ["log_seq"],
}
