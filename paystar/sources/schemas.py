"""Declared schemas of the raw extracts and the typed warehouse tables.

Raw extracts are all text so that dirt survives loading; each carries the column
that records source order (``src_row``, or ``loaded_at`` and ``src_file`` for
transactions).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

TRANSACTION_COLUMNS = [
    "id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
    "merchant_city", "merchant_state", "zip", "mcc", "errors",
]
USER_COLUMNS = [
    "id", "current_age", "retirement_age", "birth_year", "birth_month", "gender",
    "address", "latitude", "longitude", "per_capita_income", "yearly_income",
    "total_debt", "credit_score", "num_credit_cards", "employment_status",
    "education_level",
]
CARD_COLUMNS = [
    "id", "client_id", "card_brand", "card_type", "card_number", "expires", "cvv",
    "has_chip", "num_cards_issued", "credit_limit", "acct_open_date",
    "year_pin_last_changed", "card_on_dark_web", "issuer_bank_name",
    "issuer_bank_state", "issuer_bank_type", "issuer_risk_rating",
]
MCC_COLUMNS = ["code", "description", "notes", "updated_by"]

BUSINESS_COLUMNS = {
    "transactions": TRANSACTION_COLUMNS,
    "users": USER_COLUMNS,
    "cards": CARD_COLUMNS,
    "mcc": MCC_COLUMNS,
}

ORDER_FIELDS = {
    "transactions": [
        T.StructField("src_file", _S),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ],
    "users": [T.StructField("src_row", T.LongType())],
    "cards": [T.StructField("src_row", T.LongType())],
    "mcc": [T.StructField("src_row", T.LongType())],
}

#: File stem of each extract in a source folder.
EXTRACT_NAMES = {
    "transactions": "txn_extract",
    "users": "user_extract",
    "cards": "card_extract",
    "mcc": "mcc_extract",
}

ENTITIES = ["transactions", "users", "cards", "mcc"]


def raw_schema(entity: str, with_order: bool = True) -> T.StructType:
    """All-text landing schema of one extract, plus its source-order columns."""
    fields = [T.StructField(c, _S) for c in BUSINESS_COLUMNS[entity]]
    if with_order:
        fields += ORDER_FIELDS[entity]
    return T.StructType(fields)
