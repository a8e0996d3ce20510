"""Tiny raw extracts built in the test, with every column as text.

All values here are made up for the tests; card numbers and codes are invented.
"""

from __future__ import annotations

import datetime as dt
import os

from paystar.sources.schemas import BUSINESS_COLUMNS, raw_schema


def raw_frame(spark, entity: str, rows: list[dict]):
    cols = BUSINESS_COLUMNS[entity]
    data = []
    for i, r in enumerate(rows):
        values = [r.get(c) for c in cols]
        if entity == "transactions":
            values += [r.get("src_file", "txn_20200101.csv"),
                       r.get("loaded_at", dt.datetime(2020, 1, 2) + dt.timedelta(minutes=i))]
        else:
            values.append(r.get("src_row", i + 2))
        data.append(values)
    return spark.createDataFrame(data, raw_schema(entity))


def txn(id, date="2020-01-01 10:00:00", client="1", card="10", amount="$10.00",
        chip="Swipe Transaction", merchant="100", city="Springfield", state="IL", zip="62701.0",
        mcc="5411", errors=None, **extra):
    row = {"id": id, "date": date, "client_id": client, "card_id": card, "amount": amount,
           "use_chip": chip, "merchant_id": merchant, "merchant_city": city,
           "merchant_state": state, "zip": zip, "mcc": mcc, "errors": errors}
    row.update(extra)
    return row


def user(id, **kv):
    row = {"id": id, "current_age": "40", "retirement_age": "65", "birth_year": "1985",
           "birth_month": "3", "gender": "Female", "address": "1 Elm Street",
           "latitude": "40.000", "longitude": "-80.000", "per_capita_income": "$20,000",
           "yearly_income": "$40,000", "total_debt": "$1,000", "credit_score": "700",
           "num_credit_cards": "2", "employment_status": "Employed",
           "education_level": "High School"}
    row.update(kv)
    return row


def card(id, client, number, **kv):
    row = {"id": id, "client_id": client, "card_brand": "Visa", "card_type": "Debit",
           "card_number": number, "expires": "Dec-22", "cvv": "123", "has_chip": "YES",
           "num_cards_issued": "1", "credit_limit": "$1,000", "acct_open_date": "Jan-10",
           "year_pin_last_changed": "2015", "card_on_dark_web": "No",
           "issuer_bank_name": "Citi", "issuer_bank_state": "NY", "issuer_bank_type": "National",
           "issuer_risk_rating": "Low"}
    row.update(kv)
    return row


def mcc(code, description="grocery stores", **kv):
    row = {"code": code, "description": description, "notes": None, "updated_by": "team"}
    row.update(kv)
    return row


def write_extracts(spark, folder: str, transactions, users, cards, codes) -> str:
    """Write the four extracts as Parquet files under ``folder`` and return it."""
    from paystar.sources.schemas import EXTRACT_NAMES

    frames = {"transactions": transactions, "users": users, "cards": cards, "mcc": codes}
    for entity, rows in frames.items():
        raw_frame(spark, entity, rows).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{EXTRACT_NAMES[entity]}.parquet"))
    return folder
