"""Alias vocabularies for the categorical columns, and one lookup operator.

Lookups are exact and case-sensitive and run after each column's whitespace rule;
values that are not listed pass through unchanged.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical value -> raw spellings mapped to it, per column.
EMPLOYMENT_STATUS = {
    "Employed": ["EMPLOYED", "Empl0yed", "employed"],
    "Retired": ["RETIRED", "Ret.", "Retird", "retired"],
    "Self-Employed": ["SELF EMPLOYED", "SELF-EMPLOYED", "Self-Employd", "self-employed"],
    "Student": ["STUDENT", "Studnt", "student"],
    "Unemployed": ["UNEMPLOYED", "Un-employed", "Unemployd", "unemployed"],
}

EDUCATION_LEVEL = {
    "Associate Degree": ["ASSOCIATE DEGREE", "Assoc Degree", "Associate", "Associate Degree Deg",
                         "Associate Degree Degree", "Associate deg.", "associate degree"],
    "Bachelor Degree": ["BA/BS", "BACHELOR DEGREE", "Bachelor", "Bachelor Degrees",
                        "Bachelor's Degree", "Bachelors"],
    "Doctorate": ["DOCTORATE"],
    "High School": ["HIGH SCHOOL", "HS", "Highschool", "high school", "highschool"],
    "Masters Degree": ["MASTER DEGREE", "MS/MA", "Master Degree", "Master's Degree", "Masters",
                       "Masters Degree Degree", "master degree", "masters degree"],
}

# Brand and type keys are matched after all whitespace is deleted, so
# 'American Express' arrives as 'AmericanExpress' and is listed as an alias.
CARD_BRAND = {
    "American Express": ["AMEX", "Amex", "amex", "AmericanExpress"],
    "Discover": ["DISCOVER", "discover"],
    "Mastercard": ["MASTERCARD", "MasterCard", "mastercard"],
    "Unknown": ["unknown"],
    "Visa": ["V", "V!sa", "VISA", "VVisa", "Vis", "Vissa", "visa", "visa-card"],
}

CARD_TYPE = {
    "Credit": ["CC", "CR", "CRED", "CREDIT", "Card-Credit", "Cedit", "CrEdIt", "Crdeit",
               "CreditCard", "Credt", "credit"],
    "Debit": ["BankDebit", "D", "DB", "DEB", "DEBIT", "DeBiT", "Debiit", "DebitCard", "Debti",
              "Deibt", "debit"],
    "Debit (Prepaid)": ["DB-PP", "DEBIT(PREPAID)", "DP", "DPP", "DeBiT(PrePaid)", "Debit(PREPAID)",
                        "Debit(Prepaid)", "Debit(Prepaid)Card", "Debit(Prepayed)", "Debit(Prepiad)",
                        "DebitPrepaid", "Debti(Prepaid)", "Debti(Prepiad)", "PPD", "Prepaid",
                        "PrepaidDebit", "debit(prepaid)"],
    "Unknown": ["unknown"],
}

ISSUER_BANK_NAME = {
    "Ally Bank": ["ALLY BANK", "Ally Bk", "ally bank"],
    "Bank of America": ["BANK OF AMERICA", "Bk of America", "bank of america"],
    "Capital One": ["CAPITAL ONE", "capital one"],
    "Citi": ["CITI", "citi"],
    "Discover Bank": ["DISCOVER BANK", "Discover Bk", "discover bank"],
    "JPMorgan Chase": ["CHASE BANK", "Chase Bank", "Chase Bk", "JP Morgan Chase", "JPMORGAN CHASE",
                       "chase bank", "jpmorgan chase"],
    "PNC Bank": ["PNC BANK", "PNC Bk", "pnc bank"],
    "Truist": ["TRUIST", "truist"],
    "U.S. Bank": ["U.S. BANK", "U.S. Bk", "u.s. bank"],
    "Wells Fargo": ["WELLS FARGO", "wells fargo"],
}

ISSUER_BANK_STATE = {
    "CA": ["California", "ca"],
    "IL": ["Illinois", "il"],
    "MI": ["Michigan", "mi"],
    "MN": ["Minnesota", "mn"],
    "NC": ["North Carolina", "nc"],
    "NY": ["New York", "ny"],
    "PA": ["Pennsylvania", "pa"],
    "VA": ["Virginia", "va"],
}

ISSUER_BANK_TYPE = {
    "National": ["NATIONAL", "National Bank", "national"],
    "Online": ["ONLINE", "Online Bank", "Online Only", "online"],
    "Regional": ["REGIONAL", "Regional Bank", "regional"],
}

ISSUER_RISK_RATING = {
    "High": ["HIGH", "High Risk", "high"],
    "Low": ["LOW", "Low Risk", "low"],
    "Medium": ["MEDIUM", "Med", "medium"],
}

VOCABULARIES = {
    "employment_status": EMPLOYMENT_STATUS,
    "education_level": EDUCATION_LEVEL,
    "card_brand": CARD_BRAND,
    "card_type": CARD_TYPE,
    "issuer_bank_name": ISSUER_BANK_NAME,
    "issuer_bank_state": ISSUER_BANK_STATE,
    "issuer_bank_type": ISSUER_BANK_TYPE,
    "issuer_risk_rating": ISSUER_RISK_RATING,
}


def alias_pairs(vocabulary: dict[str, list[str]]) -> list[tuple[str, str]]:
    """(alias, canonical) pairs of a vocabulary, aliases unique."""
    pairs = {}
    for canonical, aliases in vocabulary.items():
        for alias in aliases:
            pairs.setdefault(alias, canonical)
    return sorted(pairs.items())


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup_map(vocabulary: dict[str, list[str]]) -> Column:
    """The vocabulary as one map literal (alias -> canonical value)."""
    body = ", ".join(itertools.chain.from_iterable(
        (_sql_text(a), _sql_text(v)) for a, v in alias_pairs(vocabulary)))
    return F.expr(f"map({body})")


def canonicalize(c: Column, vocabulary: dict[str, list[str]]) -> Column:
    """Map listed aliases to their canonical value; other values pass through."""
    return F.coalesce(F.try_element_at(lookup_map(vocabulary), c), c)
