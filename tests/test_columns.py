"""Table-driven checks of the column rules, one case per known spelling."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystar.functions import numbers as N
from paystar.functions import text as X
from paystar.functions import vocab as V
from paystar.functions.dates import month_year, to_day
from paystar.plans import clean


def apply(spark, rule, values, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def test_amount(spark):
    got = apply(spark, N.parse_amount, ["$1,234.50", "$-77.00", "1.005", None, "$0.00"])
    assert got == [Decimal("1234.50"), Decimal("-77.00"), Decimal("1.01"), None, Decimal("0.00")]


def test_amount_junk_fails(spark):
    with pytest.raises(Exception):
        apply(spark, N.parse_amount, ["abc"])


def test_day_of_timestamp(spark):
    import datetime as dt
    assert apply(spark, to_day, ["2019-03-04 23:59:00", None]) == [dt.date(2019, 3, 4), None]


def test_channel(spark):
    got = apply(spark, clean.channel, ["Chip Card Transaction", "Online Transaction",
                                       "online transaction", None, "Swipe Transaction "])
    assert got == ["In-Store", "Online", "Unknown", "Unknown", "Unknown"]


def test_city_state_zip(spark):
    assert apply(spark, clean.clean_city, ["Online", " Rome ", " ONLINE", None]) == \
        ["N/A", "Rome", "ONLINE", None]
    assert apply(spark, clean.clean_zip, [None, "", "2134.0", "60614"]) == ["N/A", "", "2134", "60614"]


def test_money(spark):
    got = apply(spark, N.parse_money, ["$59,696", "45.5K", "1.2m", "-$10", None, "k", "abc",
                                       " 1.20M ", "\t$5\t"])
    assert got == [Decimal(x) for x in ["59696.00", "45500.00", "1200000.00", "-10.00", "0.00",
                                        "0.00", "0.00", "1200000.00", "5.00"]]


def test_credit_score_bounds(spark):
    def rule(c):
        return N.null_outside(N.lenient_int(c), 300, 850)
    assert apply(spark, rule, ["300", "850", "299", "851", "x", "700.0"]) == \
        [300, 850, None, None, None, 700]


def test_card_count(spark):
    assert apply(spark, N.non_negative_count, ["3", "2.9", "-1", "x", None, "3.0"]) == [3, 2, 0, 0, 0, 3]


def test_address(spark):
    got = apply(spark, X.title_upper_words, ["12 OAK  lane NW", "5TH McCoy", None, "  "])
    assert got == ["12 Oak lane Nw", "5Th McCoy", None, ""]


def test_coordinates(spark):
    def rule(c):
        return N.lenient_decimal(c).try_cast("decimal(18,2)")
    assert apply(spark, rule, ["-117.765", "x", "", "41.999"]) == \
        [Decimal("-117.77"), None, None, Decimal("42.00")]


def test_employment_and_education(spark):
    def emp(c):
        return V.canonicalize(X.strip(c), V.EMPLOYMENT_STATUS)
    def edu(c):
        return V.canonicalize(X.collapse_whitespace(c), V.EDUCATION_LEVEL)
    assert apply(spark, emp, [" Studnt ", "sTudent", None, "RETIRED"]) == \
        ["Student", "sTudent", None, "Retired"]
    assert apply(spark, edu, ["high  school", "Bachelor Degree\t", "BA/BS", None]) == \
        ["High School", "Bachelor Degree", "Bachelor Degree", None]


def test_brand_and_type(spark):
    def brand(c):
        return F.coalesce(V.canonicalize(X.delete_whitespace(c), V.CARD_BRAND),
                                 F.lit("Unknown"))
    def kind(c):
        return F.coalesce(V.canonicalize(X.delete_whitespace(c), V.CARD_TYPE),
                                F.lit("Unknown"))
    assert apply(spark, brand, ["Master Card", "Diners Club", None, "American Express", "Amex"]) == \
        ["Mastercard", "DinersClub", "Unknown", "American Express", "American Express"]
    assert apply(spark, kind, ["Debit (Prepaid)", "DB-PP", "De bit", "CC", ""]) == \
        ["Debit (Prepaid)", "Debit (Prepaid)", "Debit", "Credit", ""]


def test_card_number(spark):
    assert apply(spark, N.integer_text, ["4000000000000002.0", "", None, "9007199254740993",
                                         "0042"]) == \
        ["4000000000000002", None, None, "9007199254740993", "42"]


def test_month_year(spark):
    assert apply(spark, month_year, ["Dec-22", "Jan-68", "Jan-69", "12/2022", None, "dec-05"]) == \
        ["12/2022", "01/2068", "01/1969", "Unknown", "Unknown", "12/2005"]


def test_cvv(spark):
    assert apply(spark, N.pad_code, ["7", "56.0", "1234", "", None]) == ["007", "056", "1234", None, None]


def test_yes_no(spark):
    assert apply(spark, N.yes_no, [" yes ", "No", "Y", "true", None]) == [True, False, None, None, None]


def test_credit_limit(spark):
    got = apply(spark, N.parse_credit_limit,
                [None, "", "N/A", "$9,999,999", "abc", "Ten Thousand", "-5000", "-5k", "15k",
                 "1.2M", "$24,295", "9999999.00", "LIMIT_UNKNOWN"])
    assert got == [Decimal("0.00"), None, None, None, None, Decimal("10000.00"),
                   Decimal("5000.00"), Decimal("-5000.00"), Decimal("15000.00"),
                   Decimal("1200000.00"), Decimal("24295.00"), Decimal("9999999.00"), None]


def test_bank_vocabularies(spark):
    def name(c):
        return V.canonicalize(X.strip(c), V.ISSUER_BANK_NAME)
    def state(c):
        return V.canonicalize(X.strip(c), V.ISSUER_BANK_STATE)
    def kind(c):
        return V.canonicalize(X.strip(c), V.ISSUER_BANK_TYPE)
    def risk(c):
        return V.canonicalize(X.strip(c), V.ISSUER_RISK_RATING)
    assert apply(spark, name, ["Chase Bk", " Wells Fargo "]) == ["JPMorgan Chase", "Wells Fargo"]
    assert apply(spark, state, ["New York", "tx"]) == ["NY", "tx"]
    assert apply(spark, kind, ["Online Only"]) == ["Online"]
    assert apply(spark, risk, ["Med"]) == ["Medium"]


def test_mcc_code_and_title(spark):
    got = apply(spark, clean.mcc_code, ['"1234"', "MCC1234", "mcc 1234", "NOTE", None, "Mcc-5411"])
    assert got == ["1234", "1234", "1234", "NOTE", None, "-5411"]
    titled = apply(spark, clean.title_description,
                   ["men's made-to-order (suits)", "joe's", " non-ferrous (big)", None])
    assert titled == ["Men's Made-To-Order (Suits)", "Joe'S", "Non-Ferrous (Big)", None]


def test_vocabulary_aliases_unique():
    for vocab in V.VOCABULARIES.values():
        pairs = V.alias_pairs(vocab)
        assert len({a for a, _ in pairs}) == len(pairs)
