"""Column helpers and the worked cases of each decision, on hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from grumble.functions import columns as C
from grumble.functions import text as X
from grumble.functions.text import porter_stem


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_restaurant_flag_is_case_sensitive_substring(spark):
    df = spark.createDataFrame([(None,), ("restaurants",), ("Pop-Up Restaurants",)], "c string")
    got = [r[0] for r in df.select(C.is_restaurant("c")).collect()]
    assert got == [False, False, True]


def test_tokens_drop_markup_and_non_letters(spark):
    assert one(spark, X.tokens(F.col("x"), stop=None), "<b>Don't</b> go 2 times") == [
        "don", "t", "go", "times"]
    assert one(spark, X.tokens(F.col("x"), stop=None), None) == []
    assert one(spark, X.tokens(F.col("x"), stop=None), "   ") == []
    assert one(spark, X.tokens(F.col("x"), stop=["go"]), "GO go café Go!") == ["caf"]


def test_split_categories(spark):
    assert one(spark, C.split_categories("x"), "\nThai,\n  Bars\n") == ["Thai", "Bars"]
    assert one(spark, C.split_categories("x"), None) == []
    assert one(spark, C.split_categories("x"), "a,, b ,") == ["a", "b"]


@pytest.mark.parametrize("value,expected", [(0.2, 1.0), (3.3, 3.3), (7.0, 5.0), (None, None),
                                            (float("nan"), None)])
def test_clamp(spark, value, expected):
    assert one(spark, C.clamp_rating("x"), value, "x double") == expected


@pytest.mark.parametrize("value,expected", [(0.5, 1.0), (1.0, 1.0), (2.5, 0.85), (3.5, 0.5),
                                            (4.5, 0.1), (5.0, 0.0), (9.0, 0.0)])
def test_bad_probability(spark, value, expected):
    assert one(spark, C.bad_probability("x"), value, "x double") == pytest.approx(expected)


def test_jaccard(spark):
    df = spark.createDataFrame([(["a", "b"], ["b", "c"]), ([], [])], "a array<string>, b array<string>")
    got = [r[0] for r in df.select(C.jaccard("a", "b")).collect()]
    assert got == [pytest.approx(1 / 3), 0.0]


def test_normal_cdf_matches_erfc(spark):
    zs = [-4.0, -1.3, 0.0, 0.368617, 2.431366, 5.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(C.standard_normal_cdf("z")).collect()]
    for z, g in zip(zs, got):
        assert g == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), rel=1e-6, abs=1e-9)


def test_parse_topics_and_labels(spark):
    df = spark.createDataFrame([("cl_t1 cl_t8",), ("8,1,3,8",), ("",), (None,), ("6 15 99",)], "t string")
    got = [tuple(r) for r in df.select(C.parse_topics("t").alias("p")).select(
        "p", C.topic_labels("p")).collect()]
    assert got == [([1, 8], "cl_t1 cl_t8"), ([1, 3, 8], "cl_t1 cl_t3 cl_t8"), ([], ""), ([], ""), ([], "")]


def test_html_escape_round_trip(spark):
    raw = """<a href="x?a=1&b='2'">"""
    assert one(spark, C.html_unescape(C.html_escape("x")), raw) == raw
    assert one(spark, C.html_escape("x"), "&<") == "&amp;&lt;"


def test_hash_bucket_matches_md5(spark):
    import hashlib

    key = "abc"
    expected = int(hashlib.md5(b"sample:abc").hexdigest()[:8], 16) % 1000
    assert one(spark, C.hash_bucket("sample", "x"), key) == expected


PORTER_CASES = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre",
    "plastered": "plaster", "motoring": "motor", "sing": "sing", "conflated": "conflat",
    "hopping": "hop", "falling": "fall", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "conditional": "condit", "generalizations": "gener",
    "oscillators": "oscil", "waiting": "wait", "ordered": "order", "rudely": "rude",
    "adjustment": "adjust", "adoption": "adopt", "controll": "control", "go": "go",
}


def test_porter_published_examples():
    assert {w: porter_stem(w) for w in PORTER_CASES} == PORTER_CASES


def test_fold_ascii(spark):
    df = spark.createDataFrame([("café smörgåsbord 🙂",), (None,)], "t string")
    got = [r[0] for r in df.select(X.fold_ascii(F.col("t"))).collect()]
    assert got == ["cafe smorgasbord ", ""]
