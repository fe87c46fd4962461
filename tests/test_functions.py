"""Column expressions on small hand-made rows, including malformed ones."""

import datetime as dt

import pytest

from salarium.functions.dates import before_cutoff, date_prefix
from salarium.functions.money import DEFAULT_RATES, salary_columns
from salarium.functions.text import ALPHABET, normalize_text, word_count
from salarium.functions.vectors import category_vector, pad_truncate

SALARY_CASES = [
    ("1500 BYR", 1500.0),
    ("1000-2000 USD", 4425.0),
    ("1000 EUR", 3447.3),
    ("50000-70000 RUR", 2198.34),
    ("2000-1000 BYR", 1500.0),
    ("500000 KZT", 285.52),
    ("400 BYR", 400.0),
    ("10000 BYR", 10000.0),
    ("  1200\tUSD  ", 3540.0),
    ("1200  USD", 3540.0),
    ("12.5 BYR", 12.5),
    ("1000 GBP", None),
    ("1000", None),
    ("1 000 USD", None),
    ("-500 USD", None),
    ("500- USD", None),
    ("1-2-3 USD", None),
    ("10d USD", None),
    ("1,500 EUR", None),
    ("1200 usd", None),
    ("USD 800", None),
    ("от 500 USD", None),
    ("", None),
]


def test_salary_parsing(spark):
    df = spark.createDataFrame([(s,) for s, _ in SALARY_CASES], "salary string")
    cols = salary_columns("salary", DEFAULT_RATES)
    got = {r["salary"]: r for r in df.select("salary", *[v.alias(k) for k, v in cols.items()]).collect()}
    for s, want in SALARY_CASES:
        r = got[s]
        if want is None:
            assert r["ok"] is False and r["salary_byr"] is None and r["currency_code"] is None, s
        else:
            assert r["ok"] is True and r["salary_byr"] == pytest.approx(want, rel=1e-6), s


def test_reversed_range_kept_as_written(spark):
    df = spark.createDataFrame([("2000-1000 BYR",)], "salary string")
    r = df.select(*[v.alias(k) for k, v in salary_columns("salary", DEFAULT_RATES).items()]).first()
    assert (r["lo"], r["hi"]) == (2000.0, 1000.0)


TEXT_CASES = [
    ("<p>Опыт и знание SQL</p>", "опыт знание sql"),
    ("<li>java</li><li>scala</li>", "javascala"),
    ("see HTTPS://x.by/j?id=1 today", "see today"),
    ("https://x.by</p><p>next word", "word"),
    ("http://x.by\xa0kept", "kept"),
    ("&quot;Альфа&quot; &amp; Co", "альфа amp co"),
    ("quota quotes", "es"),
    ("ququotot", "quot"),
    ("Контролёр", "контрол р"),
    ("C++ / C#", "c c"),
    ("x <b\nclass> z", "x b class z"),
    ("x <b\rclass> z", "x z"),
    ("The", ""),
    ("", ""),
    (None, None),
]


def test_text_cleanup(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXT_CASES)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", normalize_text("t", ["и", "the", "a"]).alias("c")).collect()}
    for i, (_, want) in enumerate(TEXT_CASES):
        assert got[i] == want, TEXT_CASES[i]


def test_quot_removed_before_stop_words(spark):
    df = spark.createDataFrame([("quota quotes",)], "t string")
    assert df.select(normalize_text("t", []).alias("c")).first()["c"] == "a es"


def test_dates_and_cutoff(spark):
    rows = ["2024-12-31T23:59:00-0500", "2025-01-01T00:10:00+0300", "garbage", None,
            "2024-13-01T00:00:00+0000", "2024-03-05 10:00:00", "05.03.2024", "2024/03/05", "2024-3-5", ""]
    df = spark.createDataFrame([(r,) for r in rows], "p string")
    got = df.select("p", date_prefix("p").alias("d"), before_cutoff("p", "2025-01-01").alias("k")).collect()
    by = {r["p"]: r for r in got}
    assert by["2024-12-31T23:59:00-0500"]["d"] == dt.date(2024, 12, 31)
    assert by["2024-12-31T23:59:00-0500"]["k"] is True
    assert by["2025-01-01T00:10:00+0300"]["k"] is False
    assert by["2024-03-05 10:00:00"]["d"] == dt.date(2024, 3, 5)
    for bad in ["garbage", "2024-13-01T00:00:00+0000", "05.03.2024", "2024/03/05", "2024-3-5", ""]:
        assert by[bad]["d"] is None, bad
        assert not by[bad]["k"], bad


def test_category_vector_and_padding(spark):
    df = spark.createDataFrame([(1, 0, 173, [5, 6])], "e int, m int, r int, ids array<int>")
    ids, mask = pad_truncate("ids", 4, 0)
    r = df.select(category_vector(["e", "m", "r"], [4, 3, 174]).alias("v"), ids.alias("i"),
                  mask.alias("k")).first()
    assert len(r["v"]) == 181 and sum(r["v"]) == 3.0
    assert [i for i, x in enumerate(r["v"]) if x == 1.0] == [1, 4, 180]
    assert r["i"] == [5, 6, 0, 0] and r["k"] == [1, 1, 0, 0]
    long = spark.createDataFrame([(list(range(10)),)], "ids array<int>")
    ids, mask = pad_truncate("ids", 4, 0)
    r = long.select(ids.alias("i"), mask.alias("k")).first()
    assert r["i"] == [0, 1, 2, 3] and r["k"] == [1, 1, 1, 1]


def test_word_count(spark):
    df = spark.createDataFrame([("a b c",), ("",), (None,), ("x",)], "t string")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [3, 0, 0, 1]


def test_stop_words_from_jar_equal_the_spark_lists(spark):
    from pyspark.ml.feature import StopWordsRemover

    from salarium.functions.stopwords import LANGUAGES, _from_spark_jar
    for lang in LANGUAGES:
        assert _from_spark_jar(lang) == StopWordsRemover.loadDefaultStopWords(lang)


def test_alphabet_of_another_language(spark):
    df = spark.createDataFrame([("Праца ў Мінску, C++",)], "t string")
    assert df.select(normalize_text("t")).first()[0] == "праца м нску c"
    assert df.select(normalize_text("t", alphabet=ALPHABET + "іў")).first()[0] == "праца ў мінску c"
