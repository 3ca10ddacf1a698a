"""Url verdicts on urls made up for the test."""

from __future__ import annotations

import os

import pytest

from quarry.llm.url_filter import judge_urls, page_url_verdicts

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/net/": ("", "", None, "allow"),
    "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
    "http://x.net": ("x.net", "", None, "allow"),
    "http://x.net?a/b": ("x.net", "", None, "allow"),
    "http://b.example.com/de/#c": ("b.example.com", "/de/", "example.com/de/", "block"),
    "https://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
    "https://casino-win.org/en/": ("casino-win.org", "/en/", None, "block"),
    "https://casinos.org/sextant": ("casinos.org", "/sextant", None, "allow"),
    "https://free.org/free/free": ("free.org", "/free/free", None, "allow"),
    "https://FREE.org/a?b=cheap": ("free.org", "/a", None, "block"),
    "ftp://user@h:1/a://b\nc": ("user@h:1", "/a://b\nc", None, "allow"),
    "https://shop.org/coupon/coupons": ("shop.org", "/coupon/coupons", None, "allow"),
    "https://shop.org/coupon/free": ("shop.org", "/coupon/free", None, "block"),
    "https://shop.org/kredite-kostenlos": ("shop.org", "/kredite-kostenlos", None, "block"),
    "https://shop.org/gl%C3%BCcksspiel": ("shop.org", "/gl%C3%BCcksspiel", None, "block"),
    "https://shop.org/50%25-%zz": ("shop.org", "/50%25-%zz", None, "allow"),
    "x://É.org/é": ("É.org", "/é", None, "allow"),
}


def test_each_case(spark):
    rows = [(i, u, "kept") for i, u in enumerate(list(CASES) * 2)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string")).collect()
    wanted = list(CASES.values()) * 2
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == dict(enumerate(wanted))


@pytest.mark.parametrize("terms", [{}, {"example": 1.0}])
def test_own_terms_and_no_rules(spark, terms):
    df = spark.createDataFrame([("http://www.example.net/",)], "url string")
    assert judge_urls(df, rules=(), terms=terms).first().verdict == ("block" if terms else "allow")


def test_no_rows_and_stored_pages(spark, data_root):
    assert judge_urls(spark.createDataFrame([], "url string")).count() == 0
    folder = os.path.join(data_root, "sf0.001")
    got = page_url_verdicts(spark, folder)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert got.filter("verdict = 'block' and rule is null").count() > 0
    assert got.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
