"""Allow or block web pages by their url: site rules first, then weighted terms.

Site rules name a host and the start of a path; the longest rule that fits a
url decides.  Urls that no rule fits are judged by their vocabulary: an
Aho-Corasick automaton finds every known term in one pass over the url, terms
that only occur inside a longer word are ignored, and the url is blocked once
the weights of its distinct terms reach 1.  A strict term weighs 1 and blocks
alone; a soft term weighs less, so several different ones must meet.  Forms of
one word, such as a plural, are one term.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Terms that mark a site as unwanted on their own, in English, German, Spanish and French; a line holds the forms of one word.
STRICT_TERMS = (
    "adult adults", "casino kasino", "cialis", "escort escorts", "gambling", "glücksspiel gluecksspiel", "apuestas", "hentai", "nsfw",
    "phishing", "porn porno pornos", "sex sexo sexe", "spam", "viagra", "warez", "xxx",
)
#: Terms that are common on unwanted sites but also occur on good ones.
SOFT_TERMS = (
    "ads", "bet bets betting", "wette wetten", "pari paris-sportifs", "bonus bonuses", "cheap cheapest", "billig billige", "barato baratos barata", "coupon coupons",
    "gutschein gutscheine", "cupón cupon cupones", "crack cracked cracks", "deals", "free", "kostenlos", "gratis", "gratuit gratuits", "jackpot jackpots", "keygen keygens",
    "loan loans", "kredit kredite", "préstamo prestamo préstamos prestamos", "lottery lotteries", "lotto lotterie", "lotería loteria", "pharmacy pharmacies",
    "pills pill", "pastillas", "poker", "popup popups", "prize prizes", "premio premios", "promo promos", "slots", "track tracker trackers", "win winner winners", "gewinn gewinne gewinnspiel",
)
TERMS = dict.fromkeys(STRICT_TERMS, 1.0) | dict.fromkeys(SOFT_TERMS, 0.5)

#: (verdict, host and start of the path)
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the path, ASCII letters lower-cased, and the
    path without query and fragment; both empty for a null or relative url."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.regexp_extract(F.substring(url, start + 3, F.length(url)), r"^[^?#]*", 0)).otherwise("")
    host = F.coalesce(F.substring_index(rest, "/", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.coalesce(F.substring(rest, F.length(host) + 1, F.length(rest)), F.lit(""))
    return F.translate(host, upper, upper.lower()), path


def longest_rule(host: str, path: str, rules: Mapping[str, Sequence[tuple[str, str]]]) -> tuple[str, str] | None:
    """The (rule, verdict) that fits with the longest text; of equally long ones that of the longer host."""
    best = None
    while host:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best[0])):
                best = host + start, verdict
        host = host.partition(".")[2]
    return best


def term_weight(url: str, terms: ahocorasick.Automaton) -> float:
    """Sum of the weights of the distinct terms of which a form stands in the url as a whole word."""
    found = {}
    for end, (length, term, weight) in terms.iter(url):
        start = end - length
        if not (start >= 0 and url[start].isalnum()) and not url[end + 1 : end + 2].isalnum():
            found[term] = weight
    return sum(found.values())


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[tuple[str, str]] = SITE_RULES,
    terms: Mapping[str, float] = TERMS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the one that decided, else null) and ``verdict``.

    Columns of these names are replaced; all others stay.  A null or relative
    url has an empty host and path, so only its terms can block it; a null url
    is allowed.  Escaped letters (%C3%BC) are read as letters.  Rules and terms
    are lists that people maintain, not data; a term may hold several forms of
    one word, separated by spaces.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, verdict))

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            for form in term.lower().split():
                automaton.add_word(form, (len(form), term, weight))
        automaton.make_automaton()
        for hosts, paths, urls in batches:
            out = []
            for h, p, u in zip(hosts, paths, urls, strict=True):
                out.append(longest_rule(h, p, by_host) or (None, "block" if u and len(automaton) and term_weight(unquote(u).lower(), automaton) >= 1 else "allow"))
            yield pd.DataFrame(out, columns=["rule", "verdict"])

    host, path = host_and_path(F.col(url))
    kept = pages.withColumn("_judged", judged(host, path, F.col(url)))
    return kept.withColumns({"host": host, "path": path, "rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored page's url, with the rule that decided it."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
