"""Allow or block web pages by their address.

Rules decide first. All other addresses are judged by logistic regression on
hashed character n-grams of host and path, trained from a small labelled table.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts, read_corpus_table

# (verdict, host, path): holds for the host and all its subdomains below the path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Addresses to learn from, made up as samples of wanted and unwanted sites.
UNWANTED = """
buy-cheap-viagra.test/en/12 discount-pills-online.test/shop pharmacy-pills.test/fr/3
online-casino.test/es/44 mega-casino-jackpot.test/play win-big-casino.test/de/8
sports-bets.test/en/77?page=2 free-betting-tips.test/fr/9 best-bets.test/today
ads-server.test/en/5?id=9 track-clicks.test/pixel adserver-tracking.test/de/31 banner-ads.test/es/6
link-farm.test/en/28 spam-links.test/fr/70 content-farm-seo.test/es/13
adult-xxx.test/en/91 hot-adult-dating.test/de/17 xxx-cams.test/live
free-money-fast.test/offer payday-loans-now.test/apply fake-watches-sale.test/shop win-prize-now.test/claim
""".split()
WANTED = """
www.test/en/12 blog.test/en/77.html news.test/fr/44 m.test/es/8 library.test/catalog museum.test/exhibits/6
university.test/research/31 www.weather.test/today recipes.test/de/13 garden.test/en/5/ history.test/articles/28
blog.travel.test/es/70 www.theatre.test/program m.health.test/advice science.test/fr/91 music.test/en/9#top
docs.software.test/guide?page=2 www.city.test/services forum.chess.test/thread/17 www.school.test/en/3.html
art.test/de/6?ref=x maps.test/route parliament.test/debates/2020 www.nation.test/es/44/ thread.test/en/28 these.test/fr/12
www.transit.test/lines/8 blog.heron.test/en/31 station.test/en/70 www.other.test/de/77 m.rivers.test/fr/5 farmers.test/en/91
""".split()

UNWANTED_SHARE = 0.4  # assumed for addresses that share nothing with the labelled ones
BINS = 1 << 16
SIZES = (3, 4, 5)
SCALE = 0.125  # value of an n-gram that occurs


def ngram_bins(host: str, path: str) -> np.ndarray:
    """Distinct bins of the character n-grams of host and path, apart from each other."""
    bins = []
    for part, text in enumerate((host, path)):
        code = np.frombuffer(f"^{text}$".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint64)
        for size in SIZES:
            if len(code) >= size:
                gram = np.full(len(code) - size + 1, 2 * size + part, dtype=np.uint64)
                for i in range(size):
                    gram = gram * np.uint64(1099511628211) + code[i:len(code) - size + 1 + i]
                bins.append((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
    return np.unique(np.concatenate(bins)).astype(np.int64) if bins else np.zeros(0, dtype=np.int64)


def train_url_filter(labelled: list[tuple[str, str, int]], steps: int = 2000, rate: float = 5.0,
                     decay: float = 1e-5) -> np.ndarray:
    """Weights from (host, path, 1 for unwanted) rows; the last weight is the constant.

    The constant follows from ``UNWANTED_SHARE``, not from the labelled rows, whose
    share of unwanted addresses is arbitrary.
    """
    rows = np.zeros((len(labelled), BINS), dtype=np.float32)
    for row, (host, path, _) in zip(rows, labelled):
        row[ngram_bins(host, path)] = SCALE
    used = np.flatnonzero(rows.any(axis=0))
    x, y, w = rows[:, used], np.array([label for *_, label in labelled]), np.zeros(len(used))
    constant = np.log(UNWANTED_SHARE / (1 - UNWANTED_SHARE))
    for _ in range(steps if len(y) else 0):
        error = 1 / (1 + np.exp(-x @ w - constant)) - y
        w -= rate * (x.T @ error / len(y) + decay * w)
    weights = np.full(BINS + 1, 0.0)
    weights[used], weights[-1] = w, constant
    return weights


def unwanted_score(weights: np.ndarray, host: str, path: str) -> float:
    """Probability that an address is unwanted."""
    bins = ngram_bins(host, path)
    return float(1 / (1 + np.exp(-SCALE * weights[bins].sum() - weights[-1])))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null url or one without ``://``."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], value: str) -> Column:
    """The ``rule`` text or ``verdict`` of the longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.lit(h + p if value == "rule" else verdict))
        for verdict, h, p in longest_first], F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               labelled: list[tuple[str, str, int]] | None = None, url: str = "url") -> DataFrame:
    """Add host, path, rule, score (unwanted) and verdict (``allow`` or ``block``) to each row.

    Null, empty and repeated urls stay; without a rule they are judged by their
    (empty) host and path. Existing columns with one of these names are replaced.
    """
    rules = RULES if rules is None else rules
    if labelled is None:
        labelled = [(*split_labelled(u), label) for label, urls in ((1, UNWANTED), (0, WANTED)) for u in urls]
    weights = pages.sparkSession.sparkContext.broadcast(train_url_filter(labelled))
    host, path = split_url(F.col(url))
    parts = pages.withColumns({"host": host, "path": path}).withColumn("_address", F.concat("host", F.lit(" "), "path"))

    def make() -> Callable[[list[str]], dict[str, list]]:
        def work(addresses: list[str]) -> dict[str, list]:
            return {"score": [unwanted_score(weights.value, *a.split(" ", 1)) for a in addresses]}
        return work

    scored = map_texts(parts, "_address", "score double", make).drop("_address")
    return scored.withColumns({
        "rule": matching_rule(F.col("host"), F.col("path"), rules, "rule"),
        "verdict": F.coalesce(matching_rule(F.col("host"), F.col("path"), rules, "verdict"),
                              F.when(F.col("score") >= 0.5, "block").otherwise("allow"))})


def split_labelled(address: str) -> tuple[str, str]:
    """Host and path of an address without its scheme."""
    host, slash, rest = address.partition("/")
    return host, (slash + rest).split("?")[0].split("#")[0]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_corpus_table(spark, base, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")
