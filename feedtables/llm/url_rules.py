"""Allow and block rules for URLs, found by literal tokens before any regular expression runs.

A rule is a regular expression with the literal tokens that every match contains.  Each rule is
indexed by the one of its tokens that the fewest URLs have.  A URL's tokens fetch the rules indexed
by them, and only those are run, so the cost of a URL does not grow with the number of rules.

All of it works on distinct URLs; how often a page was fetched does not matter.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = r"[^a-z0-9]+"
#: For a host and everything below it, where the path starts with the given one; the longest wins.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: For URLs that no site rule fits: pages that hold no text of their own, and adult or gambling sites,
#: in capitals or not.
PATTERN_RULES = [
    (r"(?i)/(?:login|signin|signup|register)(?:[/.?#]|$)", token) for token in ("login", "signin", "signup", "register")
] + [
    (r"(?i)/(?:cart|checkout|basket)(?:[/.?#]|$)", token) for token in ("cart", "checkout", "basket")
] + [
    (r"(?i)(?:^|[^a-z0-9])(?:porn|xxx|casino|viagra)(?:[^a-z0-9]|$)", token) for token in ("porn", "xxx", "casino", "viagra")
]
RESULTS = ["host", "path", "rule", "verdict"]


def host_of(url: Column) -> Column:
    """What is between the first ``://`` and the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(verdict: str, site: str) -> tuple[str, str, str, int, list[str]]:
    """A rule for a host, its subdomains and the start of a path, as a pattern with its literal tokens."""
    host, slash, path = site.partition("/")
    # The last token of the path may go on in the URL, so it is not literal there.
    whole = re.split(TOKEN, host) + re.split(TOKEN, path.lower())[:-1]
    return site, verdict, rf"^(?:[^/?#]*\.)?{re.escape(host)}{slash}{re.escape(path)}", len(site), [t for t in whole if t]


def rule_table(spark: SparkSession) -> DataFrame:
    """The site rules and the pattern rules as one table; a longer site rule has a higher rank."""
    rows = [site_rule(*rule) for rule in SITE_RULES]
    rows += [(None, "block", pattern, 0, [token]) for pattern, token in PATTERN_RULES]
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, rank int, tokens array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule`` (a name or null), ``verdict``, ``pattern`` (a regular expression on host, path and
    the rest of the URL, without the scheme), ``rank`` and ``tokens`` (lower case, in every match as whole
    runs of letters and digits).  Of the rules that fit, the highest rank wins, then the smallest
    verdict and name.  Where none fits, ``verdict`` is ``otherwise`` and ``rule`` is null.

    A null URL, or one without ``://``, has an empty host and path and fits no rule.  Repeated URLs
    get equal results, and so does a page whose own columns have the names of the results.
    """
    url = F.col(f"`{url_column}`")
    urls = pages.select(url.alias("url")).where(F.instr("url", "://") > 0).distinct()
    rest = F.regexp_extract("url", r"^(?s:.*?)://[^/?#]*((?s:.*))", 1)
    urls = urls.select("url", F.concat(host_of(F.col("url")), rest).alias("site"))
    tokens = urls.select("url", "site", F.explode(F.array_distinct(F.split(F.lower("site"), TOKEN))).alias("token")).where("token != ''")

    every = rules.withColumn("id", F.xxhash64("pattern", "rank", "verdict", "rule", "tokens")).dropDuplicates(["id"])
    literal = every.select("id", F.explode("tokens").alias("token"))
    counts = tokens.join(literal.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = literal.join(counts, "token", "left").groupBy("id").agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("rarest"))
    index = every.join(rarest, "id").select("rarest.token", "rule", "verdict", "pattern", "rank")

    best = F.min(F.struct((-F.col("rank")).alias("rank"), "verdict", "rule"))
    fits = tokens.join(index, "token").where(F.regexp_like("site", "pattern"))
    judged = fits.groupBy(F.col("url").alias("judged_url")).agg(best.alias("best"))

    kept = [F.col(f"pages.`{c}`") for c in pages.columns if c not in RESULTS]
    return pages.alias("pages").join(judged, F.col(f"pages.`{url_column}`") == F.col("judged_url"), "left").select(
        *kept,
        host_of(F.col(f"pages.`{url_column}`")).alias("host"),
        path_of(F.col(f"pages.`{url_column}`")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every page: its host and path, the site rule that decides on it, and the verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", *RESULTS)
