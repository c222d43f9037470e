"""Allow and block rules for URLs, indexed by their rarest literal token.

Every rule names literal tokens that a URL must hold for its regular
expression to match. A rule is filed under the one that fewest URLs hold; the
tokens of a URL fetch its candidate rules, and only those are tried.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs whose ``host + path`` matches ``pattern``.

    ``tokens`` are runs of letters and digits that each such URL holds. Of the
    rules that match, the highest ``rank`` decides, then the greater ``name``.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host and its subdomains where the path starts with ``path``;
    the longest such rule wins, and any of them over word rules."""
    whole = re.findall(r"[a-z0-9]+", host)
    # The last token of the path may go on in the URL.
    whole += re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.translate(str.maketrans(_UPPER, _LOWER)))
    return Rule(host + path, verdict, rf"^([^/]*\.)?\Q{host}{path}\E", tuple(whole), 1000 + len(host + path))


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for hosts that hold ``word`` between dots or hyphens."""
    return Rule(word, verdict, rf"^([^/]*[.-])?{word}([.-]|/|$)", (word,), 0)


#: Words in host names that mark gambling, drug, adult, advertising and spam sites.
BLOCKED_WORDS = ("ads", "adult", "bets", "betting", "casino", "escort", "jackpot", "pills", "poker", "porn", "sex",
                 "slots", "spam", "viagra", "xxx")


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", key_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Host, path, deciding site rule and verdict of every URL.

    Returns one row for each input row: the key, ``host`` (after the first
    ``://``, A-Z lower-cased), ``path``, ``rule`` (NULL where no site rule
    fits), ``verdict`` (of the site rule, else of a word rule, else
    ``default``) and ``matched_word``. A URL that is NULL or has no ``://``
    has an empty host and path and gets the default.
    """
    spark = pages.sparkSession
    rest = F.regexp_extract(url_column, r"(?s)://(.*)$", 1)
    urls = pages.select(
        F.col(key_column),
        F.coalesce(F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    judged = _best_rules(spark, urls.select("host", "path").distinct(), rules)
    site = F.col("best.rank") > 0
    return (urls.join(judged, ["host", "path"], "left")
            .select(key_column, "host", "path", F.when(site, F.col("best.name")).alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                    F.when(~site, F.col("best.name")).alias("matched_word")))


def _best_rules(spark: SparkSession, addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """The deciding rule of each distinct address that any rule matches."""
    if not rules:
        rules = [Rule("", "", "$.", ("",), 0)]
    table = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                 F.array(*map(F.lit, r.tokens)).alias("tokens"), F.lit(r.rank).alias("rank")) for r in rules])))
    held = addresses.withColumn("token", F.explode(F.array_distinct(
        F.regexp_extract_all(F.translate(F.concat_ws("/", "host", "path"), _UPPER, _LOWER), F.lit("([a-z0-9]+)")))))
    literals = table.withColumn("token", F.explode("tokens"))
    counted = held.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    indexed = (literals.join(counted, "token", "left").groupBy("name", "verdict", "pattern", "rank")
               .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))
    return (held.join(indexed, "token").where(F.regexp(F.concat("host", "path"), F.col("pattern")))
            .groupBy("host", "path").agg(F.max(F.struct("rank", "name", "verdict")).alias("best")))
