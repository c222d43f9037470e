"""Merchant pages: products and profiles from scrape results, and fraud warning
signs in stored shop pages.

Scrape results are envelopes ``request_id, status, website_url, ...,
requested_at, result`` where ``result`` holds products, a refund policy,
payment modes and contact information (NULL unless the scrape completed).
"""

from __future__ import annotations

import html as html_lib
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import strip_unicode
from quarry.session import ship_package

SCRAPE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("website_url", T.StringType()),
    T.StructField("user_prompt", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("result", T.StructType([
        T.StructField("products", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("vendor", T.StringType()),
            T.StructField("price", T.StringType())]))),
        T.StructField("return_refund_policy", T.StringType()),
        T.StructField("payment_mode", T.ArrayType(T.StringType())),
        T.StructField("contact_information", T.StructType([
            T.StructField("contact_page", T.StringType()),
            T.StructField("social_media", T.MapType(T.StringType(), T.StringType()))])),
    ])),
])

# A price: a currency token of letters and dots, optional spaces, then digits
# with optional ',' separators and an optional '.' fraction.
PRICE_PATTERN = r"^([\p{L}.]+)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)$"

SIGNALS = ["steep_discount", "urgency", "hidden_address", "crypto_payment", "wire_payment", "no_refund"]


# ---------------------------------------------------------------- scrape results

def products(scrapes: DataFrame) -> DataFrame:
    """Distinct products per site (by name, vendor and price text; NULL equals
    NULL) with the price split into currency and amount, and how many entries
    each row collapses."""
    entries = (scrapes.where(F.col("result").isNotNull())
               .select("website_url", F.inline("result.products")))
    g = entries.groupBy("website_url", "name", "vendor", "price").agg(F.count(F.lit(1)).alias("occurrences"))
    text = strip_unicode(F.col("price"))
    ok = text.rlike(PRICE_PATTERN)
    amount = F.regexp_replace(F.regexp_extract(text, PRICE_PATTERN, 2), ",", "")
    return g.select("website_url", "name", "vendor", "price",
                    F.when(ok, F.regexp_extract(text, PRICE_PATTERN, 1)).alias("currency"),
                    F.when(ok, amount.try_cast("decimal(18,2)")).alias("amount"),
                    "occurrences")


def _latest(order_cols: list[str]) -> Column:
    return F.struct(*order_cols)


def profiles(scrapes: DataFrame) -> DataFrame:
    """One row per site: request count, latest status, and the contents of the
    latest completed scrape.

    Every value comes from ``max_by`` over (requested_at, request_id), an
    aggregate with a partial step, so a site scraped far more often than the
    others is still reduced inside each task before the shuffle.
    """
    order = _latest(["requested_at", "request_id"])
    done = (F.lower(F.col("status")) == "completed") & F.col("result").isNotNull()
    g = scrapes.groupBy("website_url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max_by("status", order).alias("last_status"),
        F.max_by(F.struct("requested_at", "result"), F.when(done, order)).alias("c"))
    r = F.col("c.result")
    social = r["contact_information"]["social_media"]
    return g.select(
        "website_url", "requests", "last_status",
        F.col("c.requested_at").alias("last_completed_at"),
        r["return_refund_policy"].alias("return_refund_policy"),
        F.array_sort(F.array_distinct(F.filter(r["payment_mode"], lambda x: x.isNotNull()))).alias("payment_modes"),
        r["contact_information"]["contact_page"].alias("contact_page"),
        F.when(F.col("c").isNotNull(),
               F.coalesce(F.array_sort(F.map_keys(social)), F.array().cast("array<string>"))).alias("social_networks"),
        F.size(r["products"]).cast("int").alias("product_count"))


def vendor_summary(prods: DataFrame) -> DataFrame:
    """Per site, vendor (NULL a group) and currency: priced products and their price range."""
    priced = prods.where(F.col("amount").isNotNull())
    return priced.groupBy("website_url", "vendor", "currency").agg(
        F.count(F.lit(1)).alias("products"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"), F.avg(F.col("amount").cast("double")).alias("avg_amount"))


def payment_modes(profile: DataFrame) -> DataFrame:
    """How many sites list each payment mode in their latest completed scrape."""
    return (profile.select("website_url", F.explode("payment_modes").alias("payment_mode"))
            .groupBy("payment_mode").agg(F.count(F.lit(1)).alias("sites")))


def price_check(products_df: DataFrame, limit: float = 0.3) -> DataFrame:
    """Each site's lowest price for a product against what other sites ask.

    Offers with a price, a name and a vendor count. They are of one product when
    name and vendor (trimmed and lower-cased) and currency agree. The market
    price is the median over the other sites, each with its lowest price; a
    ratio of at most ``limit`` is suspicious. Without other sites there is no
    market price, and without a market price above 0 no ratio.

    Prices are ranked among a product's distinct prices, not among its sites, so
    a product that very many sites sell stays small. Leaving one site out moves
    the median by one rank at most.
    """
    product = ["name", "vendor", "currency"]
    offers = products_df.where("amount is not null").select(
        "website_url", *[F.lower(strip_unicode(F.col(c))).alias(c) for c in ("name", "vendor")], "currency", "amount")
    sites = (offers.where("name <> '' and vendor <> ''")
             .groupBy("website_url", *product).agg(F.min("amount").alias("price")))
    prices = sites.groupBy(*product, "price").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*product)
    up_to = F.sum("n").over(whole.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    ranked = prices.select("*", (up_to - F.col("n")).alias("below"), up_to.alias("up_to"),
                           (F.sum("n").over(whole) - 1).alias("others"))
    low, high = F.floor((F.col("others") + 1) / 2), F.floor(F.col("others") / 2) + 1

    def at(rank: Column) -> Column:
        return F.max(F.when((rank > F.col("below")) & (rank <= F.col("up_to")), F.col("price")))

    middle = ranked.groupBy(*product, "others").agg(at(low).alias("low"), at(low + 1).alias("low_next"),
                                                    at(high).alias("high"), at(high + 1).alias("high_next"))
    # A site whose own price ranks at or below a middle one leaves the next in its place.
    own = F.col("price")
    market = (F.when(own <= F.col("low"), F.col("low_next")).otherwise(F.col("low"))
              + F.when(own <= F.col("high"), F.col("high_next")).otherwise(F.col("high"))).cast("double") / 2
    ratio = F.try_divide(own.cast("double"), F.col("market_price"))
    return (sites.join(middle, product)
            .withColumn("market_price", F.when(F.col("others") > 0, market)).withColumn("ratio", ratio)
            .select("website_url", *product, "price", F.col("others").alias("other_sites"), "market_price", "ratio",
                    F.coalesce(F.col("ratio") <= limit, F.lit(False)).alias("suspicious")))


# ---------------------------------------------------------------- page signals

_TAG = re.compile(r"<[^>]*>")
_SENTENCE = re.compile(r"[.!?\r\n]+")
_NEGATION = re.compile(r"\b(?:not|never|don't)\b")
_PERCENT = re.compile(r"(\d+)\s?% off")
_NUMBER = r"\$\s?([0-9][0-9,]*(?:\.[0-9]+)?)"
# The word before an old or a new price, in either order of naming them.
_OLD_FIRST = re.compile(r"(was|now) " + _NUMBER)
_NEW_FIRST = re.compile(r"(only|original price:) " + _NUMBER)

# Phrases of each signal, as they appear in lower-cased page text.
URGENCY = ["hurry", "limited time", "act fast", "offer ends", "expires", "left in stock"]
CRYPTO = ["bitcoin", "crypto", "usdt"]
WIRE = ["wire transfer", "bank transfer"]
NO_REFUND = ["no refunds", "all sales are final", "non-refundable"]
HIDDEN = ["withheld", "hidden", "not disclosed"]


def page_text(raw: str) -> str:
    """Markup removed (script text stays), entities decoded, lower-cased."""
    return html_lib.unescape(_TAG.sub("", raw)).lower()


def _affirmed(sentence: str, start: int) -> bool:
    neg = _NEGATION.search(sentence)
    return neg is None or neg.start() > start


def _says(sentences: list[str], phrases: list[str]) -> bool:
    for s in sentences:
        for p in phrases:
            i = s.find(p)
            if i >= 0 and _affirmed(s, i):
                return True
    return False


def _amount(text: str) -> Decimal:
    return Decimal(text.replace(",", ""))


def _steep(text: str, sentences: list[str], threshold: int) -> bool:
    for s in sentences:
        for m in _PERCENT.finditer(s):
            if int(m.group(1)) >= threshold and _affirmed(s, m.start()):
                return True
    return any(_price_falls(line) for line in text.splitlines())


def _price_falls(line: str) -> bool:
    """Whether any old price of a line is followed by a new one of at most 30 %,
    or any new price by such an old one."""
    highest = lowest = None
    for word, number in _OLD_FIRST.findall(line):
        price = _amount(number)
        if word == "was":
            highest = price if highest is None else max(highest, price)
        elif highest is not None and 10 * price <= 3 * highest:
            return True
    for word, number in _NEW_FIRST.findall(line):
        price = _amount(number)
        if word == "only":
            lowest = price if lowest is None else min(lowest, price)
        elif lowest is not None and 10 * lowest <= 3 * price:
            return True
    return False


def signals(raw: str | None, steep_from: int = 70) -> dict[str, bool | None]:
    """The six warning signs of one page.

    A phrase counts unless its sentence has 'not', 'never' or "don't" before
    it (not applied to the hidden-address test). Price pairs ('was $A ... now
    $B', 'only $B ... original price: $A') count within one line when B is at
    most 30% of A.
    """
    if raw is None:
        return {k: None for k in SIGNALS}
    text = page_text(raw)
    sentences = [s for s in _SENTENCE.split(text) if s]
    return {
        "steep_discount": _steep(text, sentences, steep_from),
        "urgency": _says(sentences, URGENCY),
        "hidden_address": any("address" in s and any(h in s for h in HIDDEN) for s in sentences),
        "crypto_payment": _says(sentences, CRYPTO),
        "wire_payment": _says(sentences, WIRE),
        "no_refund": _says(sentences, NO_REFUND),
    }


SIGNAL_TYPE = T.StructType([T.StructField(k, T.BooleanType()) for k in SIGNALS])


@F.pandas_udf(SIGNAL_TYPE)
def page_signals(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([signals(p) for p in pages], columns=SIGNALS)


def risk_signals(pages: DataFrame) -> DataFrame:
    """Per page: the six warning-sign flags and their count."""
    ship_package(pages.sparkSession)
    flagged = pages.select("page_id", "url", page_signals(F.col("html")).alias("s"))
    score = sum(F.col(f"s.{k}").cast("int") for k in SIGNALS)
    return flagged.select("page_id", "url", *[F.col(f"s.{k}").alias(k) for k in SIGNALS],
                          score.cast("int").alias("score"))


def site_of(url: Column) -> Column:
    """Scheme and host, lower-cased, followed by '/'."""
    base = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    return F.when(base != "", F.concat(F.lower(base), F.lit("/")))


def site_risk(signals_df: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Per shop site: pages, highest score, signals seen, and the latest scrape."""
    per_site = signals_df.select(site_of(F.col("url")).alias("site"), "score", *SIGNALS).groupBy("site").agg(
        F.count(F.lit(1)).alias("pages"), F.max("score").alias("max_score"),
        *[F.max(F.col(k).cast("int")).alias(k) for k in SIGNALS])
    flags = F.array_sort(F.array_compact(F.array(*[F.when(F.col(k) == 1, F.lit(k)) for k in SIGNALS])))
    latest = (scrapes.select(F.lower("website_url").alias("site"), "status", "requested_at", "request_id")
              .groupBy("site").agg(F.max_by("status", F.struct("requested_at", "request_id")).alias("last_status"),
                                   F.lit(True).alias("scraped")))
    return (per_site.where(F.col("site").isNotNull()).join(latest, "site", "left")
            .select("site", "pages", F.col("max_score").cast("int").alias("max_score"), flags.alias("flags"),
                    F.coalesce("scraped", F.lit(False)).alias("scraped"), "last_status"))
