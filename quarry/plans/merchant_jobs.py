"""Merchant jobs over page scrape envelopes (``scrape_results``) and stored
shop pages (``merchant_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import merchant
from quarry.session import new_run_dir
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table

SCRAPES = "scrape_results"
PAGES = "merchant_pages"


def scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrape results read with their nested schema declared, not inferred."""
    return read_table(spark, tables_dir, SCRAPES, schema=merchant.SCRAPE_SCHEMA)


def merchant_products(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Distinct products per site with parsed prices, written as a table."""
    return replace_table(merchant.products(scrapes(spark, tables_dir)),
                         target or f"{new_run_dir(spark, 'merchant_products')}/products")


def merchant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scraped site from its latest (completed) scrapes."""
    return merchant.profiles(scrapes(spark, tables_dir))


def merchant_vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced products and their price range per site, vendor and currency."""
    return merchant.vendor_summary(merchant.products(scrapes(spark, tables_dir)))


def merchant_payment_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites offering each payment mode in their latest completed scrape."""
    return merchant.payment_modes(merchant.profiles(scrapes(spark, tables_dir)))


def merchant_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that sell a product far below the price that other sites ask."""
    return merchant.price_check(merchant.products(scrapes(spark, tables_dir)))


def merchant_risk_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud warning signs per stored shop page."""
    return merchant.risk_signals(read_table(spark, tables_dir, PAGES).select("page_id", "url", "html"))


def merchant_site_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page warning signs per shop site, with the site's latest scrape status."""
    return merchant.site_risk(merchant_risk_signals(spark, tables_dir), scrapes(spark, tables_dir))
