import pytest

from quarry.operators import merchant


@pytest.mark.parametrize("price,currency,amount", [
    ("INR 5,999", "INR", "5999.00"), ("Rs. 1,299", "Rs.", "1299.00"), ("USD 74.99", "USD", "74.99"),
    (" USD 1.005 ", "USD", "1.01"), ("N/A", None, None), ("", None, None), (None, None, None),
    ("INR 1,999 INR 2,999", None, None), ("1,299", None, None)])
def test_price_parsing(spark, price, currency, amount):
    schema = merchant.SCRAPE_SCHEMA
    row = ("r1", "completed", "https://a.test/", "p", None, None,
           ([("Shoe", "V", price), ("Shoe", "V", price)], None, None, None))
    got = merchant.products(spark.createDataFrame([row], schema)).collect()
    assert len(got) == 1 and got[0].occurrences == 2
    assert got[0].currency == currency
    assert (None if got[0].amount is None else str(got[0].amount)) == amount


def test_profile_latest_completed(spark):
    schema = merchant.SCRAPE_SCHEMA
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [("a", "completed", "https://s.test/", "p", "", t, ([("x", None, "INR 1")], "ok", ["UPI", None, "UPI", "Bitcoin"], ("c", None))),
            ("b", "failed", "https://s.test/", "p", "err", t + dt.timedelta(days=1), None),
            ("c", "pending", "https://t.test/", "p", None, t, None)]
    prof = {r.website_url: r for r in merchant.profiles(spark.createDataFrame(rows, schema)).collect()}
    s = prof["https://s.test/"]
    assert (s.requests, s.last_status, s.payment_modes, s.social_networks, s.product_count) == (
        2, "failed", ["Bitcoin", "UPI"], [], 1)
    assert prof["https://t.test/"].payment_modes is None and prof["https://t.test/"].social_networks is None


# Made-up shop page snippets, each exercising one rule.
@pytest.mark.parametrize("page,flag,expected", [
    ("<p>Mega sale: 75% off everything</p>", "steep_discount", True),
    ("<p>Only 60 % off today</p>", "steep_discount", False),
    ("<li>Runner: was $1,000, now $299</li>", "steep_discount", True),
    ("<li>Runner: was $100, now $31</li>", "steep_discount", False),
    ("<td>Two-person tent, only $52 this week; original price: $640</td>", "steep_discount", True),
    ("was $100 now $90, today now $20", "steep_discount", True),
    ("was $20, was $100, now $30", "steep_discount", True),
    ("now $20 was $100", "steep_discount", False),
    ("only $90, only $20, original price: $100", "steep_discount", True),
    ("<p>was $100</p>\n<p>now $20</p>", "steep_discount", False),
    ("<b>HURRY</b>, offer ends soon", "urgency", True),
    ("We accept Bitcoin &amp; USDT", "crypto_payment", True),
    ("We never accept bitcoin.", "crypto_payment", False),
    ("Bitcoin? We do not take it", "crypto_payment", True),
    ("We don&#39;t want a wire transfer", "wire_payment", False),
    ("Address withheld for privacy", "hidden_address", True),
    ("Our address is not disclosed", "hidden_address", True),
    ("All sales are final.", "no_refund", True),
    ("We do not offer non-refundable deals", "no_refund", False),
    ("<script>var note = 'limited time';</script>", "urgency", True),
])
def test_page_signals(page, flag, expected):
    assert merchant.signals(page)[flag] is expected


def test_site_risk(spark):
    pages = spark.createDataFrame([
        (1, "HTTPS://Shop.Test/products/1", "75% off! Pay by bitcoin"),
        (2, "https://shop.test/about", "nothing here"),
        (3, "https://other.test", "hurry")], "page_id bigint, url string, html string")
    import datetime as dt
    scrapes = spark.createDataFrame(
        [("r", "completed", "https://shop.test/", "p", None, dt.datetime(2026, 1, 1), None)], merchant.SCRAPE_SCHEMA)
    rows = {r.site: r for r in merchant.site_risk(merchant.risk_signals(pages), scrapes).collect()}
    shop = rows["https://shop.test/"]
    assert (shop.pages, shop.max_score, shop.flags, shop.scraped, shop.last_status) == (
        2, 2, ["crypto_payment", "steep_discount"], True, "completed")
    assert rows["https://other.test/"].scraped is False
