"""Tests for web page parsing and extraction. The hand-written pages are synthetic."""

import re
from html.parser import HTMLParser
from urllib.parse import urlsplit

from pyspark.sql.functions import length

from tallyglass.operators.pages import (
    page_fields,
    page_product_extraction,
    shop_page_extraction,
)
from tests.support import assert_rows_equal, write_data_dir, read_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHOP_HTML = """<head><title>Hat $1</title></head><ul><li><b>Wool
hat</b> now &euro;1,200.5 (was €1,500)<li>Cap: USD 9</ul><p>Free delivery over $50. Refunds within 30 days.
<p>We take VISA and bank transfers. No PayPal.
<a href="/contact-us">Write</a><a href="https://www.instagram.com/x">i</a>"""


class ReferencePageParser(HTMLParser):
    """Reference implementation that extracts page fields with the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.open = set()
        self.title = ""
        self.text = ""
        self.links = set()
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open.add(tag)
        self.text += " "
        if tag == "a" and dict(attrs).get("href") is not None:
            self.links.add(dict(attrs)["href"])

    def handle_endtag(self, tag):
        self.open.discard(tag)
        self.text += " "

    def handle_comment(self, data):
        self.text += " "

    def handle_data(self, data):
        if "title" in self.open:
            self.title += data
        if not self.open & {"head", "script", "style"}:
            self.text += data


def test_page_fields_match_reference_parser(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        parsed = ReferencePageParser(page["html"])
        title, text = (
            " ".join(raw_text.split()) or None
            for raw_text in (parsed.title, parsed.text)
        )
        emails = {
            email.lower()
            for email in re.findall(
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", text or ""
            )
        }
        expected.append(
            (
                page["page_id"],
                urlsplit(page["url"] or "").hostname,
                title,
                text,
                sorted(parsed.links),
                sorted(emails),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(page_fields(spark, data_dir), expected)


def test_page_fields_handles_markup_edge_cases(spark, tmp_path):
    cases = {
        None: (None, None, [], []),
        "<HEAD><Title> a&amp;amp;\xa0b </TITLE><BODY>x<!-- <a href=no> -->y<title>2</title>": (
            "a&amp; b",
            "x y 2",
            [],
            [],
        ),
        "<head><meta x><title>t</title><p>1 < 2<script>'</p><a href=no>'</script >z<style>open": (
            "t",
            "1 < 2 z",
            [],
            [],
        ),
        """<header>h</header><a title="a>b href=no" HREF='?a&amp;b&reg=1'>l""": (
            None,
            "h l",
            ["?a&b&reg=1"],
            [],
        ),
        '<a href=""><a href=/x><a name=x><abbr href=no>': (None, None, ["", "/x"], []),
        '<img alt="<!--">Me@X.org, me@x.org+b@y.de a@b <!-- open': (
            None,
            "Me@X.org, me@x.org+b@y.de a@b",
            [],
            ["+b@y.de", "me@x.org"],
        ),
        "&lt;b&gt; &#65;<i>&am</i>p;": (None, "<b> A &am p;", [], []),
    }
    input_dir = write_data_dir(
        tmp_path,
        pages=(PAGES_SCHEMA, [(i, None, html) for i, html in enumerate(cases)]),
    )
    result_df = page_fields(spark, input_dir).drop("host")
    assert_rows_equal(
        result_df, [(i, *fields) for i, fields in enumerate(cases.values())]
    )


def test_page_fields_extracts_host_from_url(spark, tmp_path):
    hosts = {
        "HTTPS://me:x@A_b.Example:80/p q": "a_b.example",
        "//x?y@z": "x",
        "http://[::1]:8/": "::1",
        "mailto:a@b.c": None,
        "x/y": None,
    }
    result_df = page_fields(
        spark, write_data_dir(tmp_path, pages=(PAGES_SCHEMA, list(enumerate(hosts))))
    ).select("page_id", "host")
    assert_rows_equal(result_df, list(enumerate(hosts.values())))


def test_large_malformed_pages_are_parsed_without_truncation(spark, tmp_path):
    pages = [
        "<a " + "x=1 " * 100_000 + "href=end>",
        "<" * 300_000,
        "a" * 300_000 + "@",
        "<title>" * 50_000 + "<head>" * 50_000,
    ]
    input_dir = write_data_dir(
        tmp_path,
        pages=(PAGES_SCHEMA, [(i, None, html) for i, html in enumerate(pages)]),
    )
    result_df = page_fields(spark, input_dir)
    assert_rows_equal(
        result_df.select("page_id", length("visible_text"), "links"),
        [
            (0, None, ["end"]),
            (1, 300_000, []),
            (2, 300_001, []),
            (3, None, []),
        ],
    )


def test_extraction_returns_fields_requested_by_prompt(spark, tmp_path):
    def extract_fields(prompt, html):
        input_dir = write_data_dir(tmp_path, pages=(PAGES_SCHEMA, [(1, None, html)]))
        return page_product_extraction(spark, input_dir, prompt=prompt).first()[2:]

    assert extract_fields("", SHOP_HTML) == (
        ["Wool hat", "Cap"],
        [None, None],
        ["EUR 1200.50", "USD 9.00"],
        "Refunds within 30 days.",
        ["Visa", "bank transfer"],
        "/contact-us",
        None,
        "https://www.instagram.com/x",
    )
    assert extract_fields("How can I pay?", SHOP_HTML) == (
        None,
        None,
        None,
        None,
        ["Visa", "bank transfer"],
        None,
        None,
        None,
    )
    assert extract_fields("All goods", None) == (
        [],
        [],
        [],
        None,
        None,
        None,
        None,
        None,
    )


def test_extracts_products_and_payment_modes_from_typical_pages(spark, tmp_path):
    product_cases = {
        "<h3>Wool hat</h3> <p>$19.99</p>": [("Wool hat", None, "USD 19.99")],
        "<h3>Runner</h3><p>by Acme Co</p><p>Was $30</p><p>Now $20</p>": [
            ("Runner", "Acme Co", "USD 20.00")
        ],
        "Hat $10, Cap $9, Scarf $12": [
            ("Hat", None, "USD 10.00"),
            ("Cap", None, "USD 9.00"),
            ("Scarf", None, "USD 12.00"),
        ],
        "Coat €1.299,00<br>Hat 19,99 €": [
            ("Coat", None, "EUR 1299.00"),
            ("Hat", None, "EUR 19.99"),
        ],
        "Screen 24 INR 1,20,000<br>Odd $1,2.345": [
            ("Screen 24", None, "INR 120000.00"),
            ("Odd", None, None),
        ],
        "Lamp, ask us (Original Price: $211)<br>Please ask us": [("Lamp", None, None)],
    }
    payment_cases = {
        "No fees when you pay with Visa or PayPal": ["Visa", "PayPal"],
        "We accept JCB, Discover, RuPay and Paytm": [
            "JCB",
            "Discover",
            "RuPay",
            "Paytm",
        ],
        "We don't accept PayPal or Bitcoin, only debit cards. Visa is not accepted.": [
            "debit card"
        ],
    }
    pages = [(i, None, html) for i, html in enumerate([*product_cases, *payment_cases])]
    results = sorted(
        page_product_extraction(
            spark, write_data_dir(tmp_path, pages=(PAGES_SCHEMA, pages))
        ).collect()
    )
    extracted_products = [
        list(zip(row.product_names, row.product_vendors, row.product_prices))
        for row in results
    ]
    assert extracted_products == [*product_cases.values(), *[[]] * len(payment_cases)]
    assert [row.payment_modes for row in results[len(product_cases) :]] == list(
        payment_cases.values()
    )


def test_extraction_finds_exactly_the_listed_products_on_home_pages(spark, data_dir):
    patterns = (
        r"- \*\*(.+)\*\* now \$([\d,]+)",
        r"\* (.+?): \$([\d,]+\.\d\d)",
        r"- Save .*?! (.+) at \$([\d,.]+)",
        r"- (.+) for \$([\d,.]+)",
        r"- (.+ sampler) \$(\d+)",
        r"- (.+), ask us ()",
    )

    def parse_products(page_text):
        matches = [
            next(filter(None, (re.match(pattern, line) for pattern in patterns)), None)
            for line in page_text.split("\n")
        ]
        return {
            (
                match[1],
                f"USD {float(match[2].replace(',', '')):.2f}" if match[2] else None,
            )
            for match in matches
            if match
        }

    scrapes = read_rows(data_dir, "scrapes")
    expected = {
        row["request_id"]: parse_products(row["page_text"])
        for row in scrapes
        if row["page_text"] is not None
    }
    results = shop_page_extraction(spark, data_dir).collect()
    assert sum(map(len, expected.values())) > 300
    assert {
        row.request_id: set(zip(row.product_names, row.product_prices))
        for row in results
    } == expected


def test_extraction_returns_one_row_per_page(spark, data_dir):
    results = page_product_extraction(spark, data_dir).collect()
    assert len(results) == len(read_rows(data_dir, "pages"))
    assert any(row.contact_page for row in results)
