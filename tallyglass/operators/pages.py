"""Extract text, links, products and terms of sale from crawled web pages.

Markup is parsed with regular expressions in the JVM. The patterns never backtrack into a tag, and an
unclosed construct consumes the rest of the page, so they run in linear time even on malformed HTML. Only
character references are decoded in Python. Products come from the page structure where available
(see ``listings``). All other extraction is rule-based and only recognizes common phrasings.
"""

import html

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrow_udf,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

from tallyglass.functions.prices import (
    CURRENCY,
    FORMER_PRICE,
    LEAD_IN,
    PRICE,
    REDUCTION,
    amount_of,
    currency_of,
)
from tallyglass.functions.text import WHITESPACE, normalise_whitespace
from tallyglass.operators.listings import product_records
from tallyglass.operators.merchants import NO_POLICY
from tallyglass.plans.skew import repartition_if_small

TAG_NAME_END = r"(?![^\s/>])"
ATTRIBUTE = r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
TAG_END = rf"(?:{ATTRIBUTE})*+[\s/]*+(?:>|\z)"
TAG = rf"<(?:/?[a-z][^\s/>]*+{TAG_END}|[!?/][^>]*+(?:>|\z))"
BLOCK_TAG = (
    r"(?i)(?=</?(?:p|div|li|tr|br|h[1-6]|ul|ol|table|section|article|footer|nav)\b)"
)

# Capture everything before the next comment, script or style as group 1, then match that invisible element.
COMMENT = r"<!(?=--).*?(?:-->|\z)"
SCRIPT_OR_STYLE = rf"<(script|style){TAG_NAME_END}.*?(?:</\2{TAG_NAME_END}[^>]*+>?|\z)"
INVISIBLE_MARKUP = rf"(?is)\G((?:[^<]++|(?!<!--|<(?:script|style){TAG_NAME_END})(?:{TAG}|<))*+)(?:{COMMENT}|{SCRIPT_OR_STYLE})"

HEAD_END = rf"(?:</head|<body){TAG_NAME_END}"
TITLE = rf"<title{TAG_NAME_END}{TAG_END}(.*?)(?:</title{TAG_NAME_END}[^>]*+>?|(?={HEAD_END})|\z)"
# If there is no </head> or <body> tag, the head ends after its metadata elements.
METADATA = rf"(?:\s++|{TITLE}|<(?:meta|link|base|head){TAG_NAME_END}{TAG_END})*+"
HEAD = rf"(?is)\A(.*?)<head{TAG_NAME_END}{TAG_END}(?:.*?(?={HEAD_END})|{METADATA})"

HREF = r"[\s/]*+href\s*+=\s*+"
LINK = rf"""<a{TAG_NAME_END}(?:(?!{HREF}){ATTRIBUTE})*+{HREF}("[^"]*+"|'[^']*+'|[^\s>]++){TAG_END}"""
MARKDOWN_LINK = r"https?://[^\s)>\]]+|(?<=\]\()[^\s)]+"
HOST = (
    r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?\[?((?<=\[)[^\]/?#]*|[^:/?#]*)"
)
# The second alternative consumes non-address tokens, which would otherwise be retried from every character.
EMAIL = r"([A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,})|[A-Za-z0-9._%+-]++"

FULL_PROMPT = "List the products, the refund policy, the ways to pay and the contacts."
# Prompt keywords that select each output section. A prompt that matches none selects all sections.
PROMPT_KEYWORDS = {
    "products": "product|goods|item|price|sell|sold|offer|range",
    "policy": "refund|return|policy|terms",
    "payment": "pay|terms",
    "contacts": "contact|social|reach|mail",
}
SENTENCE_END = r"\n|(?<=[.!?])(?<!\b(?:Dr|Mr|Mrs|Ms|St|No|Rs|Jr|Mt|Vol)\.) "
# Former prices are replaced with this placeholder so that the text is still recognized as a product.
PRICE_MARKER = "¤"
NO_PRICE = rf"(?i:ask us|sold out|out of stock)? ?{PRICE_MARKER}|(?i:price on request|call for price)"
OFFER = rf"\G(.*?)(?:(?: ?{PRICE_MARKER}[ ,]{{0,3}})?{LEAD_IN}({PRICE})|{NO_PRICE})"
VENDOR = r"\A(.+?)[ ,(|–-]{0,3}\b(?:by|(?i:brand|vendor):) (\p{Lu}[^,()]{0,60})\)?\z"
NOT_A_PRODUCT = r"(?i)\A(?:save|shipping|postage|delivery|total|subtotal)\b|\b(?:over|above|under)\z"
POLICY = r"(?i)\b(?:refund|returns?\b|exchange|repay|money.back|sales are final|send it back)"
PAYMENT_MODES = (
    "American Express",
    "Apple Pay",
    "bank transfer",
    "Bitcoin",
    "cash on delivery",
    "credit card",
    "crypto",
    "debit card",
    "gift card",
    "Google Pay",
    "Mastercard",
    "PayPal",
    "UPI",
    "Visa",
    "wire transfer",
)
KNOWN_MODE = rf"(?i:\b(?:{'|'.join(PAYMENT_MODES)})(?:s|currency)?\b)"
# Within a list of payment modes, any capitalised name counts as a mode.
LISTED_MODE = (
    rf"(?:{KNOWN_MODE}|\p{{Lu}}[\p{{L}}0-9]*+(?: \p{{Lu}}[\p{{L}}0-9]*+){{0,2}})"
)
LIST_SEPARATOR = r"(?:,? (?:and|or|nor|&) |, | ?/ ?)"
MODE_LIST = rf"{LISTED_MODE}(?:{LIST_SEPARATOR}{LISTED_MODE})*+"
ACCEPTED_MODES_PREFIX = r"(?i:(?<=we accept |we accept: |accepts |we take |pay with |pay by |pay via |payment methods: ))"
# A negation applies only to the payment modes that it lists.
NEGATED_MODES = (
    r"(?i:(?:\b(?:no|not|cannot|never|except|neither)|n't)(?: longer)?(?: accept| take| pay with| pay by)?)"
    rf" {MODE_LIST}"
    rf"|{KNOWN_MODE}(?:{LIST_SEPARATOR}{KNOWN_MODE}){{0,20}} (?i:(?:is|are) (?:not|no longer)|not accepted)"
)
CHARACTER_REFERENCE = r"&#?[A-Za-z0-9]++;?"


@arrow_udf(ArrayType(StringType()))
def decode_references(lists: pa.Array) -> pa.Array:
    return pa.array(
        [list(map(html.unescape, values or ())) for values in lists.to_pylist()],
        pa.list_(pa.string()),
    )


def decode_text(text: Column) -> Column:
    """Decode HTML character references in the text. Only the references themselves are sent to Python."""
    decoded = decode_references(regexp_extract_all(text, lit(CHARACTER_REFERENCE), 0))
    segments = zip_with(
        split(text, CHARACTER_REFERENCE),
        decoded,
        lambda segment, char: concat_ws("", segment, char),
    )
    return array_join(segments, "")


def extract_links(markup: Column) -> Column:
    """Return the sorted, distinct link targets. Character references are decoded; relative URLs are not resolved."""
    raw_hrefs = array_remove(
        regexp_extract_all(markup, lit(f"(?i)[^<]++|{LINK}|{TAG}"), 1), ""
    )
    unquoted = transform(
        raw_hrefs, lambda href: regexp_replace(href, r"""(?s)\A(["'])(.*)\1\z""", "$2")
    )
    plain, escaped = (
        F.filter(unquoted, lambda link: link.contains("&") == has_ampersand)
        for has_ampersand in (False, True)
    )
    # As in a browser, a query parameter such as "&region=" must not be decoded as the entity "&reg".
    decoded = decode_references(
        transform(escaped, lambda link: regexp_replace(link, r"&(?=\w+=)", "&amp;"))
    )
    return sort_array(array_union(coalesce(plain, array()), decoded))


def extract_emails(text: Column) -> Column:
    """Return the distinct email addresses in plain text, lowercased and sorted."""
    matches = array_remove(regexp_extract_all(text, lit(EMAIL), 1), "")
    lowercased = when(
        text.contains("@"), transform(matches, lambda address: lower(address))
    ).otherwise(array())
    return sort_array(array_distinct(lowercased))


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, title, visible text, links and email addresses from each crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")

    title = regexp_extract("markup", f"(?is){TITLE}", 1)
    body = regexp_replace("markup", HEAD, "$1 ")
    return (
        repartition_if_small(pages.select("page_id", "url", "html"))
        .withColumn("markup", regexp_replace("html", INVISIBLE_MARKUP, "$1 "))
        .withColumn("title", regexp_replace(title, f"(?i){TAG}", " "))
        .withColumn("text", regexp_replace(body, f"(?i){TAG}", " "))
        .select(
            "page_id",
            nullif(lower(regexp_extract("url", HOST, 1)), lit("")).alias("host"),
            normalise_whitespace(decode_text(col("title"))).alias("title"),
            normalise_whitespace(decode_text(col("text"))).alias("visible_text"),
            extract_links(col("markup")).alias("links"),
        )
        .withColumn("emails", extract_emails(col("visible_text")))
    )


def extract_shop_facts(pages: DataFrame) -> DataFrame:
    """Replace each page's ``prompt``, plain ``text`` and ``links`` with extracted fields; unrequested fields are null.

    ``listed`` holds the products found in the page structure. If it is null, products are parsed from the text.
    """
    keyword_matches = {
        section: col("prompt").rlike(rf"(?i)\b(?:{keywords})").eqNullSafe(True)
        for section, keywords in PROMPT_KEYWORDS.items()
    }
    is_requested = {
        section: matched | ~greatest(*keyword_matches.values())
        for section, matched in keyword_matches.items()
    }

    def parse_offer(offer: Column) -> Column:
        """Parse an offer into name, optional trailing vendor and price. The price is null unless the full amount parses."""
        label, price = (regexp_extract(offer, OFFER, group) for group in (1, 2))
        label = coalesce(
            normalise_whitespace(btrim(label, lit(WHITESPACE + "-–—:>|(•,;"))), lit("")
        )
        label = regexp_replace(label, r"\A(?:\) ?|(?:and|or) )", "")
        return struct(
            regexp_replace(label, VENDOR, "$1").alias("name"),
            nullif(regexp_extract(label, VENDOR, 2), lit("")).alias("vendor"),
            concat(currency_of(price), lit(" "), amount_of(price)).alias("price"),
        )

    # Treat a line that starts with a price as a continuation of the previous block.
    normalised_text = regexp_replace(
        regexp_replace("text", r"[^\S\n]+", " "), r" ?\n\s*", "\n"
    )
    masked_text = regexp_replace(
        regexp_replace(normalised_text, f"{PRICE_MARKER}|{PRICE} {REDUCTION}", ""),
        FORMER_PRICE,
        PRICE_MARKER,
    )
    continuation_pattern = rf"{PRICE_MARKER}|{LEAD_IN}{PRICE} ?(?:{PRICE_MARKER}|\n|\z)|(?:by|(?i:brand|vendor):) "
    merged_text = regexp_replace(masked_text, rf"\n(?={continuation_pattern})", " ")
    price_sentences = F.filter(
        split(merged_text, SENTENCE_END),
        lambda sentence: sentence.rlike(f"{CURRENCY}|{NO_PRICE}"),
    )
    offers = flatten(
        transform(
            price_sentences,
            lambda sentence: regexp_extract_all(sentence, lit(OFFER), 0),
        )
    )
    products = F.filter(
        transform(offers, parse_offer),
        lambda offer: offer["name"].rlike(r"\p{L}")
        & ~offer["name"].rlike(NOT_A_PRODUCT),
    )

    policy = normalise_whitespace(
        array_join(F.filter("sentences", lambda sentence: sentence.rlike(POLICY)), " ")
    )

    def normalise_payment_mode(mode: Column) -> Column:
        canonical_names = map_from_arrays(
            lit([name.lower() for name in PAYMENT_MODES]), lit(list(PAYMENT_MODES))
        )
        singular = regexp_replace(lower(mode), r"(?:s|currency)\z", "")
        return coalesce(canonical_names[lower(mode)], canonical_names[singular], mode)

    mode_lists = regexp_extract_all(
        normalised_text,
        lit(rf"{NEGATED_MODES}|({ACCEPTED_MODES_PREFIX}{MODE_LIST}|{KNOWN_MODE})"),
        1,
    )
    raw_modes = array_remove(
        flatten(
            transform(mode_lists, lambda mode_list: split(mode_list, LIST_SEPARATOR))
        ),
        "",
    )
    payment_modes = array_distinct(transform(raw_modes, normalise_payment_mode))

    def find_first_link(pattern: str) -> Column:
        return get(F.filter("links", lambda link: link.rlike(f"(?i){pattern}")), 0)

    contact_link = coalesce(
        find_first_link("contact|^mailto:"),
        concat(lit("mailto:"), get(extract_emails(col("text")), 0)),
    )
    return (
        pages.fillna("", ["text"])
        .withColumn("sentences", split("text", SENTENCE_END))
        .withColumn(
            "products",
            when(
                is_requested["products"], array_distinct(coalesce("listed", products))
            ),
        )
        .select(
            *pages.drop("prompt", "text", "links", "listed").columns,
            col("products.name").alias("product_names"),
            col("products.vendor").alias("product_vendors"),
            col("products.price").alias("product_prices"),
            when(is_requested["policy"], coalesce(policy, lit(NO_POLICY))).alias(
                "refund_policy"
            ),
            when(is_requested["payment"], payment_modes).alias("payment_modes"),
            when(is_requested["contacts"], contact_link).alias("contact_page"),
            when(
                is_requested["contacts"], find_first_link(r"//(?:\w+\.)?facebook\.com/")
            ).alias("facebook"),
            when(
                is_requested["contacts"],
                find_first_link(r"//(?:\w+\.)?instagram\.com/"),
            ).alias("instagram"),
        )
    )


def page_product_extraction(
    spark: SparkSession, data_dir: str, *, prompt: str = FULL_PROMPT
) -> DataFrame:
    """Extract the products, refund policy, payment modes and contacts requested by ``prompt`` from each HTML page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")

    # Each block-level element becomes one line of text.
    body = regexp_replace(regexp_replace("markup", BLOCK_TAG, "\n"), HEAD, "$1 ")
    page_texts = (
        repartition_if_small(pages.select("page_id", "url", "html"))
        .withColumn(
            "markup",
            regexp_replace(
                regexp_replace("html", INVISIBLE_MARKUP, "$1 "), r"[\r\n]", " "
            ),
        )
        .withColumn("text", regexp_replace(body, f"(?i){TAG}", " "))
        .select(
            "page_id",
            "url",
            lit(prompt).alias("prompt"),
            decode_text(col("text")).alias("text"),
            extract_links(col("markup")).alias("links"),
        )
    )
    offer = struct("name", "vendor", concat_ws(" ", "currency", "price").alias("price"))
    # Pages with only line-based records fall back to sentence parsing, which can find several products per line.
    listings = (
        product_records(pages)
        .groupBy("page_id")
        .agg(
            sort_array(collect_list(struct("place", offer.alias("offer"))))[
                "offer"
            ].alias("listed"),
            bool_and(col("method") == "line").alias("is_prose"),
        )
        .filter(~col("is_prose"))
    )
    return extract_shop_facts(
        page_texts.join(listings.drop("is_prose"), "page_id", "left")
    )


def shop_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields requested by each crawl's prompt from the shop's home page, stored as Markdown."""
    scrapes = spark.read.parquet(f"{data_dir}/scrapes.parquet").filter(
        col("page_text").isNotNull()
    )
    page_texts = repartition_if_small(
        scrapes.select("request_id", "website_url", "user_prompt", "page_text")
    ).select(
        "request_id",
        "website_url",
        col("user_prompt").alias("prompt"),
        regexp_replace("page_text", "[*#`]", "").alias("text"),
        regexp_extract_all("page_text", lit(MARKDOWN_LINK), 0).alias("links"),
        lit(None).alias("listed"),
    )
    # Deduplicate after extraction to avoid shuffling the full page text.
    return extract_shop_facts(page_texts).distinct()
