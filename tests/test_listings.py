"""Tests for product extraction from the HTML structure of shop pages. All pages, shops and products are synthetic."""

import json
import random
import re
from decimal import Decimal
from html import escape
from tallyglass.operators.pages import page_product_extraction
from tests.support import write_data_dir, settings, table

PAGES_SCHEMA = "page_id bigint, html string"
HAT = ("Wool hat", "USD", "19.99")
CAP = ("Cap", "USD", "9")
BANNERS = [
    "<div>Get $10 off your first order</div>",
    "<p>Get <b>$10</b> off your first order</p>",
    "<div><h2>Welcome</h2><p>$10</p><p>off your first order</p></div>",
    "<p>Free shipping on orders over <strong>$50</strong></p>",
    "<p>Spend <b>$75</b> and receive a gift</p><div><h2>Welcome</h2><div>$5</div><div>OFF</div></div>",
    "<header><a>Cart</a> <span>$0.00</span></header>",
]
PRODUCT_CARD_CASES = {
    "<h3>Wool hat</h3><p>Warm and soft.</p><p>$19.99</p>": [HAT],
    "<div><h3>Wool hat</h3><div><p>Warm and soft.</p><span>$19.99</span> <a>Add to cart</a></div></div>": [
        HAT
    ],
    "<h1>Shop</h1><h3>Wool hat</h3><p>$19.99 Add to cart</p>": [HAT],
    "<h3>Wool hat</h3><del>$30</del> <ins>$19.99</ins>": [HAT],
    "<h3>Wool hat</h3><span>$30</span> <span>$19.99</span><p><span>You save</span> <span>$10.01</span>": [
        HAT
    ],
    "<h3><b>Wool</b> hat</h3><span><span>$</span><span>19</span><sup>99</sup></span>": [
        HAT
    ],
    "<h3>Dr. Martens boot</h3><p>Rs. 5,999</p>": [("Dr. Martens boot", "INR", "5999")],
    "<h1>Our shop</h1><ul><li><span>Wool hat</span><span>$19.99</span></ul><footer>About us</footer>": [
        HAT
    ],
    "<h1>Shop</h1><h3>Wool hat</h3><p>Warm<p>$19.99<h3>Cap</h3><p>Light<p>$9<h3>Contact</h3>": [
        HAT,
        CAP,
    ],
    "<div><div>big wool hat set</div><div>Ships in 2 days from our store</div><div>$9</div></div>": [
        ("big wool hat set", "USD", "9"),
    ],
    "<h3>Bank 10\xa0000 mAh</h3><p>1\xa0299 €</p>": [
        ("Bank 10 000 mAh", "EUR", "1299")
    ],
    "<ul><li><a><img><span>Sale!</span><h2>Wool hat</h2><div>Rated <b>4.5</b> out of 5</div><span><del><bdi><span>$"
    "</span>30</bdi></del> <span>Original price was: $30.</span><ins><bdi><span>$</span>19.99</bdi></ins><span>Current "
    "price is: $19.99.</span></span></a><a>Select options</a><li><a><h2>Cap</h2><span>$9</span></a></ul>": [
        HAT,
        CAP,
    ],
    "<div><p>Acme</p><h3><a>Wool hat</a></h3><div><span>Regular price</span> <span>$19.99 USD</span></div></div>"
    "<div><p>Bolt</p><h3><a>Cap</a></h3><div><span>Regular price</span> <span>$12.00 USD</span>"
    "<span>Sale price</span> <span>From $9.00 USD</span></div></div>": [HAT, CAP],
    "<div><h3>Wool hat</h3><p>$19.99 – $24.99</p><p>+ $4 shipping</div><div><h3>Cap</h3><p>$9 (25% off)": [
        HAT,
        CAP,
    ],
    "<div><h3>Wool hat</h3><p>$19.99</div><div><h3>Scarf</h3><p>Sold out</div><div><h3>Cap</h3><p>$9</div>": [
        HAT,
        CAP,
    ],
    "<div><h3>Wool hat</h3><div><s>$30</s><p>$19.99</p></div></div><div><h3>Cap</h3><div>$9</div></div>": [
        HAT,
        CAP,
    ],
    "<div><h3>Wool hat</h3><p>$19.99</p><div>or 4 payments of <b>$5.00</b></div></div>"
    * 2: [HAT, HAT],
    "<ul><li><span>Wool hat</span> <span>$19.99</span> <span>soft and warm</span></ul>": [
        HAT
    ],
    "<h3>Certified to</h3><p>ISO 9001</p><h3>Port</h3><p>USB 3.0</p><h3>Cap</h3><p>KES 900": [
        ("Cap", "KES", "900")
    ],
    "<table><thead><tr><th>Item<th>Cost<tbody><tr><th>Wool hat<td>$19.99<tr><th>Cap<td>$9</table>": [
        HAT,
        CAP,
    ],
    "<dl><dt>Wool hat<dd>$19.99<dt>Cap<dd>$9</dl>": [HAT, CAP],
    "<table><tr><th>No.<th>Item<th>Cost<tr><td>A-17<td>Wool hat<td>$19.99<tr><td>B-2<td>Cap<td>$9</table>": [
        HAT,
        CAP,
    ],
    "<ul><li>Wool hat – $19.99<li>Cap: $9 (was $12)</ul>": [HAT, CAP],
    "<div><h3>RTX 4090</h3><p>1.299,00&nbsp;&euro;</p></div><div><h3>Gift card €25</h3><p>25 €</p></div>": [
        ("RTX 4090", "EUR", "1299"),
        ("Gift card €25", "EUR", "25"),
    ],
}
# Product card templates modelled on common e-commerce platforms, rendered once per item in ``PRODUCTS``.
PRODUCTS = [
    ("Wool hat", "19.99"),
    ("Trail Runner 2", "120.00"),
    ("Salt and Pepper Mill for the Table", "8.50"),
]
TEMPLATES = {
    '<div><a><img alt="Photo {no}"></a></div><h3><a title="{name}">{short}</a></h3><p>£{price}<p>In stock': "GBP",
    '<a><img alt="{name}"></a><span>${price}</span>': "USD",
    '<a><img alt="Front view {no}"></a><div><a>{name}</a></div><div>${price}</div>': "USD",
    "<h2><a><span>{name}</span></a></h2><div><span>4.{no} out of 5 stars</span></div><div><a><span>${price}</span>"
    "<span><span>$</span><span>{whole}<span>.</span></span><span>{cents}</span></span></a></div>": "USD",
    "<h3>{name}</h3><p>${price}</p><p>$0.4{no} / oz</p>": "USD",
    "<h3>{name}</h3><p>${price} ($0.4{no}/100g)</p>": "USD",
    "<h3>{name}</h3><p>${price}/month</p>": "USD",
    "<h3>{name}</h3><p>${price}</p><p>or <b>$1.2{no}</b>/mo</p>": "USD",
    "<h3>{name}</h3><p>${price}</p><p>As low as $1.2{no}/month</p>": "USD",
    "<a>{name}</a><div>Brand New</div><div>${price}</div><div><span>$4.9{no}</span> <span>shipping</span></div>": "USD",
    "<h3>{name}</h3><p>${price}</p><p>Compare at ${old}</p>": "USD",
    "<h3>{name}</h3><p><span>₹{price}</span> <span>M.R.P:</span> <span>₹{old}</span> <span>(3{no}% off)</span>": "INR",
    "<h4><a>{name}</a></h4><p>A fine thing that you will like.</p><p>${price} <span>Ex Tax: $1.0{no}</span>": "USD",
    "<a><h3>{name}</h3><div>{comma} €</div><div><span>Pfand</span> <span>0,2{no} €</span></div></a>": "EUR",
    "<a>{name}</a><div>ab {comma} €</div><div>inkl. MwSt., zzgl. Versand</div>": "EUR",
    "<h3>{name}</h3><p><i>À partir de</i> <b>{comma} €</b></p>": "EUR",
    "<h3>{name}</h3><div>Starting at CA${price}</div>": "CAD",
    "<a>{name}</a><div>£{price} inc VAT</div>": "GBP",
    "<h3>{name}</h3><div>{comma} zł</div>": "PLN",
    "<h3>{name}</h3><div>US ${price}</div>": "USD",
    "<h3>{name}</h3><p>{comma} kr</p>": "kr",
    "<h3>{name}</h3><p>£{price} + VAT</p>": "GBP",
    "<h3>{name}</h3><p>{comma} € TTC</p>": "EUR",
    "<h3>{name}</h3><p>${price} (tax included)</p>": "USD",
    "<div><a>Range {no}</a></div><h3><a>{name}</a></h3><span>${price}</span>": "USD",
    "<svg><text>Like</text></svg><div>{name}</div><div>${price}</div>": "USD",
    "<h3>{name}</h3><div>${old} ${price}</div>": "USD",
    "<h3>{name}</h3><div>Was ${old}, now ${price}</div>": "USD",
    "<b><a>{name}</a></b><div><span><span>Special Price</span><span>${price}</span></span>"
    "<span><span>Regular Price</span><span>${old}</span></span></div>": "USD",
}
FILTERS = [
    "<aside><h3>Budget</h3><ul><li><a>Under $25</a><li><a>$25 to $50</a><li><a>$50 - $100</a><li><a>$100+</ul></aside>",
    "<form><h4>Filter by price</h4><label><input>$0 - $25</label><label><input>$25 - $50</label></form>",
]


def with_decimal_prices(products):
    return [(name, currency, Decimal(price)) for name, currency, price in products]


def filled(template, index, name, price):
    whole, cents = price.split(".")
    short_name = name if len(name) < 12 else f"{name[:9]}..."
    amounts = {
        "price": price,
        "whole": whole,
        "cents": cents,
        "comma": f"{whole},{cents}",
        "old": Decimal(price) + 10,
    }
    return f"<div>{template.format(no=index, name=name, short=short_name, **amounts)}</div>"


def generate_listing_page(rng):
    """Return the HTML of a listing page with a random layout, and its expected products."""
    outer_tag, item_tag, cell_tag = rng.choice(
        ["div div div", "ul li span", "table tr td", "p a span"]
    ).split()
    name_tag = rng.choice(
        ["h2", "h4", "a", "b", "span"] if outer_tag != "p" else ["span"]
    )
    order = rng.choice(
        [
            "name about price",
            "name price about",
            "price name about",
            "name vendor about price",
        ]
    )
    wrapper_depth = rng.randrange(3) * (cell_tag == "div")
    products = []
    cards = ""

    def wrap(tag, content):
        return f'<{tag} class="{rng.choice(["price", "name", "x1", "old"])}">{content}</{tag}>'

    for i in range(rng.choice([1, 2, 3, 9])):
        brand = rng.choice(["Dr. Oak", "A&B", "ÉTÉ", "<Zed>", "3M"])
        name = f"{brand} {rng.choice(['boot', 'LAMP'])} {i % 4}"
        amount = Decimal(rng.randrange(100, 900_000)) / 100
        symbol, currency = rng.choice(
            [("$", "USD"), ("Rs. ", "INR"), ("ZAR ", "ZAR"), ("XTS ", "XTS")]
        )
        old_price = rng.choice(
            [
                "",
                "<del>$9,999</del> ",
                '<span style="text-decoration: line-through">$1</span>',
            ]
        )
        parts = {
            "name": wrap(cell_tag, wrap(name_tag, escape(name))),
            "vendor": wrap(cell_tag, "Acme"),
            "about": rng.choice(
                [
                    "",
                    wrap(
                        cell_tag,
                        f"Made by hand in {i + 2} days, and it lasts for years.",
                    ),
                ]
            ),
            "price": wrap(cell_tag, f"{old_price}{symbol}{amount:,.2f}"),
        }
        content = "".join(parts[part] for part in order.split()) + wrap(
            cell_tag, rng.choice(["Add to cart", "Sale!"])
        )
        cards += wrap(
            item_tag, "<div>" * wrapper_depth + content + "</div>" * wrapper_depth
        )
        products.append((name, currency, amount))
    menu = "<div><a>Home</a> <a>All products</a></div>"
    return (
        f"{menu}{rng.choice(BANNERS)}<h1>Our range</h1>{wrap(outer_tag, cards)}<p>Contact us</p>",
        products,
    )


def test_page_product_extraction_deduplicates_products(spark, tmp_path):
    cases = {
        BANNERS[0] + card: dict.fromkeys(products)
        for card, products in PRODUCT_CARD_CASES.items()
    }
    cases |= {
        BANNERS[0]: [],
        "<p>Dr. Martens boot Rs. 5,999, Cap $9": [
            ("Dr. Martens boot", "INR", "5999"),
            CAP,
        ],
    }
    input_dir = write_data_dir(
        tmp_path, pages=(f"{PAGES_SCHEMA}, url string", enumerate(cases))
    )
    results = sorted(page_product_extraction(spark, input_dir).collect())
    assert [list(zip(row.product_names, row.product_prices)) for row in results] == [
        [
            (name, f"{currency} {price:.2f}")
            for name, currency, price in with_decimal_prices(products)
        ]
        for products in cases.values()
    ]
