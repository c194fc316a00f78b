"""Tests for web archives and article extraction. The hand-written pages are synthetic."""

import gzip
import hashlib
import html
import json
import random
import re
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tallyglass.llm import main_text, web_archives
from tests.llm import brute_force
from tests.llm.conftest import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, write_data_dir, read_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE, TWO, THREE, CHAT = (
    f"{generate_text(i, 14)}, {generate_text(i + 10, 14)}, {generate_text(i + 20, 9)}."
    for i in range(4)
)
LINKS_HTML = "".join(f"<a href='/{i}'>{generate_text(i, 6)}</a> " for i in range(8))


def test_archive_round_trip_preserves_pages(spark, data_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(data_dir, "pages")
    }
    assert_rows_equal(
        web_archives.archive_round_trip(spark, data_dir),
        [
            (page_id, len(data), hashlib.sha1(data).hexdigest(), "response", None)
            for page_id, data in payloads.items()
        ],
    )


def test_payload_deduplication_matches_reference_on_random_pages(
    spark, tmp_path, either_plan
):
    rng = random.Random(0)
    bodies = [
        None,
        *(
            generate_text(i, 400)[: rng.choice([0, 998, 999, 1000, 1500])]
            + "é" * (i % 2)
            for i in range(30)
        ),
    ]
    bodies += ["hot " * 300] * 15
    rows = [
        (page_id, "u", rng.choice(bodies))
        for page_id in rng.sample(range(-500, 500), 120)
    ]
    expected = []
    for page_id, _, page in rows:
        data = (page or "").encode()
        canonical_id = max(row[0] for row in rows if row[2] == page)
        record = (
            ("revisit", canonical_id)
            if len(data) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), *record))
    assert_rows_equal(
        web_archives.archive_round_trip(
            spark, write_data_dir(tmp_path, pages=(PAGES_SCHEMA, rows))
        ),
        expected,
    )


def test_large_duplicates_reference_highest_page_id_and_edge_cases_round_trip(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    adversarial = "\r\n\r\nWARC/1.1\r\nPK\x05\x06" + generate_text(1, 200_000)
    rows = [
        (1, "http://a/b c\r\nX: é", large, 9),
        (9, None, large, None),
        (9, None, large, None),
        (-5, "", large, 9),
        (-5, "", large, 9),
        (None, "u", large, 9),
        (2, "u", small, None),
        (3, "u", small, None),
        (4, "u", None, None),
        (5, "u", "", None),
        (1, "u", adversarial, None),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    web_archives.write_packages(pages_df, str(tmp_path), package_records=2)
    records_df = web_archives.read_records(
        web_archives.read_record_index(web_archives.find_packages(spark, str(tmp_path)))
    )
    assert_rows_equal(
        web_archives.payload_report(records_df),
        [
            (
                page_id,
                len(data),
                hashlib.sha1(data).hexdigest(),
                "revisit" if canonical_id else "response",
                canonical_id,
            )
            for page_id, _, page, canonical_id in rows
            for data in [(page or "").encode()]
        ],
    )
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert (
                package.testzip() is None
                and gzip.decompress(package.read(web_archives.WARC_MEMBER))[:5]
                == b"WARC/"
            )


def write_external_warc_package(
    path, index_name, index_compression, warc_compression=zipfile.ZIP_STORED
):
    """Write a package of 40 plain WARC records in two ZIP members using the standard library."""
    lines = ["!meta 0 {}"]
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06 is how an end record begins"
        for name in ("ä.warc", "b.warc"):
            content = b""
            for i in range(20):
                record = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {i}\r\n\r\n{'x' * i}\r\n\r\n".encode()
                index_entry = {
                    "url": f"u{i}",
                    "filename": name,
                    "offset": str(len(content)),
                    "length": len(record),
                }
                lines.append(f"key 2020 {json.dumps(index_entry)}")
                content += record
            package.writestr(f"archive/{name}", content, warc_compression)
        index = "\n".join(lines).encode()
        multi_member_gzip = gzip.compress(index[:99]) + gzip.compress(index[99:])
        package.writestr(
            index_name,
            multi_member_gzip if index_name.endswith(".gz") else index,
            index_compression,
        )


def test_reads_zip64_directories_and_compressed_or_split_indexes(
    spark, tmp_path, monkeypatch
):
    write_external_warc_package(
        tmp_path / "a.zip", "indexes/index.cdx.gz", zipfile.ZIP_STORED
    )
    write_external_warc_package(
        tmp_path / "b c.wacz", "indexes/index.cdx", zipfile.ZIP_DEFLATED
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    write_external_warc_package(
        tmp_path / "d.wacz", "indexes/index.cdxj", zipfile.ZIP_STORED
    )
    assert b"PK\x06\x06" in (tmp_path / "d.wacz").read_bytes()
    index_df = web_archives.read_record_index(
        web_archives.find_packages(spark, str(tmp_path)), split_bytes=41
    )
    records_df = web_archives.read_records(
        index_df.filter(col("url") != "u7"), run_bytes=500
    )
    assert_rows_equal(
        records_df.select("payload"), [(b"x" * i,) for i in range(20) if i != 7] * 6
    )


def test_parses_raw_http_responses(spark, tmp_path):
    chunked = "HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    responses = {
        f"{chunked}3;x=y\r\n<p>\r\nA\r\n\r\n\r\n456789\r\n0\r\n\r\n": (
            200,
            None,
            None,
            b"<p>\r\n\r\n456789",
        ),
        f"{chunked}0\r\n\r\n": (200, None, None, b""),
        f"{chunked}ff\r\ncut off": (200, None, None, b"cut off"),
        f"{chunked}<p>joined by the crawler": (
            200,
            None,
            None,
            b"<p>joined by the crawler",
        ),
        "HTTP/1.0 404\ncontent-type: text/html;\n\tcharset=x\n\ngone": (
            404,
            "text/html; charset=x",
            None,
            b"gone",
        ),
        "HTTP/2 304\r\nContent-Encoding: br\r\n": (304, None, "br", b""),
    }
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        for i, block in enumerate(responses):
            record = f"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
            index_entry = {"filename": f"{i}.warc", "offset": 0, "length": len(record)}
            package.writestr(f"archive/{i}.warc", record)
            package.writestr(f"indexes/{i}.cdxj", f"key 2020 {json.dumps(index_entry)}")
    records_df = web_archives.read_records(
        web_archives.read_record_index(web_archives.find_packages(spark, str(tmp_path)))
    )
    assert_rows_equal(
        records_df.select("http_status", "content_type", "content_encoding", "payload"),
        responses.values(),
    )


def test_range_read_error_includes_package_name(spark, tmp_path):
    write_external_warc_package(
        tmp_path / "deflated.wacz",
        "indexes/index.cdxj",
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
    )
    # Deliberately truncate the archive.
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "deflated.wacz").read_bytes()[:200])
    for path in tmp_path.iterdir():
        with pytest.raises(PySparkException, match=f"{path.name} cannot be read"):
            web_archives.read_record_index(
                table(spark, "package string", [(str(path),)])
            ).collect()


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            f"<div>{LINKS_HTML}</div><div><h2>Title</h2><div><p>{ONE}<p>{TWO}</div><p>{THREE}</p><div>{LINKS_HTML}</div></div>",
            ["Title", ONE, TWO, THREE],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>"
            f"<div><p>{ONE}<div class=ad-slot>{CHAT}</div>"
            f"<ul><li>a<li>b</ul></div><section id=comments>{f'<p>{CHAT}' * 30}</section></article><aside>{CHAT}</aside>",
            ["Title", ONE, "a", "b"],
        ),
        (
            f"<TABLE><TR><TD>{LINKS_HTML}<TD>{ONE}<BR><BR>{TWO}<br>end<TD>{LINKS_HTML}</TABLE>",
            [ONE, f"{TWO} end"],
        ),
        (
            f"<form><nav>{LINKS_HTML}</nav><div><h1>Title</h1><p>{ONE}<p>{TWO}</div></form><p>Made up in the year 2020 by nobody",
            ["Title", ONE, TWO],
        ),
        (
            f"<main class=has-sidebar><section><p>{ONE}</section><form>{CHAT}</form><p hidden>x<section><p>{TWO}</section>",
            [ONE, TWO],
        ),
        (
            "<article><p> a&amp;amp;<b>b</b>\n c&#33;&nbsp;1 < 2<script>'</p>'</script><!-- x --><pre>d\n e</pre><a href='cut",
            ["a&amp;b c! 1 < 2", "d e"],
        ),
        (
            f"<div id=content><header>{CHAT}</header><div class=x1><p>{ONE}<p>{TWO}<p>{THREE}<p>{ONE}<p>end</div>"
            f"<div class=x2>{f'<div><b>name</b><p>{CHAT}</div>' * 5}</div></div>",
            [ONE, TWO, THREE, ONE, "end"],
        ),
        (
            f"<div class=main-header>{CHAT}</div><div><p>{ONE}</div><div><h2>Comments (9)</h2>{f'<p>{CHAT}' * 9}</div>",
            [ONE],
        ),
        (
            f"<div class=entry><div class=top><h1>Title</h1></div><div><p>{ONE}</div><div><p>{TWO}</div>"
            "<table><tr><td>a<td>b</table><p>end</div>",
            ["Title", ONE, TWO, "a", "b", "end"],
        ),
        (
            f"<article><h1>Title</h1><p>{ONE}<section>{f'<article><p>{CHAT}<p>{CHAT}</article>' * 2}</section></article>",
            ["Title", ONE],
        ),
        (
            f"<article><h1>Title</h1><article><p>{ONE}<p>{TWO}</article></article>",
            ["Title", ONE, TWO],
        ),
        (
            f"<div id=main><p>{ONE}<div class=commentary>{TWO}</div><p>{THREE}<div class=cookiebar>{CHAT}</div>"
            f"<div class=relatedposts>{CHAT}</div><div id=commentarea><p>{CHAT}</div><div id=sitefooter>{CHAT}</div></div>",
            [ONE, TWO, THREE],
        ),
        (
            f"<div itemprop=articleBody><p>{ONE}</div><div><div itemprop=comment>{f'<p>{CHAT}' * 9}</div></div>",
            [ONE],
        ),
        (
            f"<article><p>{ONE}<section id=discussion><p>{TWO}</section><div id=side-effects><p>{THREE}</div>"
            f"<section id=related-work><h2>Others</h2><p>{CHAT}</section><div id=cookies><h2>Cookies</h2><p>{ONE}</div>",
            [ONE, TWO, THREE, "Others", CHAT, "Cookies", ONE],
        ),
        (
            f"<article><p>{ONE}<p>closed at <span class='share-price'>42 dollars</span> on <i class=ad>Monday</i>",
            [ONE, "closed at 42 dollars on Monday"],
        ),
        (
            f"<div><p>{ONE}<ul><li><a href=/>One source</a><li><a href=/>Another</a></ul><p>{TWO}"
            "<table><tr class=header><th>a<tr><td>b</table><h2>Sources</h2><ol><li><a href=/>A third</a></ol></div>",
            [ONE, "One source", "Another", TWO, "a", "b", "Sources", "A third"],
        ),
        (
            f"<div><p>Hello, and welcome to this site.</div><article class='post comments-open'><h2>Title</h2><p>{ONE}",
            ["Title", ONE],
        ),
        (
            f"<div class=content-sidebar-wrap><div><h2>Title</h2><p>{ONE}<p>{TWO}</div>"
            f"<div class=sidebar><p>{CHAT}</div></div>"
            "<div><p>Copyright 2020, made up by nobody</div>",
            ["Title", ONE, TWO],
        ),
        (
            f"<article><h1>Title</h1><p>{ONE}<h3>3 Comments</h3>{f'<p>{CHAT}' * 3}</article>",
            ["Title", ONE],
        ),
        (
            f"<article><p>{ONE}<h2>Comments</h2><p>{TWO}<h2>Strings</h2><p>{THREE}",
            [ONE, "Comments", TWO, "Strings", THREE],
        ),
        (
            f"<div class=cookie-wall><h2>Privacy</h2><p>{CHAT}<p>{CHAT}<p>{CHAT}</div><article><h1>Title</h1><p>{ONE}"
            "<div class=share-buttons><p>Share this article with your friends</p><a href=/>Mail</a></div>"
            f"<div id=advertisement><h4>Advertisement</h4><p>{CHAT}</div><p>{TWO}<h3>Related articles</h3><ul><li>{LINKS_HTML}</ul>"
            f"<section class=comments-section><h2>What readers say</h2>{f'<div><p>{CHAT}</div>' * 2}</section></article>",
            ["Title", ONE, TWO],
        ),
        ("just text", ["just text"]),
        (
            f"<nav>{LINKS_HTML}</nav><div class=cookieNotice>{CHAT}&#{'9' * 5000};</div><![broken",
            [],
        ),
        ("<div>" * 20_000 + f"<p>{ONE}" * 2_000, [ONE] * 2_000),
    ],
    ids=(
        "siblings comments table wrapper sections markup unnamed heading parts appended nested compound microdata "
        "subjects inline sources states layout responses manual trimmings bare nothing huge"
    ).split(),
)
def test_extracts_article_and_removes_boilerplate(page, lines):
    assert main_text.extract_article_text(page) == "\n".join(lines)


def test_extracts_generated_articles_regardless_of_class_and_id_names():
    vocabulary = sorted(main_text.BOILERPLATE_WORDS | main_text.WEAK_BOILERPLATE_WORDS)
    for seed in range(500):
        rng, lines, parts = random.Random(seed), ["Title"], []

        def make_attr():
            word = rng.choice([rng.choice(vocabulary), generate_text(rng.random(), 1)])
            return f"{rng.choice(['id', 'class'])}={word}-x{generate_text(rng.random(), 1)}"

        for i in range(rng.randint(1, 4)):
            lines += [f"Part {i}", f"{ONE} {i}", TWO]
            inner_html = f"<h3>Part {i}</h3><p>{ONE} <span {make_attr()}>{i}</span></p><p>{TWO}</p>"
            parts.append(
                f"<section {make_attr()}>{inner_html}</section>"
                if seed % 2
                else inner_html
            )
            parts.append(
                rng.choice(
                    [
                        "",
                        f"<div class=advert><p>{CHAT}</div>",
                        f"<form><p>{CHAT}</form>",
                    ]
                )
            )
        tag = rng.choice(["article", "main", "div role=main"])
        heading = rng.choice(["h1", "h2"])
        comments = f"<div><b>name</b><p>{CHAT}</div>" * rng.randint(1, 12)
        page = (
            f"<div {make_attr()}>{LINKS_HTML}</div><div {make_attr()}><{tag} {make_attr()}><{heading}>Title</{heading}>{''.join(parts)}"
            f"</{tag.split()[0]}><div {make_attr()}><h3>9 responses</h3>{comments}</div></div><footer>{CHAT}</footer>"
        )
        assert main_text.extract_article_text(page) == "\n".join(lines), page


def test_article_includes_best_container_from_reference_scorer():
    def generate_tree(rng, depth):
        if depth == 0 or depth < 3 and rng.random() < 0.5:
            return (
                ", ".join(
                    generate_text(rng.random(), 9) for _ in range(rng.randint(1, 9))
                ),
                rng.random() < 0.3,
            )
        return [generate_tree(rng, depth - 1) for _ in range(rng.randint(2, 4))]

    def render_html(node):
        if type(node) is list:
            return f"<div>{''.join(map(render_html, node))}</div>"
        return f"<p><a href=/>{node[0]}</a></p>" if node[1] else f"<p>{node[0]}</p>"

    exact_matches = 0
    for page in (generate_tree(random.Random(seed), 3) for seed in range(200)):
        lines, expected = main_text.extract_article_text(render_html(page)).split(
            "\n"
        ), brute_force.extract_best_container_texts(page)
        assert [line for line in lines if line in expected] == expected
        exact_matches += all(
            line in expected or f"<p>{line}" not in render_html(page) for line in lines
        )
    assert exact_matches > 50


def test_extracts_articles_from_captured_pages(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(main_text.page_articles(spark, data_dir), expected)


def test_extraction_handles_null_and_duplicate_pages(spark):
    pages_df = with_conflicting_columns(
        table(
            spark,
            PAGES_SCHEMA,
            [(None, None, None), (1, "u", ""), *[(2, "u", "<p>𝄞é")] * 2],
        )
    )
    result_df = main_text.extract_main_text(pages_df.withColumn("text", lit(0))).select(
        "page_id", "text", "n_chars"
    )
    assert_rows_equal(
        result_df, [(None, "", 0), (1, "", 0), (2, "𝄞é", 2), (2, "𝄞é", 2)]
    )


def test_empty_tables(spark, tmp_path):
    empty_df = table(spark, PAGES_SCHEMA, [])
    index_df = web_archives.read_record_index(
        web_archives.write_packages(empty_df, str(tmp_path))
    )
    assert_rows_equal(
        web_archives.payload_report(web_archives.read_records(index_df)), []
    )
    assert_rows_equal(main_text.extract_main_text(empty_df), [])
