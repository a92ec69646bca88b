"""Tests for WARC revisit resolution and main-text extraction, using synthetic records and pages."""

import html
import itertools
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foldwright.llm import web
from tests.support import create_local_df

RECORDS_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, truncated boolean, "
    "status int, headers array<struct<name: string, value: string>>, payload binary, response string, url string"
)
NOT_MODIFIED = "http://netpreserve.org/warc/1.0/revisit/server-not-modified"
SAME_DIGEST = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PROSE = (
    "It was the first day of the year, and all of the people who live in the town had come to see it. "
    * 3
)


def make_warc_record(record_id, warc_type, url, day, http_message, *extra_headers):
    headers = [
        f"WARC/1.1\r\nwarc-type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *extra_headers,
    ]
    headers += [
        f"WARC-Date: 2025-01-{day}T00:00:00Z",
        f"Content-Length: {len(http_message)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + http_message + b"\r\n\r\n"


def test_urls_are_canonicalized(spark):
    expected = {
        "HTTP://User:pw@Example.COM.:80": "http://example.com/",
        " <https://example.com:443/a/./b/../c/..#top> ": "https://example.com/a/",
        "https://example.com:80/../A//b?z=1&utm_source=x&a=2&&gclid=3": "https://example.com:80/A//b?a=2&z=1",
        "http://example.com/%7eme/%41%2f%c3%a9%zz%?q=%2E": "http://example.com/~me/A%2F%C3%A9%zz%?q=.",
        "http://[::1]:8080?": "http://[::1]:8080/",
        "example.com/a": None,
        "": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls.select("url", web.canonical_url(F.col("url"))).collect()) == expected
    )


def test_resolve_archive_checks_validators_and_merges_headers(spark, tmp_path):
    def make_revisit(record_id, url, day, *headers):
        http_message = "\r\n".join(
            ["HTTP/1.1 304 Not Modified", *headers, "", ""]
        ).encode()
        return make_warc_record(
            record_id,
            "revisit",
            url,
            day,
            http_message,
            f"WARC-Profile: {NOT_MODIFIED}",
        )

    url = "http://example.com/é"
    body = b"\xff\x00\r\n\r\nbinary"
    stored_headers = b'HTTP/1.1 200 OK\r\nETag: W/"1"\r\nContent-Length: 12\r\n'
    stored_headers += b"Vary: a,\r\n b\r\nX: 1\r\nX: 2\r\nLast-Modified: then\r\n\r\n"
    records = [
        *[make_warc_record("full", "response", url, "02", stored_headers + body)] * 2,
        make_warc_record("error", "response", url, "03", b"HTTP/1.1 500 Oops\r\n\r\n"),
        make_warc_record(
            "cut",
            "response",
            url,
            "04",
            b"HTTP/1.1 200 OK\r\n\r\nhalf",
            "WARC-Truncated: length",
        ),
        make_warc_record(
            "short", "response", url, "04", b"HTTP/1.1 200 OK\r\n\r\nhalf of it"
        )[:-9],
        make_warc_record(
            "digest", "revisit", url, "05", b"", f"WARC-Profile: {SAME_DIGEST}"
        ),
        *[
            make_revisit(
                "merged",
                f"{url}#x",
                "09",
                'etag: W/"1"',
                "Content-Length: 0",
                "Connection: Y",
                "y: 1",
                "x: 3",
            )
        ]
        * 2,
        make_revisit("strong", url, "09", 'ETag: "1"'),
        make_revisit("other tag", url, "09", 'ETag: W/"2"', "Last-Modified: then"),
        make_revisit("by date", url, "09", "Last-Modified: then"),
        make_revisit("other date", url, "09", "Last-Modified: now"),
        make_warc_record(
            "bare", "revisit", url, "09", b"", f"WARC-Profile: {NOT_MODIFIED}"
        ),
        make_revisit("same instant", url, "02"),
        make_revisit("no date", url, "xx"),
        make_revisit("no url", "", "09"),
        None,
        b"",
        b"\xff not a record",
    ]
    pq.write_table(pa.table({"record": records}), tmp_path / "warc_records.parquet")
    rows = web.resolve_archive(spark, str(tmp_path)).collect()
    assert sorted(
        (row.record_id, row.outcome, row.refers_to, row.payload) for row in rows
    ) == [
        ("bare", "resolved", "full", body),
        ("by date", "resolved", "full", body),
        ("merged", "resolved", "full", body),
        ("no date", "unreadable", None, None),
        ("no url", "unreadable", None, None),
        ("other date", "validator_mismatch", "full", None),
        ("other tag", "validator_mismatch", "full", None),
        ("same instant", "no_earlier_response", None, None),
        ("strong", "validator_mismatch", "full", None),
    ]
    (merged_headers,) = (
        list(map(tuple, row.headers)) for row in rows if row.record_id == "merged"
    )
    assert merged_headers[:3] == [
        ("content-length", "12"),
        ("vary", "a, b"),
        ("last-modified", "then"),
    ]
    assert merged_headers[3:] == [("etag", 'W/"1"'), ("x", "3")]


def test_revisits_of_skewed_url_match_brute_force_search(spark):
    rng, rows = random.Random(1), []
    for i in range(3_000):
        url = f"http://example.com/{rng.randrange(40) * rng.randrange(2)}"
        date = datetime(2025, 1, 1) + timedelta(seconds=rng.randrange(300))
        warc_type, status = (
            ("response", 200)
            if rng.random() < (0.004 if url.endswith("/0") else 0.2)
            else ("revisit", 304)
        )
        rows.append(
            (
                f"{i:04d}",
                warc_type,
                url,
                date,
                None,
                None,
                status,
                None,
                b"%d" % i,
                "old",
                "old",
            )
        )

    expected = []
    responses = [row for row in rows if row[1] == "response"]
    for record_id, warc_type, url, date, *_ in rows:
        earlier_responses = [
            (resp[3], resp[0], resp[8])
            for resp in responses
            if resp[2] == url and resp[3] < date
        ]
        if warc_type == "revisit":
            expected.append(
                (record_id, *max(earlier_responses, default=(None, None, None))[1:])
            )
    assert (
        max(Counter(refers_to for _, refers_to, _ in expected if refers_to).values())
        > 5 * web.REVISITS_PER_COPY
    )

    records = spark.createDataFrame([*rows, *rows[:50], (None,) * 11], RECORDS_SCHEMA)
    assert (
        sorted(
            web.resolve_revisits(records)
            .select("record_id", "refers_to", "payload")
            .collect()
        )
        == expected
    )
    assert web.resolve_revisits(records.limit(0)).collect() == []


def test_large_payload_is_not_truncated_and_bloom_filter_keeps_only_referenced_ids(
    spark,
):
    id_col = F.col("id")
    payload = F.repeat(F.lit("long "), F.when(F.col("id") == 0, 4_000_000).otherwise(1))
    crawl = spark.range(5_001).select(
        id_col.cast("string").alias("record_id"),
        F.when(id_col < 5_000, "response").otherwise("revisit").alias("warc_type"),
        F.concat(F.lit("http://example.com/"), (id_col % 5_000).cast("string")).alias(
            "target_uri"
        ),
        F.timestamp_seconds(id_col).alias("warc_date"),
        F.lit(NOT_MODIFIED).alias("profile"),
        F.lit(False).alias("truncated"),
        F.lit(200).alias("status"),
        F.lit(None).cast("array<struct<name: string, value: string>>").alias("headers"),
        payload.cast("binary").alias("payload"),
    )
    assert web.resolve_revisits(crawl).select(
        "refers_to", F.length("payload")
    ).collect() == [("0", 20_000_000)]
    referenced_ids = spark.range(0, 100_000, 50)
    assert sorted(
        web._apply_bloom_filter(spark.range(100_000), id_col, referenced_ids).collect()
    ) == sorted(referenced_ids.collect())


def test_block_classification_matches_reference_at_threshold_boundaries(spark):
    def expected_label(text, tag, link_chars, stop_density, zone, doubted):
        is_content = zone > 0 and not doubted
        link_density = link_chars / len(text)
        if link_density > 0.4 and not (
            is_content and (tag in ("p", "h2") or (tag, zone) == ("li", 2))
        ):
            return "B"
        if link_density > 0.97:
            return "H"
        if "©" in text and not is_content:
            return "B"
        if len(text) < 70:
            return "N" if is_content or tag == "p" else "H" if tag == "h2" else "S"
        if stop_density >= 0.16 and (is_content or len(text) > 200):
            return "G"
        return (
            "N"
            if stop_density >= 0.08 or is_content or tag == "p" or text.endswith(".")
            else "B"
        )

    texts = [char * length for char in "x©." for length in (69, 70, 200, 201)]
    tags = ("div", "p", "h2", "li")
    link_densities = (0, 0.4, 0.42, 0.96, 1)
    stop_densities = (0.07, 0.08, 0.15, 0.16)
    cases = itertools.product(
        texts, tags, link_densities, stop_densities, range(3), (False, True)
    )
    rows = [
        (text, tag, int(link_density * len(text)), *rest)
        for text, tag, link_density, *rest in cases
    ]
    schema = "text string, tag string, link_chars int, stop_density double, zone int, doubted boolean"
    blocks = create_local_df(spark, rows, schema)
    labels = (
        blocks.select(F.struct("*").alias("block"))
        .select(web._classify_block(F.col("block")))
        .collect()
    )
    assert [label for (label,) in labels] == [expected_label(*row) for row in rows]


def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours(spark):
    def resolve_label(labels, index):
        before = f"B{labels[:index]}"
        after = f"{labels[index + 1 :]}B"
        left = before.rstrip("NHS")[-1]
        right = after.lstrip("NHS")[0]
        if labels[index] in "GB" or left == right:
            return labels[index] if labels[index] in "GB" else left
        if left == "G":
            return "G" if (labels[index] + after).lstrip("HS")[0] == "N" else "B"
        return "G" if (before + labels[index]).rstrip("S")[-1] in "NH" else "B"

    sequences = [
        "".join(labels)
        for length in range(6)
        for labels in itertools.product("GBNHS", repeat=length)
    ]
    labels_df = spark.createDataFrame(
        [(labels,) for labels in sequences], "labels string"
    )
    assert dict(
        labels_df.select(
            "labels", web._resolve_labels_by_context(F.col("labels"))
        ).collect()
    ) == {
        labels: "".join(resolve_label(labels, index) for index in range(len(labels)))
        for labels in sequences
    }


def test_extracts_articles_from_sample_pages(spark, small):
    expected = []
    for page in pq.read_table(f"{small}/pages.parquet").to_pylist():
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub(r"</?br?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, web.extract_articles(spark, small).collect())) == sorted(
        expected
    )


def test_removes_boilerplate_using_heuristics_and_markup(spark):
    prose = PROSE.strip()
    links = '<div><a href="/">Home</a> | <a href="/news">All the news</a></div>'
    keywords = "<div>" + "cheap watches pills casino bonus " * 9 + "</div>"
    pages = {
        None: "",
        "": "",
        f"{links}<div>Sign in</div><script>var p = '<p>{PROSE}</p>'</script><!-- {PROSE} -->": "",
        f"{links}<div>Login</div><h2>Title</h2><div>{PROSE}</div><div>Short</div><div>{PROSE}</div><div>Print</div>"
        f"{keywords}<div>Between</div><div>© {PROSE}</div>": f"Title\n{prose}\nShort\n{prose}",
        f'<body class="sidebar"><header>{PROSE}</header><div id="cookieNotice">{PROSE}</div><div>{PROSE}</div>'
        '<div class="has-sidebar"><article><header><h1>A &amp; B</h1></header><p>One\n  t<b>w</b>o&nbsp;&#x1F642;'
        f'<p class="ad">{PROSE}<p>{PROSE}<span hidden>no</span><p><a href="/x">A cited link</a><p>{PROSE}'
        f"<ul><li>x<br>y<li>z<br> <br>w</ul>{links}<form>{PROSE}</form></article><aside>{PROSE}</aside>"
        f'<section class="comments"><article>{PROSE}</article></section></div><footer>{PROSE}': (
            f"A & B\nOne two 🙂\n{prose}\nA cited link\n{prose}\nx y\nz\nw"
        ),
        f"<div><p>{PROSE * 4}</p></div>{links}<article>Teaser</article>": (
            PROSE * 4
        ).strip(),
        "</div></p><![bad[ x ]]><nav>Menu</nav><main><p>1 < 2 &amp; tiny<a href='cut": "1 < 2 & tiny",
        "<article><p>Left open<noscript><p>Turn on scripts</p></noscript><p>R&D": "Left open\nR&D",
        "<div>" * 30_000
        + "<article>"
        + "<p>line" * 30_000: "\n".join(["line"] * 30_000),
    }
    rows = [(page_id, page, "old", "old", "old") for page_id, page in enumerate(pages)]
    df = spark.createDataFrame(
        rows + rows[:4],
        "`page.id` int, html string, text string, blocks string, row string",
    )
    expected = [
        (page_id, "old", "old", text) for page_id, text in enumerate(pages.values())
    ]
    assert (
        list(map(tuple, web.extract_main_text(df).collect())) == expected + expected[:4]
    )
    assert web.extract_main_text(df.limit(0)).collect() == []


def test_extracts_article_inside_page_level_wrappers(spark):
    prose = PROSE.strip()
    comment = f'<div class="comments"><article>Comment: {PROSE}</article></div>'
    pages = {
        f'<form id="page"><p>Terms: {PROSE}</p><article>{PROSE}</article>{comment}</form>': prose,
        f'<div class="content-sidebar-wrap"><div>{PROSE}</div><div class="sidebar">Also: {PROSE}</div></div>': prose,
        f'<article class="post comments-open layout-sidebar">{PROSE}{comment}</article>': prose,
        f'<form class="reply"><article>{PROSE}</article></form><aside><form><article>{PROSE}': "",
        f'<article><p>{PROSE}<span class="ad">Buy now</span><i style="Visibility: Hidden">unseen</i>'
        '<span class="comment" id="x4ad9"># code</span></article>': f"{PROSE}# code",
    }
    df = spark.createDataFrame(
        [(page, page) for page in pages], "page string, html string"
    )
    assert dict(web.extract_main_text(df).collect()) == pages


def test_prose_overrides_boilerplate_hints_in_enclosing_markup(spark):
    prose = PROSE.strip()
    body = f"<p>{PROSE}</p>"
    boilerplate = f"<p>Not this: {PROSE}</p>"
    russian = "Вчера вечером жители города собрались на площади, чтобы обсудить строительство моста и новой школы."
    japanese = (
        "昨日の夕方、町の人々は広場に集まり、新しい橋と学校の建設について話し合いました。"
        * 2
    )
    pages = {
        f'<div class="page right-sidebar"><article>{body}</article><div class="sidebar">{boilerplate}</div></div>': prose,
        f'<div>{boilerplate}</div><div class="site sticky-header"><article>{body}</article></div><footer>{boilerplate}': prose,
        f'<div class="page sidebar no-ads"><div>{body}</div></div><footer>{boilerplate}</footer>': prose,
        f'<article class="post topic-social-media">{body}</article><aside>{boilerplate}</aside>': prose,
        f'<form><div class="menu">{boilerplate}</div><div id="content">{body}</div></form>': prose,
        f"<header>Never closed<article>{body * 3}</article>": "\n".join([prose] * 3),
        f'<div><a href="/">Главная</a></div><div><p>{russian}</p></div>': russian,
        f'<div>{russian}</div><div><a href="/">Главная</a></div>': russian,
        f"<div>{japanese}</div>": japanese,
        f'<article>{body}<h2 id="side-effects">Side effects</h2>{body}<section id="related-work"><h2>Related work</h2>'
        f"{body}</section></article>": f"{prose}\nSide effects\n{prose}\nRelated work\n{prose}",
        f'<article>{body}<ul><li><a href="/x">The whole yearly report</a> (pdf)</ul></article>': (
            f"{prose}\nThe whole yearly report (pdf)"
        ),
        f'<article>{body}<div class="related-posts"><h3>More</h3><ul><li><a href="/x">Another</a> 3</ul></div>': prose,
        f"<article>{body}<article>{boilerplate * 9}</article><article>{boilerplate}</article></article>": prose,
        f"<article><h1>Title</h1><article>{body}</article></article>": f"Title\n{prose}",
        f'<div>{body}</div><div class="comment-list">{boilerplate * 20}</div>': prose,
    }
    df = spark.createDataFrame(
        [(page, page) for page in pages], "page string, html string"
    )
    assert dict(web.extract_main_text(df).collect()) == pages


@pytest.mark.parametrize(
    "tags, least",
    [("nav|article|footer", 0.98), ("nav|article|footer|ul|li|h1|p", 0.95)],
)
def test_extraction_keeps_high_recall_and_precision_without_semantic_markup(
    spark, small, record_property, tags, least
):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    stripped_html = F.regexp_replace(
        F.regexp_replace("html", ' class="[^"]*"', ""), f"<(/?)(?:{tags})>", "<$1div>"
    )
    actual, expected = (
        Counter(
            (row.page_id, line)
            for row in web.extract_main_text(df).collect()
            for line in row.text.split("\n")
        )
        for df in (pages.withColumn("html", stripped_html), pages)
    )
    matched_chars, actual_chars, expected_chars = (
        sum(len(line) for _, line in counts.elements())
        for counts in (actual & expected, actual, expected)
    )
    record_property(
        "shares", (matched_chars / expected_chars, matched_chars / actual_chars)
    )
    assert (
        matched_chars >= least * expected_chars and matched_chars >= 0.98 * actual_chars
    )


def test_stop_words_distinguish_prose_from_keyword_lists(spark):
    # Neither block ends in sentence punctuation, so only stop-word density distinguishes them.
    prose = PROSE.strip(". ")
    keywords = " ".join(["cheap watches pills casino bonus"] * 9)
    df = spark.createDataFrame(
        [(f"<div>{prose}</div><div>{keywords}</div>",)], "html string"
    )
    assert web.extract_main_text(df).first().text == prose
    assert (
        web.extract_main_text(df, stop_words={"cheap", "bonus"}).first().text
        == keywords
    )
