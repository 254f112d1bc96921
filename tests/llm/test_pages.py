"""URL rules, extraction of main text and the page archive, on pages made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ovenworks.llm import main_text, queries, url_rules, warc_archive
from ovenworks.llm.page_examples import example_pages

URLS = [
    None, "", "no scheme.org/en/", "http://Example.ORG/es/1?q#f", "https://www.example.org/en/12", "https://example.org/en/2",
    "http://badexample.org/es/", "http://a.b.com/fr/x", "http://a.b.com/de/", "http://com/de/x", "ftp://x.net", "http://x.org",
    "http://x.org?/en", "://org/#", "http://x.org:80/a", "http://a..org//", "http://x.org/\nline", "http://com./fr/", "a://b://c.com/fr/",
]


@pytest.fixture(scope="module")
def pages(spark):
    html = ["<p>same</p>", None, "", "<p>other é</p>", "<p>same</p>"]
    rows = [(i, u, html[i % 5], 1, "x") for i, u in enumerate(URLS)]
    return spark.createDataFrame([*rows, rows[3]], "page_id bigint, url string, html string, rule int, path string").cache()


def rules(spark):
    return spark.sql(f"SELECT * FROM {queries.URL_RULES}")


def test_nested_path_rules(spark, pages):
    own = [("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("a.org", "/x/y/z", "block"), ("a.org", "/x/yy", "block"), (None, "/", "block"), ("a.org", "/x", "allow")]
    urls = ["/x/y/z1", "/x/y/a", "/x/yy", "/x/z", "/w", "/x/y/z", "/x"]
    df = spark.createDataFrame([(i, f"http://s.a.org{u}") for i, u in enumerate(urls)], "page_id bigint, url string")
    got = url_rules.judge_urls(df, spark.createDataFrame(own, "host string, path string, verdict string"), default="none").orderBy("page_id")
    assert [r.rule and r.rule[5:] for r in got.collect()] == ["/x/y/z", "/x/y", "/x/yy", "/x", None, "/x/y/z", "/x"]
    assert [r.verdict for r in got.collect()] == ["block", "allow", "block", "block", "none", "block", "block"]


def test_model_labels_held_out_pages():
    pages = example_pages()
    model = main_text.train_page_model(p for n, p in enumerate(pages) if n % 5)
    blocks = [(b.main, label) for p in pages[::5] for bs in [main_text.page_blocks(p)] for b, label in zip(bs, model.label(bs))]
    assert sum(a == b for a, b in blocks) / len(blocks) > 0.97


def test_odd_markup_is_no_obstacle():
    def texts(html):
        return [b.text for b in main_text.page_blocks(html)]

    assert texts("<p>a</p><![if !IE]><p>b</p><![endif]><![odd[ x ]]><p>c</p><![ y ]]><p>d</p>") == ["a", "b", "c", "d"]
    assert texts("<div>a" * 20_000) == ["a"] * 20_000


def test_main_text(spark):
    html = """<html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no</p>";</script></head><body>
      <nav><a href=/>Home</a></nav><article><h1>Bread &amp; salt</h1><p>Flour,&nbsp; water <b>and<br>salt</b>.
      <p>It rests &lt;a day&gt;.<div class="ad">Buy our flour now.</div><p>Then it bakes.</article>
      <section class="comments"><p>Great text, thank you.</p></section><footer>&copy; us</footer></body></html>"""
    rows = [(1, html, "x"), (2, None, None), (3, "", ""), (4, "<nav>Home</nav>", ""), (5, "<<p", ""), (1, html, "x")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, html string, text string")).collect()
    text = "Bread & salt\nFlour, water and salt.\nIt rests <a day>.\nThen it bakes."
    assert Counter(map(tuple, got))[1, text] == 2
    assert {r.text for r in got if r.page_id in (2, 3, 4)} == {""} and len(got) == len(rows)


def test_formulas_stay_in_their_sentence(spark):
    formula = """<math><semantics><mrow><mi>m</mi><mo>=</mo><mn>2</mn><mi>f</mi></mrow><annotation-xml encoding="MathML-Content">
      <apply><eq/><ci>m</ci></apply></annotation-xml><annotation encoding="application/x-tex">m = 2f</annotation></semantics></math>"""
    html = f"<nav><a href=/>Home</a></nav><article><h1>Dough</h1><p>The mass {formula} holds for every flour we tried.</p></article>"
    got = main_text.extract_main_text(spark.createDataFrame([(1, html)], "page_id bigint, html string")).first()
    assert got.text == "Dough\nThe mass m=2f holds for every flour we tried."


def archive(pages, folder, **options):
    manifest = warc_archive.write_archive(pages, folder, **options)
    return manifest, warc_archive.read_archive(manifest, folder)


def test_archive_round_trip(pages, scratch_dir):
    manifest, records = archive(pages, f"{scratch_dir}/a", shard_rows=16, roll_bytes=900)
    first, want = {}, Counter()
    for r in sorted(pages.collect(), key=lambda r: r.page_id):
        payload = (r.html or "").encode()
        origin = first.setdefault(payload, r.page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = r.page_id != origin
        want[r.page_id, len(payload), digest, "revisit" if revisit else "response", origin if revisit else None] += 1
    got = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(map(tuple, got.collect())) == want
    assert manifest.agg(F.sum("records")).first()[0] == pages.count() and manifest.count() > 1
    with pytest.raises(FileExistsError):
        warc_archive.write_archive(pages, f"{scratch_dir}/a")


def test_archives_are_equal_whatever_the_partitions(pages, scratch_dir):
    both = [archive(df, f"{scratch_dir}/{n}", shard_rows=16, roll_bytes=900)[0] for n, df in (("b", pages), ("c", pages.repartition(9)))]
    assert Counter(map(tuple, both[0].collect())) == Counter(map(tuple, both[1].collect()))
    left = [f for f in os.listdir(f"{scratch_dir}/b") if f.endswith(".gz") or f.startswith(".pages")]
    assert sorted(left) == sorted(r.file for r in both[0].collect())


def test_small_payloads_and_null_ids(spark, scratch_dir):
    pages = spark.createDataFrame([(None, "u", "ab"), (1, "u", "ab"), (2, "u\r\nX: y", "ab"), (3, None, "abc"), (4, "u", "abc")], "page_id bigint, url string, html string")
    rows = archive(pages, f"{scratch_dir}/d", least_revisit_bytes=3)[1].collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in rows} == {
        (None, "response", None), (1, "response", None), (2, "response", None), (3, "response", None), (4, "revisit", 3)
    }
    assert archive(pages.where("false"), f"{scratch_dir}/e")[1].count() == 0


def test_pages_of_one_id_span_several_shards(spark, scratch_dir):
    pages = spark.range(600).selectExpr("if(id % 3 = 0, id, if(id % 3 = 1, 7, null)) AS page_id", "concat('u', id) AS url", "repeat('x', id) AS html")
    manifest, records = archive(pages, f"{scratch_dir}/f", shard_rows=32)
    assert sorted(r.url for r in records.collect()) == sorted(f"u{i}" for i in range(600))
    assert manifest.agg(F.max("records")).first()[0] < 100


def test_records_are_separate_gzip_members():
    data = warc_archive.record(1, "http://a/", b"<p>", warc_archive.base32_sha1(b"<p>"), None, "2024-01-01T00:00:00Z")
    (headers, block), = warc_archive.read_records(io.BytesIO(gzip.decompress(data)))
    assert headers["WARC-Type"] == "response" and block.endswith(b"\r\n\r\n<p>") and int(headers["Content-Length"]) == len(block)


PROSE = "<p>We walked up to the castle at dawn, and the fog lifted slowly.</p><p>By noon the valley lay in the sun, and nobody spoke.</p>"


@pytest.mark.parametrize(
    "body",
    [
        f"<div class='content with-sidebar'><h1>Castle</h1>{PROSE}</div><div class='sidebar'><p>Read our other stories today.</p></div>",
        f"<form id='aspnetForm' action='/'><header>Travel notes</header><div><h1>Castle</h1>{PROSE}</div></form>",
        f"<article><section id='related-work'><h1>Castle</h1>{PROSE}</section></article>",
        f"<article><header><h1>Castle</h1></header>{PROSE}</article>",
        f"<article><h1>Castle</h1>{PROSE}</article><form class='newsletter'><p>Get our letter every week, it is free.</p></form>",
    ],
)
def test_whole_articles_are_found_in_common_layouts(body):
    page = f"<html><body><div id='top'><a href='/'>Start</a></div>{body}<div class='footer'>Copyright 2021</div></body></html>"
    blocks = main_text.page_blocks(page)
    found = [b.text for b, main in zip(blocks, main_text.default_page_model().label(blocks)) if main]
    assert found == ["Castle", *(p.removesuffix("</p>") for p in PROSE.split("<p>")[1:])]


def test_viterbi_finds_the_best_of_all_labellings():
    model = main_text.default_page_model()
    for page in example_pages()[::4]:
        blocks = main_text.page_blocks(page)[:11]

        def weight(labels):
            own = sum(model.features.get(f, 0.0) for b, main in zip(blocks, labels) if main for f in b.features)
            return model.start[labels[0]] + own + sum(model.follow[a][b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=weight)
        assert model.label(blocks) == [bool(label) for label in best]
