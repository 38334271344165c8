"""Vector search, URL filters and web archives on small made-up rows."""

import gzip
import random
from itertools import combinations

import pytest

from eodspark.llm import archives, bpe, urls
from eodspark.session import fresh_dir


RULES = {"net/": "block", "example.net/en/": "allow"}


@pytest.fixture(scope="module")
def url_model():
    return urls.fit(bpe.default_ranks())


def test_url_parts_rules_and_verdicts(spark, url_model):
    given = [
        ("http://WWW.Example.NET/en/1?x=/#y", "www.example.net", "/en/1", "example.net/en/"),
        ("http://example.net/fr/1", "example.net", "/fr/1", "net/"),
        ("http://notexample.net", "notexample.net", "", None),
        ("http://planet/", "planet", "/", None),
        ("http://a.org?u=http://b.net/", "a.org", "", None),
        ("mailto:a@b.net", "", "", None), (None, "", "", None), ("://", "", "", None),
    ]
    pages = spark.createDataFrame([(i, url, None, "clash") for i, (url, *_) in enumerate(given)],
                                  "page_id long, url string, html string, rule string")
    found = sorted(urls.judge(pages, RULES, url_model).collect())
    assert [(r.host, r.path, r.rule) for r in found] == [tuple(x[1:]) for x in given]
    assert [r.verdict for r in found[:2]] == ["allow", "block"] and {r.verdict for r in found} <= {"allow", "block"}
    assert urls.judge(pages.limit(0), RULES, url_model).count() == 0


def test_segmentation_equals_brute_force(url_model):
    def cheapest(name):
        cuts = (c for n in range(len(name)) for c in combinations(range(1, len(name)), n))
        return min((tuple(name[i:j] for i, j in zip((0, *c), (*c, len(name)))) for c in cuts),
                   key=lambda words: sum(map(url_model._cost, words)))

    names = ["greencasino", "essexcars", "winterwindow", "qzxvbets", "a", "pokerxroom"]
    assert [url_model.segment(name) for name in names] == list(map(cheapest, names))
    assert url_model.segment("bestonlinecasinobonus") == ("best", "online", "casino", "bonus")
    assert url_model.segment("") == ()


def test_names_that_only_contain_unwanted_words_pass(url_model):
    """Words that no bundled name has, some of which hold an unwanted one."""
    ordinary = ["essexcars.example.org", "sussexwindows.example.org", "alphabetgames.example.org", "winterassets.example.org"]
    assert all(url_model.score(host, "/") < 0 for host in ordinary)
    assert url_model.score("megacasinobonus.example.org", "/") > 0


def test_hosts_with_words_run_together(spark, url_model):
    pages = spark.createDataFrame([(900, "http://greencasino.org/x"), (901, "http://greengarden.org/x")], "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge(pages, RULES, url_model).collect()}
    assert found == {900: "block", 901: "allow"}


def test_rules_do_not_teach_domain_endings(spark, url_model):
    """All .com pages that a rule decides are blocked, all .org pages allowed."""
    rows = [(i, f"http://site.{'example.com/de' if i % 2 else 'example.org/fr'}/{i}", "") for i in range(60)]
    others = {"http://blog.gardenclub.example.com/en/1": "allow", "http://qrtlm.example.com/en/2": "allow",
              "http://freecasino.example.org/en/3": "block", "http://m.cheap-pills.example.org/en/4": "block",
              "http://site.example.org/en/onlinecasino/5": "block"}
    pages = spark.createDataFrame(rows + [(100, url, "") for url in others], "page_id long, url string, html string")
    judged = urls.judge(pages, {"example.com/de/": "block", "org/fr/": "allow"}, url_model).filter("page_id = 100")
    found = {f"http://{r.host}{r.path}": r.verdict for r in judged.collect()}
    assert found == others


def arc(version, records):
    fields = archives.ARC_FIELDS[version].decode()
    block = f"{version.decode()} 0 example\n{fields}\n"
    more = " 200 - - 0 a.arc" if version == b"2" else ""
    head = f"filedesc://a.arc 0.0.0.0 20000101000000 text/plain{more} {len(block)}\n{block}\n".encode()
    return head + b"".join(f"{url} 192.0.2.1 {when} text/html{more} {len(body)}\n".encode() + body + b"\n" for url, when, body in records)


def http(payload):
    return b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload


def test_arc_to_warc_round_trip(spark, tmp_path):
    odd = b"\r\n\r\nWARC/1.1\r\n\xff\x00\n"
    first = [("http://a/ b", "20000101000001", http(odd)), ("http://a/2", "20000101000002", http(b""))]
    second = [("http://a/3", "20000101000003", http(odd)), ("http://a/4", "20000101000004", http(b"")), ("dns:a", "20000101000005", b"plain")]
    (tmp_path / "one.arc").write_bytes(arc(b"1", first))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc(b"2", second)))
    for least, revisits in ((0, {"http://a/ b": "http://a/3", "http://a/2": "http://a/4"}), (1, {"http://a/ b": "http://a/3"})):
        folder = fresh_dir(spark, "warc")
        archives.convert(spark, str(tmp_path), folder, least)
        rows = archives.read_warc(spark, folder).collect()
        urls_by_id = {r.record_id: r.url for r in rows}
        assert len(urls_by_id) == 5 and all(r.sound for r in rows)
        assert {r.url: urls_by_id[r.refers_to] for r in rows if r.record_type == "revisit"} == revisits
        assert {r.url: r.payload_bytes for r in rows} == {"http://a/ b": len(odd), "http://a/2": 0, "http://a/3": len(odd), "http://a/4": 0, "dns:a": 5}
        assert {r.url: r.payload_digest for r in rows}["dns:a"] == archives.digest(b"plain")
        assert {r.captured for r in rows if r.url == "dns:a"} == {"2000-01-01T00:00:05Z"}


def test_revisits_know_the_payload_size_without_a_content_length(spark, tmp_path):
    body = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\nsame"
    (tmp_path / "a.arc").write_bytes(arc(b"1", [("http://a/1", "20000101000001", body), ("http://a/2", "20000101000002", body)]))
    folder = fresh_dir(spark, "warc")
    archives.convert(spark, str(tmp_path), folder)
    assert {(r.record_type, r.payload_bytes) for r in archives.read_warc(spark, folder).collect()} == {("response", 4), ("revisit", 4)}
