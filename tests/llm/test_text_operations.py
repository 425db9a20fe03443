"""Operations that look at one text or page at a time."""

from __future__ import annotations

import base64
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tickerscope.llm import main_text, secrets, warc


def test_main_text_keeps_the_article_only():
    page = """<body><nav><a href=x>Menu</a></nav><div class="ad-box">Buy now, buy a lot of it</div>
      <article><h1>Title &amp; more</h1><p>A long paragraph
      with <b>bo</b>ld words and some length to it.<p>Short.<form><input>Mail</form>
      <div class="comments"><p>First!</div></article><footer>Imprint</footer></body>"""
    assert main_text.main_text(page) == (
        "Title & more A long paragraph with bold words and some length to it. Short.")


def test_main_text_without_article_element():
    page = ("<div id=sidebar><p>Links and links and links</div><div><div><p>" + "Plain words. " * 20
            + "</div><p>End.</div>")
    assert main_text.main_text(page).startswith("Plain words.")
    assert "Links" not in main_text.main_text(page)


@pytest.mark.parametrize("before, after", [
    ('<article class="post category-cookies tag-social">', "</article>"),
    ('<div class="elementor-widget elementor-widget-text-editor">', "</div>"),
    ("<article><div class=elementor-widget>", "</div></article>")])
def test_main_text_under_names_of_other_parts(before, after):
    words = "Plain words of an article. " * 8
    page = (f"<nav>Menu</nav>{before}<h2 class=section-header>Title</h2>{after}"
            f"{before}<p>{words}<p>Short.<p>{words}<div class=share><a>Send</a> <a>Like</a></div>{after}")
    one = page.replace(f"{after}{before}", "")
    assert main_text.main_text(one) == f"Title {words}Short. {words}".strip()
    if "<article" not in before:
        assert main_text.main_text(page) == f"Title {words}Short. {words}".strip()


@pytest.mark.parametrize("page", [None, "", "   ", "<p", "<script>x</script>", "<nav>a</nav>"])
def test_main_text_of_empty_pages(page):
    assert main_text.main_text(page) == ""


def _der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + content


def test_secrets_are_confirmed_by_structure():
    # All credentials here are made up for the test.
    numbers = b"".join(_der(2, bytes([7]) * n) for n in (64, 3, 64, 32, 32, 32, 32, 32))
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + numbers)).decode()
    token = ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=")
                     for p in ({"alg": "HS256"}, {"sub": "1"})) + ".c2ln"
    noise = base64.b64encode(bytes(range(200))).decode()
    kinds = [[k for k, _, _ in secrets.find_secrets(t)]
             for t in (f"a {key} b", f"a {token} b", f"a {noise} b")]
    assert kinds == [["private_key"], ["signed_token"], []]


def test_keys_between_other_lines_are_found():
    # All credentials here are made up for the test.
    numbers = b"".join(_der(2, bytes([7]) * n) for n in (64, 3, 64, 32, 32, 32, 32, 34))
    der = _der(0x30, _der(2, b"\0") + numbers)
    fields = (b"none", b"none", b"", None, b"public" * 9, b"private" * 20)
    openssh = b"openssh-key-v1\0" + b"".join(
        b"\0\0\0\1" if f is None else len(f).to_bytes(4, "big") + f for f in fields)
    for data in (der, openssh):
        key = base64.b64encode(data).decode().rstrip("=")
        wrapped = "\n".join(key[k:k + 64] for k in range(0, len(key), 64))
        for shown in (key, wrapped):
            text = f"Key:\n{shown}\nRegards\nAnn B."
            assert secrets.mask_secrets(text) == "Key:\n[SECRET]\nRegards\nAnn B."
            text = f"{'Q' * 44}\n{shown}\n{shown}\nRegards"
            assert secrets.mask_secrets(text) == f"{'Q' * 44}\n[SECRET]\n[SECRET]\nRegards"


def test_secret_patterns_and_masking():
    # Made-up credentials.
    text = "é Password: 'hunter22' token=abc " + "AKIA" + "Z" * 16 + " " + "0a" * 12
    assert secrets.find_secrets(text) == [("assign", 2, 21), ("access", 33, 53), ("hex", 54, 78)]
    assert secrets.mask_secrets(text) == "é [SECRET]' token=abc [SECRET] [SECRET]"
    assert secrets.find_secrets(None) == [] and secrets.mask_secrets("") == ""


def test_archives_round_trip_in_any_split(spark, tmp_path):
    same = "<p>same page</p>" * 100
    pages = spark.createDataFrame(
        [(1, "http://a/ü x", same, 0), (2, None, same, 0), (3, "u", None, 0), (4, "u", "", 0),
         (5, "u", "x" * 999, 0), (6, "u", "x" * 999, 0), (None, "u", "é" * 3000, 0)],
        "page_id long, url string, html string, payload int")
    archives = warc.write_archives(pages, str(tmp_path / "out"))
    for split in (37, 1 << 20):
        rows = {(r.record_id, r.record_type, r.refers_to_id, r.payload_bytes,
                 None if r.payload is None else bytes(r.payload).decode())
                for r in warc.read_archives(archives, split).collect()}
        name = "urn:page:"
        assert rows == {
            (name + "1", "revisit", name + "2", 1600, None), (name + "2", "response", None, 1600, same),
            (name + "3", "response", None, 0, ""), (name + "4", "response", None, 0, ""),
            (name + "5", "response", None, 999, "x" * 999),
            (name + "6", "response", None, 999, "x" * 999),
            (name, "response", None, 6000, "é" * 3000)}
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).isEmpty()


def test_records_of_other_archives():
    # Records as other writers make them, made up for the test.
    def record(kind: str, block: bytes, *fields: str) -> dict:
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", "warc-record-id: <urn:uuid:1>", *fields,
                            f"Content-Length: {len(block)}"])
        found = warc.parse_record(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
        assert found["record_type"] == kind and found["record_id"] == "urn:uuid:1"
        return found
    http = "Content-Type: application/http; msgtype=response"
    assert record("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields")["payload"] \
        == b"software: x\r\n"
    request = record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "Content-Type: application/http")
    assert request["payload"] == b"" and request["intact"] is None
    for digest, intact in (("sha1:" + hashlib.sha1(b"hello world").hexdigest(), True), ("sha1:" + "0" * 40, False),
                           ("md5:00", None)):
        chunked = record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
                         b"6\r\nhello \r\n5;x=1\r\nworld\r\n0\r\n\r\n", http, f"WARC-Payload-Digest: {digest}")
        assert (chunked["payload"], chunked["payload_bytes"], chunked["intact"]) == (b"hello world", 11, intact)
    plain = record("response", b"HTTP/1.0 200 OK\r\n\r\nbody", http)
    assert plain["payload"] == b"body" and plain["payload_digest"] == hashlib.sha1(b"body").hexdigest()
    revisit = record("revisit", b"", http, "WARC-Refers-To:\r\n <urn:uuid:0>")
    assert (revisit["refers_to_id"], revisit["payload"], revisit["payload_bytes"]) == ("urn:uuid:0", None, None)


def test_archives_are_read_in_parallel(spark, tmp_path):
    pages = spark.range(40).selectExpr("id page_id", "'u' url", "repeat(uuid(), 300) html").coalesce(1)
    archives = warc.write_archives(pages, str(tmp_path / "out"))
    size = archives.first().bytes
    read = warc.read_archives(archives, size // 20).withColumn("task", F.spark_partition_id())
    assert read.count() == 40 and read.select("task").distinct().count() > 5


def test_keys_in_other_files_are_found():
    # A key of made-up numbers, as JSON, YAML and an encoded PEM file hold it.
    numbers = b"".join(_der(2, bytes([7]) * n) for n in (64, 3, 64, 32, 32, 32, 32, 34))
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + numbers)).decode()
    lines = ["-----BEGIN RSA PRIVATE KEY-----", *(key[k:k + 64] for k in range(0, len(key), 64)),
             "-----END RSA PRIVATE KEY-----"]
    pem = "\n".join(lines)
    for shown in (json.dumps({"key": pem}), "key: |\n" + "".join(f"    {line}\n" for line in lines),
                  json.dumps({"key": pem.replace("\n", "\r\n")})):
        masked = secrets.mask_secrets(shown)
        assert "BEGIN RSA" in masked and masked.count("[SECRET]") == 1 and not any(line in masked for line in lines[1:-1])
    encoded = base64.b64encode(pem.encode()).decode()
    wrapped = "\n".join(encoded[k:k + 76] for k in range(0, len(encoded), 76))
    for shown in (encoded, wrapped):
        assert secrets.mask_secrets(f"data: {shown}\nother words") == "data: [SECRET]\nother words"
    public = base64.b64encode(pem.replace("PRIVATE", "PUBLIC").encode()).decode()
    assert secrets.find_secrets(public) == []


def test_whole_pages_keep_their_text():
    part = "<p>" + "Plain running text about markets, long enough to count as content. " * 3 + "</p>"
    text = " ".join(["Plain running text about markets, long enough to count as content." * 1] * 3)
    pages = {"<html><head><title>T</title><body>" + part * 2: f"{text} {text}",
             "<head><meta charset=x>" + part: text,
             "<body><form action=/><nav>Home</nav>" + part * 2 + "<input></form>": f"{text} {text}",
             "<body>" + part + "<form><p>Leave a reply here</p><input></form>": text,
             "<article><header><h1>Big news</h1><a>Ann</a> <a>Share</a></header>" + part + "</article>":
                 f"Big news {text}"}
    for page, expected in pages.items():
        assert main_text.main_text(page) == expected, page
    assert len(main_text.main_text("<div>open words " * 20_000)) > 200_000
