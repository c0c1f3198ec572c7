"""ARC to WARC: hand-made archives of both versions, copies, odd payloads and damage.  All pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import os
import re

from fleetlens.llm import jobs, web_archives

V1 = ("1 0", "URL IP-address Archive-date Content-type Archive-length", "{url} 10.0.0.1 {date} text/html {n}")
V2 = ("2 0", "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
      "{url} 10.0.0.1 {date} text/html 200 - - 0 old.arc {n}")


def _arc(version, records, packed=False):
    """An archive's bytes; ``records`` are (url, date, block)."""
    number, fields, line = version
    about = f"{number} test\n{fields}\n"
    out = line.format(url="filedesc://old.arc", date="20010101000000", n=len(about)).encode() + b"\n" + about.encode()
    for url, date, block in records:
        out += b"\n" + line.format(url=url, date=date, n=len(block)).encode() + b"\n" + block
    return gzip.compress(out) if packed else out


def _page(number, payload, end=b"\r\n"):
    return end.join([b"HTTP/1.0 200 OK", b"X-Page-ID: %d" % number, b"", b""]) + payload


def _save(folder, **archives):
    os.makedirs(folder)
    for name, content in archives.items():
        with open(f"{folder}/{name}.arc", "wb") as file:
            file.write(content)
    return str(folder)


LONG = b"<p>" + b"same page " * 20
BYTES = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\nhttp://x 10.0.0.1 20010101000000 text/html 5\n"


def test_pages_of_both_versions(spark, tmp_path):
    pages = {9: LONG, 4: LONG, 7: LONG, 1: b"short", 2: b"short", 3: b"", 5: BYTES, 6: b"x" * (17 << 20), 8: "ж\n".encode() * 60, 10: BYTES}
    blocks = [(f"http://a.example/a page {i}", "20020304050607", _page(i, p, b"\n" if i == 8 else b"\r\n")) for i, p in pages.items()]
    folder = _save(tmp_path / "arc", one=_arc(V1, blocks[:4]), two=_arc(V2, blocks[4:], packed=True), none=_arc(V2, []), empty=b"")
    found = jobs.archived_pages(spark, folder, str(tmp_path / "warc"))
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i] if len(pages[i]) >= 100 else i, i)
    expected = []
    for i, p in pages.items():
        kept = first[p if len(p) >= 100 else i]
        expected.append((i, len(p), hashlib.sha256(p).hexdigest(), "response" if kept == i else "revisit", None if kept == i else kept))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_written_archives_follow_the_format(spark, tmp_path):
    folder = _save(tmp_path / "arc", one=_arc(V1, [("http://a.example/ü x", "200203040506", _page(i, LONG)) for i in (1, 2)] + [("dns:a.example", "bad", b"10.0.0.1")]))
    jobs.archived_pages(spark, folder, str(tmp_path / "warc"))
    raw = b"".join(gzip.decompress(open(f"{tmp_path}/warc/{f}", "rb").read()) for f in os.listdir(tmp_path / "warc") if f.endswith(".warc.gz"))
    heads = []
    while raw:
        head, _, rest = raw.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        assert lines[0] == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
        heads.append(fields)
        raw = rest[size + 4 :]
    kinds = {f["WARC-Type"]: f for f in heads}
    assert sorted(f["WARC-Type"] for f in heads) == ["resource", "response", "revisit", "warcinfo"]
    assert kinds["revisit"]["WARC-Refers-To"] == kinds["response"]["WARC-Record-ID"]
    assert kinds["response"]["WARC-Date"] == "2002-03-04T05:06:00Z" and kinds["resource"]["WARC-Date"] == "2001-01-01T00:00:00Z"
    assert kinds["response"]["WARC-Target-URI"] == "http://a.example/ü%20x"
    assert all(re.fullmatch(r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", f["WARC-Record-ID"]) for f in heads)
    assert len({f["WARC-Record-ID"] for f in heads}) == 4


def test_a_second_run_makes_the_same_records(spark, tmp_path):
    folder = _save(tmp_path / "arc", one=_arc(V1, [("http://a.example/", "20020304050607", _page(i % 3, LONG)) for i in range(6)]))
    runs = [web_archives.convert_archives(spark, folder, str(tmp_path / name)).drop("archive").collect() for name in "ab"]
    assert sorted(map(tuple, runs[0]), key=repr) == sorted(map(tuple, runs[1]), key=repr)
    assert sum(r.type == "response" for r in runs[0]) == 1


def test_damage_is_reported_and_earlier_records_stay(spark, tmp_path):
    whole = _arc(V1, [(f"http://a.example/{i}", "20020304050607", _page(i, LONG)) for i in range(3)])
    folder = _save(tmp_path / "arc", cut=whole[:-5], junk=b"no archive\n", packed=gzip.compress(whole)[:-30], lengthless=_arc(V1, []) + b"\nhttp://x 1 2 3 many\n")
    records = web_archives.read_arc(web_archives.archive_files(spark, folder)).collect()
    assert sorted({r.archive for r in records if r.problem}) == ["cut.arc", "junk.arc", "lengthless.arc", "packed.arc"]
    assert sum(r.archive == "cut.arc" and r.problem is None for r in records) == 3  # the description and two pages
    assert {r.page_id for r in jobs.archived_pages(spark, folder).collect()} >= {0, 1}


def test_an_empty_folder_gives_nothing(spark, tmp_path):
    assert jobs.archived_pages(spark, _save(tmp_path / "arc")).collect() == []
