import gzip
import os

import pytest

from gridcast.llm import archives

# Made-up legacy archives: version 1 with plain and HTTP records, version 2 with more fields.
V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def http(number, body):
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\nNumber: %d\r\n\r\n" % number + body


def arc(version, records):
    two = version == 2
    block, rest = (V2, b" 200 - - 0 t.arc") if two else (V1, b"")
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain" + rest + b" %d\n" % len(block) + block + b"\n"
    for url, date, content in records:
        out += url + b" 192.0.2.7 " + date + b" text/html" + rest + b" %d\n" % len(content) + content + b"\n"
    return out


def test_both_versions_convert_and_read_back(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/arc/deep")
    latin = "naïve\r\n\r\nWARC/1.0\r\n".encode("latin-1")
    first = arc(1, [(b"http://a.example/x y", b"20010203040506", http(5, latin)), (b"http://a.example/2", b"2001", http(9, b"")), (b"dns:a", b"x", b"raw \xff bytes")])
    second = arc(2, [(b"http://b.example/", b"20240229235959", http(2, latin)), (b"http://b.example/e", b"20240229235959", http(1, b""))])
    for name, data in (("one.arc", first), ("deep/two.arc", second), ("deep/none.arc", b"")):
        with open(f"{scratch_dir}/arc/{name}", "wb") as out:
            out.write(data)
    archives.convert_archives(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc", "Number")
    rows = {r["url"]: r for r in archives.read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert {url: r["record_type"] for url, r in rows.items()} == {
        "http://a.example/x y": "revisit", "http://b.example/": "response", "http://a.example/2": "revisit", "http://b.example/e": "response", "dns:a": "response"
    }
    assert bytes(rows["http://b.example/"]["payload"]) == latin and bytes(rows["dns:a"]["payload"]) == b"raw \xff bytes"
    assert rows["http://a.example/x y"]["refers_to_id"] == rows["http://b.example/"]["record_id"]
    assert rows["http://a.example/x y"]["payload_digest"] == archives.payload_digest(latin)
    assert rows["http://b.example/"]["date"] == "2024-02-29T23:59:59Z" and rows["dns:a"]["date"] == "1970-01-01T00:00:00Z"
    report = {r["number"]: r[1:] for r in archives.payload_report(archives.read_warc(spark, f"{scratch_dir}/warc"), "Number").collect()}
    same, empty = archives.payload_digest(latin), archives.payload_digest(b"")
    assert report[5] == (len(latin), same, "revisit", 2) and report[2] == (len(latin), same, "response", None)
    assert report[9] == (0, empty, "revisit", 1) and report[1] == (0, empty, "response", None)
    files = [f for f in os.listdir(f"{scratch_dir}/warc") if f.startswith("part-")]
    assert all(gzip.open(f"{scratch_dir}/warc/{f}").read(9) in (b"WARC/1.0\r", b"") for f in files)


def test_broken_archives_are_refused():
    good = arc(1, [(b"http://a.example/", b"20010203040506", b"abc")])
    assert [content for _, _, content in archives.arc_records(good)] == [b"abc"]
    for bad in (good[:-3], good.replace(b" 3\n", b" x\n"), good.replace(b"1 0 Test", b"9 0 Test")):
        with pytest.raises(ValueError):
            list(archives.arc_records(bad))
