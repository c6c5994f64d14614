"""Archives: exact round trip of odd pages, and salvage of records from files damaged on purpose."""

import base64
import gzip
import hashlib
import random

from cohortspark.llm.archives import EMPTY, page_records, read_archives, read_records, record, write_archives


def test_round_trip(spark, tmp_path):
    big, small = "é\r\n\r\nWARC/1.1\r\n\0" * 200, "x" * 999
    rows = [(1, "http://a/é b\n", big), (2, None, big), (7, "u", big), (3, "u", small), (4, "u", small), (5, "u", None), (6, "u", ""),
            (None, "u", big), (None, "u", None), (8, "u", "y" * 1000), (9, "u", "y" * 1000), (9, "u", "y" * 1000)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int").repartition(3)
    write_archives(page_records(df), str(tmp_path / "w"), 600)
    got = read_archives(spark, str(tmp_path / "w")).collect()
    assert not [r for r in got if r.problem]
    want = []
    for page, _, html in rows:
        raw = (html or "").encode()
        to = max(p for p, _, h in rows if p and h == html) if page and len(raw) >= 1000 else page
        want.append((f"<urn:page:{page or ''}>", len(raw), hashlib.sha1(raw).hexdigest(), "response" if to == page else "revisit",
                     None if to == page else f"<urn:page:{to}>", raw if to == page else None))
    have = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(have, key=repr) == sorted(want, key=repr)


def make(i, packed):
    payload = random.Random(i).randbytes(300)
    raw = record(i, "u", payload, hashlib.sha1(payload).hexdigest(), None)
    return gzip.compress(raw, mtime=0) if packed else raw


def test_salvage_after_damage():
    rng = random.Random(2)
    for packed in (True, False):
        for _ in range(60):
            parts = [make(i, packed) for i in range(6)]
            hit = rng.randrange(6)
            how = rng.randrange(3)
            at = rng.randrange(len(parts[hit]) - 12)
            if how == 0:  # flipped byte
                parts[hit] = parts[hit][:at] + bytes([parts[hit][at] ^ 0x55]) + parts[hit][at + 1 :]
            elif how == 1:  # lost bytes
                parts[hit] = parts[hit][:at] + parts[hit][at + 9 :]
            else:  # foreign bytes before the record
                parts[hit] = b"\x1f\x8b\x08junk WARC/1.1\r\n" + parts[hit]
            data = b"".join(parts)
            rows = list(read_records(data))
            found = {r[2] for r in rows if r[9] is None}
            assert {f"<urn:page:{i}>" for i in range(6) if i != hit} <= found
            assert how != 2 or len(found) == 6
            assert sum(r[1] for r in rows) == len(data) and [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_older_version_and_members_with_several_records():
    raw = [make(i, False) for i in range(5)]
    old = [x.replace(b"WARC/1.1", b"WARC/1.0", 1) for x in raw]
    names = [f"<urn:page:{i}>" for i in range(5)]
    for data in (b"".join(old), b"".join(gzip.compress(x) for x in old), gzip.compress(b"".join(old)), gzip.compress(b"".join(raw))):
        rows = list(read_records(data))
        assert [r[2] for r in rows] == names and not any(r[9] for r in rows)
        assert sum(r[1] for r in rows) == len(data)
    # Foreign bytes and a record damaged on purpose inside a member, with whole members around it.
    data = gzip.compress(raw[0]) + gzip.compress(b"junk" + old[1] + raw[2][:-50] + raw[3]) + gzip.compress(old[4])
    rows = list(read_records(data))
    assert [r[2] for r in rows if not r[9]] == [names[i] for i in (0, 1, 3, 4)] and len([r for r in rows if r[9]]) == 2
    assert sum(r[1] for r in rows) == len(data) and [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_damaged_fields_and_other_kinds():
    # Records damaged on purpose in one field each, between two whole ones.
    whole, payload = make(1, False), b"plain text\r\n\r\nwith a blank line"
    revisit = record(2, "u", b"x", hashlib.sha1(b"x").hexdigest(), 1)
    lines = revisit.split(b"\r\n")
    named = lambda key, value: b"\r\n".join(key + b": " + value if x.lower().startswith(key.lower() + b":") else x for x in lines)
    for bad in (named(b"WARC-Payload-Digest", b"sha1:not base32!"), named(b"WARC-Payload-Digest", b"sha1:AAA"), named(b"Content-Length", b"9" * 5000),
                named(b"Content-Length", b"-1"), named(b"Content-Length", b"")):
        rows = list(read_records(whole + bad + whole))
        assert [r[2] for r in rows if not r[9]] == ["<urn:page:1>"] * 2 and len([r for r in rows if r[9]]) == 1
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    resource = b"\r\n".join([b"WARC/1.0", b"WARC-Type: resource", b"WARC-Record-ID: <urn:r>", b"WARC-Payload-Digest: sha1:" + digest,
                             b"Content-Type: text/plain", b"Content-Length: %d" % len(payload), b"", payload, b"", b""])
    (row,) = read_records(resource)
    assert (row[2], row[3], row[7], row[8], row[9]) == ("<urn:r>", "resource", len(payload), payload, None)


def test_empty_archives(spark, tmp_path):
    assert list(read_records(b"")) == [] and list(read_records(EMPTY)) == []
    write_archives(page_records(spark.createDataFrame([], "page_id long, url string, html string")), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0
