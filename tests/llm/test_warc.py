import random
import zlib
from hashlib import sha1

from paddock.llm.warc import archived_pages, read_archives, read_records, record, write_pages


def test_pages_come_back_from_their_archives(spark, medium):
    pages = spark.read.parquet(f"{medium}/pages.parquet").collect()
    largest = {}
    for p in pages:
        largest[p.html] = max(p.page_id, largest.get(p.html, p.page_id))
    found = {tuple(r) for r in archived_pages(spark, medium).collect()}
    assert found == {
        (p.page_id, len(b), sha1(b).hexdigest(), *(("revisit", top) if len(b) >= 1000 and top != p.page_id else ("response", None)))
        for p in pages for b, top in [((p.html or "").encode(), largest[p.html])]}


def test_odd_pages(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a", big), (2, None, big), (3, "b\r\nX: y", None), (4, "c", ""), (None, "d", "x"), (5, "e", "s"), (6, "f", "s"),
            (7, "g", "noise " * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_pages(pages, f"{tmp_path}/pages")
    found = {r.record_id: r for r in read_archives(spark, f"{tmp_path}/pages").collect()}
    assert len(found) == 8 and all(r.damage is None for r in found.values())
    assert found["<urn:page:1>"].refers_to == "<urn:page:2>" and found["<urn:page:1>"].payload_bytes == 1200
    assert bytes(found["<urn:page:2>"].payload).decode() == big and bytes(found["<urn:page:7>"].payload) == rows[7][2].encode()
    assert found["<urn:page:3>"].payload_bytes == 0 and found["<urn:page:5>"].record_type == found["<urn:page:6>"].record_type == "response"
    write_pages(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").collect() == []


def archive(n, packed):
    rng = random.Random(6)
    out = []
    for i in range(n):
        html = bytes(rng.choice(b"abcdefgh <>") for _ in range(rng.randint(0, 3000)))
        plain = record(i, "http://x", html, sha1(html).hexdigest(), None, "2024-01-01T00:00:00Z")
        out.append(zlib.compress(plain, wbits=31) if packed else plain)
    return out


def test_records_around_damage_are_salvaged_and_the_gap_is_reported():
    for packed in (True, False):
        records = archive(30, packed)
        starts = [sum(map(len, records[:i])) for i in range(31)]
        whole = b"".join(records)
        assert [r["record_id"] for r in read_records(whole)] == [f"<urn:page:{i}>" for i in range(30)]
        # Damage made up for the test: flipped bytes, a hole, and a cut end.
        broken = bytearray(whole)
        for at in range(starts[5] + 40, starts[5] + 60):
            broken[at] ^= 0x55
        hole = starts[12] + 10
        found = list(read_records(bytes(broken[:hole] + broken[starts[14] - 7:starts[29] + 50])))
        ids = [r["record_id"] for r in found if "damage" not in r]
        assert ids == [f"<urn:page:{i}>" for i in range(29) if i not in (5, 12, 13)]
        gaps = [(r["offset"], r["length"]) for r in found if "damage" in r]
        assert gaps[:2] == [(starts[5], len(records[5])), (starts[12], 17)] and len(gaps) == 3
        assert sum(r["length"] for r in found) == hole + starts[29] + 50 - starts[14] + 7


def test_archives_gzipped_as_a_whole():
    records = archive(20, False)
    whole = zlib.compress(b"".join(records), wbits=31)
    found = list(read_records(whole + archive(1, True)[0]))
    assert [r["record_id"] for r in found] == [f"<urn:page:{i}>" for i in [*range(20), 0]]
    assert {(r["offset"], r["length"]) for r in found[:20]} == {(0, len(whole))} and found[20]["offset"] == len(whole)
    # A record damaged for the test before the archive was packed.
    records[7] = records[7][:30] + b"?" * 40 + records[7][70:]
    found = list(read_records(zlib.compress(b"".join(records), wbits=31)))
    assert [r.get("record_id") for r in found] == [None if i == 7 else f"<urn:page:{i}>" for i in range(20)]
    assert found[7]["damage"]
