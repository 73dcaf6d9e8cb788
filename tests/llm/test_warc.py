"""Archives give back exactly what was written to them."""

import base64
import gzip
import hashlib
import random

from salesmart.llm import warc

PAGES = [(5, "http://b.org/x", "<p>same</p>"), (3, "http://a.org/x?y#z", "<p>same</p>"), (9, "http://a.org/x", "<p>same</p>"), (1, "http://A.b.org/", None),
         (2, "http://a.b.org/", ""), (4, "no url", "WARC/1.1\r\n\r\né\r\n\r\nWARC/1.1\r\n"), (6, None, "x" * 100_000), (7, "http://c/\r\nWARC-Type: revisit", "y"),
         (None, "http://d/", "z"), (8, "http://d/", "\n"), (8, "http://d/", "\n")]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{scratch}/a", records_per_file=2)
    got = warc.capture_history(spark, f"{scratch}/a").collect()
    first = {}
    for i, _, html in PAGES:
        first[html or ""] = min(first.get(html or "", i), i) if i else i
    want = []
    for i, _, html in PAGES:
        raw = (html or "").encode()
        revisit = i != first[html or ""]
        want.append((i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if revisit else "response", first[html or ""] if revisit else None))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)
    keys = [(r.url_key, r.captured_at) for r in got]
    assert keys == sorted(keys) and "org,b,a)/" in {k for k, _ in keys}


def test_one_record_is_read_by_its_place(spark, scratch):
    pages = [(i, f"http://a.org/{i}", f"<p>{i}</p>" * i) for i in range(40)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/d")
    for r in warc.capture_history(spark, f"{scratch}/d").collect():
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            record = gzip.decompress(archive.read(r.length)).decode()
        assert record.startswith("WARC/1.1\r\n") and record.endswith(f"\r\n\r\n{pages[r.page_id][2]}\r\n\r\n") and record.count("WARC/1.1") == 1


def test_members_of_any_size():
    records = [b"x", b"y" * (1 << 24), bytes(range(256)) * 3000, b"z" * 100]
    raw = b"".join(warc._packed(r) + b"\0" for r in records)
    assert [data for _, _, data in warc._members(raw)] == records and gzip.decompress(raw) == b"".join(records)


def test_small_payloads_can_be_kept(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/b", smallest_revisit=3)
    assert {r.page_id: r.record_type for r in warc.capture_history(spark, f"{scratch}/b").collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_loser_tree_merges_any_runs():
    rng = random.Random(3)
    for k in range(9):
        runs = [sorted(((str(rng.randrange(9)), "t", rng.choice([None, 1, 2])) for _ in range(rng.randrange(6))), key=warc._order) for _ in range(k)]
        merged = list(warc.merge_runs(runs))
        assert [warc._order(r) for r in merged] == sorted(warc._order(r) for run in runs for r in run)


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/c")
    assert warc.capture_history(spark, f"{scratch}/c").count() == 0
