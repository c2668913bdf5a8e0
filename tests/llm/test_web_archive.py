import io
import zipfile

import pytest

from roomsense.llm.web_archive import INDEX, package, parse_record, read_packages, read_records, sha1_base32, stored_members, warc_record, write_packages


class Bytes:
    def __init__(self, data):
        self.data, self.read = data, 0

    def size(self):
        return len(self.data)

    def read_at(self, length, offset):
        self.read += length
        return self.data[offset:offset + length]


def test_round_trip(spark, tmp_path):
    html = [None, "", "a", "é\r\n\r\nb" * 300, "a", "x" * 5000, None, "WARC/1.1\r\n\r\n"] + [f"page {i}" * 40 for i in range(20)]
    pages = spark.createDataFrame([(i, None if i % 3 else f"http://example.com/{i} x", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, path int")
    folder = f"file://{tmp_path}/archive"
    packages = write_packages(pages.repartition(2), folder, 1000)
    assert packages.count() > 4
    rows = {r.page_id: r for r in read_packages(packages, folder).collect()}
    first = {}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        origin = first.setdefault(payload, i)
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), sha1_base32(payload))
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if origin == i else ("revisit", origin))
    assert len(rows) == len(html)
    assert read_packages(write_packages(pages.where("false"), folder), folder).count() == 0


def test_single_records_are_read_by_range():
    data = Bytes(package([(i, warc_record(i, "u", bytes([65 + i]) * 200_000 + str(i).encode(), None, "2026-01-01T00:00:00Z")) for i in range(20)]))
    (page_id, record), = read_records(data, {7})
    assert page_id == 7 and parse_record(record)[2].endswith(b"H7")
    assert data.read < 70_000


def test_members_of_a_zip64_file():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        with z.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
            member.write(b"stored")
        z.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        for i in range(66_000):  # more entries than the classic count can say
            z.writestr(f"m{i}", b"")
    members = stored_members(Bytes(out.getvalue()))
    at, length = members[INDEX]
    assert out.getvalue()[at:at + length] == b"stored" and "packed" not in members and len(members) == 66_001
    with pytest.raises(ValueError):
        stored_members(Bytes(b"no archive"))
