import io
import zipfile
from hashlib import sha256

import pytest

from hierforecast.llm import web_archive
from hierforecast.llm.stages import Stages
from hierforecast.llm.web_archive import read_archives, read_directory, write_archives

LONG = "<p>" + "é" * 60 + "\r\n\r\n</p>"


@pytest.mark.parametrize("zip64", [False, True])
def test_directory_matches_the_standard_library(zip64, monkeypatch):
    if zip64:  # has small archives written as if they were large
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.comment = b"a comment"
        for i in range(4):
            z.writestr(zipfile.ZipInfo(f"ä{i}.txt"), f"content {i} " * 9)
        z.writestr("packed", "x" * 999, zipfile.ZIP_DEFLATED)
    members = read_directory(file)
    for i in range(4):
        m = members[f"ä{i}.txt"]
        assert m.stored and file.getvalue()[m.start:m.start + m.size].decode() == f"content {i} " * 9
    assert not members["packed"].stored
    with pytest.raises(ValueError):
        read_directory(io.BytesIO(b"no archive"))


@pytest.mark.parametrize("small", [False, True])
def test_pages_survive_the_round_trip(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 400)
        monkeypatch.setattr(web_archive, "RANGE_BYTES", 300)
    rows = [(5, "http://a/\nb", LONG), (3, None, LONG), (9, "u", LONG), (1, "u", "short"), (2, "u", "short"), (4, "", None), (6, "u", ""),
            (None, "u", LONG), (7, "u", "x" * 300_000), (8, "u", "y" * 100), (10, "u", "y" * 100), (11, "u", "z" * 99), (12, "u", "z" * 99), (3, "u", LONG)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    stages = Stages(spark, "test")
    got = read_archives(write_archives(pages, f"{stages.path}/archives", stages)).collect()
    first = {5: 3, 9: 3, 10: 8}
    expected = [(i, len((h or "").encode()), sha256((h or "").encode()).hexdigest(), "revisit" if i in first else "response", first.get(i), None if i in first else (h or "").encode())
                for i, _, h in rows]
    found = [(*r.asDict().values(),) for r in got]
    assert sorted([(i, *rest[:-1], None if rest[-1] is None else bytes(rest[-1])) for i, _, *rest in found], key=str) == sorted(expected, key=str)
    assert {r.url for r in got} == {"http://a/%0Ab", None, "u", ""}


def test_no_pages(spark):
    stages = Stages(spark, "test")
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{stages.path}/archives", stages)).count() == 0
