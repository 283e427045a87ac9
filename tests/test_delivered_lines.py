"""Lines of delivered files and archives: numbering across pieces, and archives that can't be read."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from quarry.plans.deliveries import delivered_file_line_numbers, expand_wine_archives

NOW = dt.datetime(2026, 3, 1)


def plain_lines(text: str) -> list[str]:
    """The lines of a text: a carriage return belongs to the line end only before a line feed."""
    text = text.removeprefix("\ufeff")
    parts = text.split("\n")
    return [p.removesuffix("\r") for p in parts[:-1]] + ([parts[-1]] if parts[-1] else [])


# Contents made up for the test, with every kind of line end.
TEXTS = ["", "\ufeff", "a\n", "a", "a\r", "a\r\n", "a\r\r\n\nb\rc\r\n\n", "\n", "\ufeff\n", "\ufeffx,\"y\n\ufeffz ", "\r\n\r", "\n\n",
         *["".join(f"line {i},é{'x' * (i % 40)}{'\r' * (i % 3)}\n" for i in range(k * 900)) for k in (1, 2)]]


@pytest.mark.parametrize("piece", ["3000", "128m"])
def test_numbers_do_not_depend_on_the_pieces(spark, tmp_path, piece):
    for name, texts in (("trip_files", TEXTS), ("gradebook_files", TEXTS[::-1])):
        rows = [(f"in/{i}: {'long' * 80}=%2F.csv", NOW, t) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content string").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        got = sorted(map(tuple, delivered_file_line_numbers(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((name, f"in/{i}: {'long' * 80}=%2F.csv", n, line)
                         for name, texts in (("trip_files", TEXTS), ("gradebook_files", TEXTS[::-1]))
                         for i, text in enumerate(texts) for n, line in enumerate(plain_lines(text), 1))


def zipped(members, method=zipfile.ZIP_DEFLATED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return out.getvalue()


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_broken_archives_are_set_aside(spark, tmp_path):
    # Archives made up for the test, some deliberately damaged.
    good = zipped([("samples/", ""), *((f"samples/{i}.csv", text) for i, text in enumerate(TEXTS)), ("notes", "old\n"), ("notes", "new\n")])
    stored = bytearray(zipped([("first.csv", "kept\n" * 50), ("second.csv", "damaged\n" * 50)], zipfile.ZIP_STORED))
    stored[stored.index(b"damaged") + 9] ^= 1
    contents = {"good": good, "cut": good[:len(good) // 2], "empty": b"", "text": b"no archive", "flipped": bytes(stored), "none": zipped([])}
    spark.createDataFrame([(k, NOW, bytearray(v)) for k, v in contents.items()], "path string, modified_at timestamp_ntz, content binary"
                          ).write.parquet(f"{tmp_path}/wine_archives.parquet")
    lines, unreadable = expand_wine_archives(spark, str(tmp_path))
    expected = [(f"samples/{i}.csv", n, line) for i, text in enumerate(TEXTS) for n, line in enumerate(plain_lines(text), 1)]
    assert sorted(map(tuple, lines.collect())) == sorted(("good", NOW, *row) for row in [*expected, ("notes", 1, "new")])
    reasons = {r.archive: r.error for r in unreadable.collect()}
    assert set(reasons) == {"cut", "empty", "text", "flipped"} and "second.csv" in reasons["flipped"]
