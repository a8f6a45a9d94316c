"""Landing-folder lines keep their bytes and their places in the file."""

import os

from clickmart.session import new_work_dir
from clickmart.streaming.ingest_stream import read_landing_lines


def _read(spark, folder, name):
    query = (read_landing_lines(spark, folder).writeStream.format("memory").queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sorted((os.path.basename(r.topic), r.offset, bytes(r.value)) for r in spark.table(name).collect())


def _landing(spark, files):
    folder = new_work_dir(spark, "landing")
    for name, content in files.items():
        with open(os.path.join(folder.removeprefix("file:"), name), "wb") as f:
            f.write(content)
    return folder


def test_line_identities(spark):
    # Made-up payload lines for the test, one of them deliberately not UTF-8.
    folder = _landing(spark, {"a.txt": b'{"x": 1}\n\n{"y": "\xff"}\n', "b.txt": b'{"z": 3}', "c.txt": b""})
    assert _read(spark, folder, "landing_lines_test") == [
        ("a.txt", 0, b'{"x": 1}'), ("a.txt", 9, b""), ("a.txt", 10, b'{"y": "\xff"}'), ("b.txt", 0, b'{"z": 3}')]


def test_a_file_read_by_several_tasks(spark):
    lines = [b"x" * (i % 7) + str(i).encode() for i in range(500)]
    folder = _landing(spark, {"a.txt": b"\n".join(lines)})
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        got = _read(spark, folder, "split_landing_test")
    finally:
        spark.conf.set(key, before)
    assert [value for _, _, value in got] == lines
    assert len({place for _, place, _ in got}) == len(lines)
