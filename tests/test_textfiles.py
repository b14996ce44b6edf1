import os
import re

import pytest

from driftnet.plans import persona as jobs
from driftnet.sources.textfiles import numbered_lines

# Made-up text files with all kinds of line ends.
FILES = {
    "users_train.txt": "1||m||1990||北京\n2\r\n\r\n3||f\r\n",
    "fans_train.txt": "1 2 3\r1 4\n" + "\n" * 5 + "9 8 7",
    "statuses_valid.txt": "".join(f"{i},0,1,web,2026-01-01,text, with {'x' * (i % 37)} commas\r\n" for i in range(40)) + "7,1",
    "notes 1+1.md": " keep me \n",
    "empty.txt": "",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    for name, text in FILES.items():
        (path / name).write_bytes(text.encode())
    return str(path)


def want():
    rows = []
    for name, text in sorted(FILES.items()):
        lines = re.split("\r\n|\r|\n", text)
        rows += [(name.rsplit(".", 1)[0], i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)]
    return rows


@pytest.mark.parametrize("piece", [37, 500, 1 << 27])
def test_lines_do_not_depend_on_pieces(spark, folder, piece):
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    spark.conf.set("spark.sql.files.openCostInBytes", 8)
    try:
        rows = numbered_lines(spark, folder).sort("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(r["file"], r["pos"], r["line"]) for r in rows] == want()
    assert [r["line_id"] for r in rows] == list(range(len(rows)))


def test_tables_of_the_load(spark, folder, tmp_path):
    assert jobs.load_text_files(spark, folder, str(tmp_path)).count() == len(want())
    read = lambda name: spark.read.parquet(os.path.join(tmp_path, name))
    assert {(r["uid"], r["gender"]) for r in read("users").collect()} == {("1", "m"), ("2", None), ("3", "f")}
    assert {(r["uid"], r["fan"]) for r in read("fans").collect()} == {("1", "4"), ("9", "8"), ("9", "7")}
    assert read("statuses").count() == 40
    assert {(r["file"], r["line"]) for r in read("rejected_lines").collect()} == {("statuses_valid", "7,1"), ("notes 1+1", " keep me ")}
