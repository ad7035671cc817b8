"""Work on one large text file or date is shared by several tasks; all rows are made up for the test."""

import datetime as dt

import pytest

from cashflux.operators import parts
from cashflux.sources.text_files import read_text, write_file_each


@pytest.fixture
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 10)
    sizes = {"spark.sql.files.maxPartitionBytes": "150b", "spark.sql.files.openCostInBytes": "0"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name in sizes:
        spark.conf.unset(name)


def test_a_file_is_written_and_read_by_several_tasks(spark, tmp_path, small_blocks):
    texts = ['a;"b"', "two\r\nlines\n", '"\n"', "x\n\n" * 60, "", "plain", '";"\n']
    rows = [("one.csv", i, texts[i % 7] or None) for i in range(70)]
    folder = str(tmp_path)
    assert write_file_each(spark.createDataFrame(rows, "f string, i int, t string"), "f", folder, ["i"], ";") == ["one.csv"]
    assert (tmp_path / "one.csv").read_text().count('"i";"t"') == 1
    back = read_text(spark, f"{folder}/one.csv", "i int, t string", ";", "f")
    assert back.rdd.getNumPartitions() > 5
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_a_quote_inside_a_plain_value_opens_nothing(spark, tmp_path, small_blocks):
    lines = [f'{i};5" pipe;"two\nlines"' if i % 3 else f"{i};;x" for i in range(40)]
    (tmp_path / "a.csv").write_text("\n".join(["i;size;t", *lines]))
    back = read_text(spark, str(tmp_path / "a.csv"), "i int, size string, t string", ";").orderBy("i").collect()
    assert [tuple(r) for r in back] == [(i, '5" pipe', "two\nlines") if i % 3 else (i, None, "x") for i in range(40)]


def test_lines_are_joined_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"i";"t"\n' + "".join(f'"{i}";"two\n\nlines"\n\n' for i in range(25_000)))
    back = read_text(spark, str(tmp_path / "a.csv"), "i int, t string", ";")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan
    assert back.where("t = 'two\n\nlines'").agg({"i": "sum"}).first()[0] == sum(range(25_000)) and back.count() == 25_000


def test_a_value_across_blocks_comes_back_whole(spark, tmp_path, small_blocks):
    (tmp_path / "a.csv").write_text("i;t\n" + "\n".join(f"{i};plain" for i in range(100)))
    (tmp_path / "b.csv").write_text('i;t\n\n100;"' + "long\n" * 200 + '"\n\n101;x\n102;"never closed\n')
    back = read_text(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], "i int, t string", ";", "file")
    found = sorted(tuple(r) for r in back.collect())
    assert found[:100] == [("a.csv", i, "plain") for i in range(100)]
    assert found[100:102] == [("b.csv", 100, "long\n" * 200), ("b.csv", 101, "x")] and [r[:2] for r in found[102:]] == [("b.csv", 102)]
