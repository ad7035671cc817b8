"""Delimited text files that other programs read: one file for each value of a column.

Files may be large, so several tasks write one file and several tasks read it.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashflux.operators.parts import in_parts

# Every value is quoted and quotes are doubled, so that line breaks, separators and
# outer blanks come back as they were.  Empty text and null are both an empty value.
VALUE_OPTIONS = {
    "quoteAll": True, "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
TEXT_OPTIONS = {"header": True, "encoding": "UTF-8", **VALUE_OPTIONS}


def write_file_each(rows: DataFrame, names: str, folder: str, order: Sequence[str] = (), sep: str = ",") -> list[str]:
    """Write ``rows`` without the column ``names`` to one ordered text file for each of its values; returns the names.

    On a mounted disk several tasks write the parts of a large file and then copy them to
    their places in it.  Other file systems can't write inside a file: there, a file is the
    work of one task.
    """
    spark = rows.sparkSession
    parts = f"{folder}/_parts-{uuid.uuid4().hex[:10]}"
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(parts).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    mounted = fs.getUri().getScheme() == "file"
    dealt = in_parts(rows, names, *order) if mounted else rows.repartition(names).sortWithinPartitions(names, *order)
    dealt.write.partitionBy(names).options(**TEXT_OPTIONS, sep=sep).csv(parts)
    files: dict[str, list] = {}
    for found in sorted(fs.globStatus(path_of(f"{parts}/{names}=*/part-*")), key=lambda f: f.getPath().getName()):
        name = unquote(found.getPath().getParent().getName().removeprefix(f"{names}="))
        files.setdefault(name, []).append(found)
    pieces = []
    for name, found in files.items():
        if len(found) > 1:
            pieces += _places([(f.getPath().toUri().getPath(), f.getLen()) for f in found], path_of(folder, name).toUri().getPath())
        elif not fs.rename(found[0].getPath(), path_of(folder, name)):
            raise FileExistsError(f"cannot write {folder}/{name}")
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(_copy_piece)
    fs.delete(path_of(parts), True)
    return sorted(files)


def _places(parts: list[tuple[str, int]], target: str) -> list[tuple[str, int, str, int]]:
    """Per part: its path, the bytes to skip (the header, but for the first), and its file and place there."""
    with open(parts[0][0], "rb") as first:
        header = len(first.readline())
    with open(target, "xb"):
        pieces, end = [], 0
    for path, size in parts:
        skipped = header if end else 0
        pieces.append((path, skipped, target, end))
        end += size - skipped
    return pieces


def _copy_piece(piece: tuple[str, int, str, int]) -> None:
    """Copy a part to its place; a repeated task writes the same bytes again."""
    path, skipped, target, start = piece
    with open(path, "rb") as part, open(target, "r+b") as whole:
        part.seek(skipped)
        whole.seek(start)
        shutil.copyfileobj(part, whole, 1 << 20)


def header_of(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """The column names in a file's first record."""
    return spark.read.options(**TEXT_OPTIONS, sep=sep, multiLine=True).csv(path).columns


def read_text(spark: SparkSession, paths: str | list[str], schema: StructType | str, sep: str = ",",
              name: str | None = None) -> DataFrame:
    """Read such files with the given types; the column ``name``, if any, gets the name of each row's file."""
    if isinstance(schema, StructType):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    values = F.from_csv("record", schema, {**VALUE_OPTIONS, "sep": sep, "multiLine": True})
    file = [F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B"))).alias(name)] if name else []
    return _records(spark, paths, sep).select(*file, values.alias("v")).select(*([name] if name else []), "v.*")


def _records(spark: SparkSession, paths: str | list[str], sep: str) -> DataFrame:
    """``file`` and ``record`` text of every record but the headers.

    A file is read in blocks by line.  Whether a block starts inside a quoted value, and
    after how many records, follows from the blocks before it: a first pass finds what each
    block does to both.  A second pass puts the lines of each record together.  Only where a
    value goes over the border of a block, a third collects the pieces of those records.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        _left_open(F.col("value"), sep).alias("opens"), _left_open(F.concat(F.lit('"'), "value"), sep).alias("stays"),
        (F.col("value") == "").alias("blank"))
    effects = lines.drop("value").mapInArrow(_block_effects, "file string, block long, ends array<boolean>, records array<long>")
    begun, cut, file, inside, count = {}, False, None, False, 0
    for block in sorted(effects.collect()):
        if block.file != file:
            file, inside, count = block.file, False, 0
        begun[block.file, block.block] = inside, count
        inside, count = block.ends[inside], count + block.records[inside]
        cut = cut or inside
    joined = lines.mapInArrow(lambda batches: _join_lines(batches, begun),
                              "file string, block long, record_no long, whole boolean, record string").where(F.col("record_no") > 1)
    records = joined.where("whole").select("file", "record")
    if not cut:
        return records
    pieces = (joined.where(~F.col("whole")).groupBy("file", "record_no")
              .agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces")))
    return records.unionByName(pieces.select("file", F.array_join("pieces.record", "\n").alias("record")))


def _left_open(line: Column, sep: str) -> Column:
    """Whether a line that starts a record ends inside a quoted value."""
    start = f'(^|{re.escape(sep)})"'
    return F.regexp_replace(line, start + r'[^"]*+(?:""[^"]*+)*+"', "x").rlike(start)


def _inside(opens: np.ndarray, stays: np.ndarray, first: bool) -> np.ndarray:
    """Whether each line starts inside a quoted value, and last whether the line after them does."""
    at = np.arange(len(opens))
    fixed = np.maximum.accumulate(np.where(opens == stays, at, -1))  # the latest line that ends alike from either state
    turns = np.cumsum(opens & ~stays)
    known = fixed >= 0
    since = turns - np.where(known, turns[fixed], 0)
    return np.concatenate([[first], np.where(known, opens[fixed], first) ^ (since % 2 == 1)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch, list[np.ndarray]]]:
    """The rows of each block in a batch, with their three flags."""
    for batch in batches:
        starts = batch.column("block").to_numpy()
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(starts)], strict=True):
            if b > a:
                rows = batch.slice(a, b - a)
                flags = [rows.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("opens", "stays", "blank")]
                yield (rows.column("file")[0].as_py(), int(starts[a])), rows, flags


def _block_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, for a start outside and inside a quoted value: whether it ends inside one, and the records begun."""
    found: dict[tuple[str, int], tuple[list[bool], list[int]]] = {}
    for key, _, (opens, stays, blank) in _blocks(batches):
        ends, records = found.setdefault(key, ([False, True], [0, 0]))
        for first in (0, 1):
            inside = _inside(opens, stays, ends[first])
            records[first] += int((~inside[:-1] & ~blank).sum())
            ends[first] = bool(inside[-1])
    yield pa.RecordBatch.from_pydict({
        "file": pa.array([f for f, _ in found], pa.string()), "block": pa.array([b for _, b in found], pa.int64()),
        "ends": pa.array([e for e, _ in found.values()], pa.list_(pa.bool_())),
        "records": pa.array([r for _, r in found.values()], pa.list_(pa.int64()))})


def _join_lines(batches: Iterator[pa.RecordBatch], begun: dict[tuple[str, int], tuple[bool, int]]) -> Iterator[pa.RecordBatch]:
    """The text of each record, numbered within its file; blank lines between records go.

    What a block has of a record that other blocks have a part of is a row that is not ``whole``.
    """
    for (file, block), parts in groupby(_blocks(batches), itemgetter(0)):
        inside, number = begun[file, block]
        last, whole = [], not inside  # the latest record, which may go on, and whether it began in this block
        for _, rows, (opens, stays, blank) in parts:
            states = _inside(opens, stays, inside)
            inside, kept = bool(states[-1]), states[:-1] | ~blank
            lines = rows.column("value").filter(pa.array(kept))
            starts = np.flatnonzero(~states[:-1][kept])
            bounds = pa.array([0, *starts, len(lines)], pa.int32())
            texts = pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n")
            if bounds[1].as_py():
                last.append(texts[0].as_py())
            if len(starts):
                before = ["\n".join(last)] if last else []
                yield _record_rows(file, block, number + 1 - len(before), [whole] * len(before) + [True] * (len(starts) - 1),
                                   pa.concat_arrays([pa.array(before, texts.type), texts[1:-1]]))
                last, whole, number = [texts[-1].as_py()], True, number + len(starts)
        if last:
            yield _record_rows(file, block, number, [whole and not inside], pa.array(["\n".join(last)], pa.string()))


def _record_rows(file: str, block: int, first_no: int, whole: list[bool], records: pa.Array) -> pa.RecordBatch:
    n = len(records)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(file, n), pa.repeat(block, n), pa.array(first_no + np.arange(n)), pa.array(whole, pa.bool_()), records],
        ["file", "block", "record_no", "whole", "record"])
