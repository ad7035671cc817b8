"""Web pages as WARC archives: a sharded writer whose files do not depend on the run, and a reader."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.llm.texts import bound_batches
from cashflux.session import run_dir, written

#: Payloads from this size on are written once; equal ones refer to it.
REVISIT_BYTES = 1000
#: Compressed size at which a task starts its next file.
FILE_BYTES = 64 << 20
#: Payload bytes that one shard holds about.
SHARD_BYTES = 32 << 20
#: Ids that the shard borders are taken from, chosen by hash.
BORDER_IDS = 10_000
#: The archive's date.  It is fixed, so that a repeated run writes the same bytes.
DATE = "2026-01-01T00:00:00Z"
READ_BYTES = 1 << 20
NO_ID = "none"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that refers to another page's response."""
    kind = "response" if refers_to is None else "revisit"
    block = payload if refers_to is None else b""
    name = NO_ID if page_id is None else page_id
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "X-Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to numbered files of one shard, each under a temporary name until it is whole."""

    def __init__(self, folder: str, shard: int) -> None:
        self.fs, self.folder = _file_system(folder)
        self.shard, self.number, self.out = shard, 0, None

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.name = f"{self.folder}/pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.name}.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.size += len(member)
        self.records += 1

    def finish(self) -> tuple[str, int, int]:
        """Close the file and give it its name; returns the line for the manifest."""
        self.out.close()
        self.fs.move(self.temporary, self.name)
        self.out = None
        self.number += 1
        return self.name.rsplit("/", 1)[-1], self.records, self.size


def _borders(ids: DataFrame, shards: int) -> np.ndarray:
    """Ids at which shards begin, from the ids with the smallest hashes: the same in every run."""
    picked = ids.where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(BORDER_IDS)
    values = np.sort(picked.toPandas()["page_id"].to_numpy(dtype=np.int64))
    return np.unique(values[np.arange(1, shards) * len(values) // shards]) if len(values) else values


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` as a record; returns the manifest ``(file, records, bytes)``.

    Pages are sorted by id into shards with borders that depend on the data alone.  Of
    equal payloads of at least 1,000 bytes, the page with the largest id is the response.
    A file counts only if the manifest in ``folder`` lists it, so what a lost task left
    behind is never read.  Null html is an empty payload; null ids come first.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sizes = written(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size")), "digests")
    owners = written(
        sizes.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest", "size").agg(F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1"),
        "owners",
    )
    refers = written(
        sizes.join(owners, ["digest", "size"]).where("page_id < owner").select(F.col("page_id").alias("_page"), "digest", "owner").distinct(),
        "revisits",
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    borders = _borders(sizes.select("page_id"), max(1, -(-total // shard_bytes)))

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(borders, ids.fillna(0).to_numpy(dtype=np.int64), side="right")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, done = None, []
        for batch in batches:
            for shard, page_id, url, html, owner in batch.itertuples(index=False):
                if writer is None or writer.shard != shard:
                    if writer is not None and writer.out is not None:
                        done.append(writer.finish())
                    writer = ArchiveWriter(folder, shard)
                number = None if pd.isna(page_id) else int(page_id)
                writer.add(record(number, url, (html or "").encode(), None if pd.isna(owner) else int(owner)))
                if writer.size >= file_bytes:
                    done.append(writer.finish())
        if writer is not None and writer.out is not None:
            done.append(writer.finish())
        yield pd.DataFrame(done, columns=["file", "records", "bytes"])

    files, where = _file_system(folder)
    files.create_dir(where)
    same = (F.col("page_id") == F.col("_page")) & (F.sha1(payload) == F.col("digest"))
    rows = pages.join(refers, same, "left").select(
        shard_of(F.col("page_id").cast("long")).alias("shard"), F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("owner").cast("string").alias("owner")
    )
    order = F.col("page_id").cast("long").asc_nulls_first()
    sorted_rows = rows.repartitionByRange(len(borders) + 1, "shard").sortWithinPartitions("shard", order, F.sha1(payload), "url")
    sorted_rows.mapInPandas(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.schema("file string, records long, bytes long").parquet(f"{folder}/manifest")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive, one gzip member at a time."""
    packed, opened, text = b"", None, b""
    while True:
        packed = packed or stream.read(READ_BYTES)
        if not packed:
            if opened is not None:
                raise ValueError("the archive ends within a record")
            return
        opened = opened or zlib.decompressobj(31)
        text += opened.decompress(packed)
        packed = opened.unused_data
        if opened.eof:
            head, _, rest = text.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]
            opened, text = None, b""


def _page(name: str | None) -> int | None:
    number = (name or NO_ID).removeprefix("<urn:page:").removesuffix(">")
    return None if number == NO_ID else int(number)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files that the manifest lists; a damaged block is an error."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, where = _file_system(folder)
        for name in (name for batch in batches for name in batch["file"]):
            rows = []
            with files.open_input_stream(f"{where}/{name}", compression=None) as stream:
                for head, block in records_of(stream):
                    if f"sha1:{hashlib.sha1(block).hexdigest()}" != head["WARC-Block-Digest"]:
                        raise ValueError(f"{name}: record {head['WARC-Record-ID']} is damaged")
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((_page(head["WARC-Record-ID"]), int(head["X-Payload-Length"]), digest, head["WARC-Type"], _page(head.get("WARC-Refers-To"))))
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInPandas(read, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an archive in shared storage and read its records back."""
    folder = run_dir(spark, "warc")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return read_archive(write_archive(pages, folder), folder)
