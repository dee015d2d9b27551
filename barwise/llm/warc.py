"""Write pages as sharded WARC archives and read them back.

The same pages always give the same files. All pages stand in one order, by page
id, and a running sum of their bytes cuts it into shards of equal size, one for
each task, however ids are spread. Within a shard a new file begins when the
compressed size is reached.
Headers and digests are made from the page alone. A task writes each file under
a temporary name and then renames it, so a task that runs again replaces it with
equal bytes; only files in the manifest, written when all tasks are done, count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.sources.tables import run_folder

RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder as Spark names it: Arrow knows some of them by another scheme."""
    scheme, colon, path = uri.partition(":")
    if scheme == "file" and not path.startswith("//"):
        path = f"//{path}"
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + colon + path)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record, compressed on its own. A revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = lambda b: "sha1:" + base64.b32encode(hashlib.sha1(b).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        lines += [f"WARC-Refers-To: {_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"WARC-Block-Digest: {digest(block)}",
              f"WARC-Payload-Digest: {digest(payload)}", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _writer(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        out = shard = before = None
        part = size = records = 0
        temporary = ""

        def close() -> Iterator[pa.RecordBatch]:
            out.close()
            name = f"{path}/shard-{shard:06d}-{part:05d}.warc.gz"
            store.move(temporary, name)
            yield pa.RecordBatch.from_pylist([{"file": name.removeprefix(f"{path}/"), "records": records, "bytes": size}])

        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in ("shard", "page_id", "url", "html", "head")}
                if out and (row["shard"] != shard or size >= roll_bytes):
                    yield from close()
                    out = None
                if not out:
                    part = part + 1 if row["shard"] == shard else 0
                    shard, size, records = row["shard"], 0, 0
                    temporary = f"{path}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                this = (row["page_id"], row["html"])
                # of repeated rows of the page that the others refer to, the first holds the payload
                revisit = row["head"] is not None and (row["head"] != row["page_id"] or this == before)
                before = this
                data = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["head"], revisit, date)
                out.write(data)
                size, records = size + len(data), records + 1
        if out:
            yield from close()

    return write


def _place(page_id: Column, digest: Column) -> Column:
    """Where a page stands in the order of all: by id, then by payload. Pages without an id come first, each on its own."""
    return F.struct(
        F.coalesce(page_id, F.lit(-(1 << 63))).alias("id"), F.xxhash64(digest).alias("payload"),
        F.when(page_id.isNull(), F.monotonically_increasing_id()).otherwise(0).alias("row"))


def _first_places(sizes: DataFrame, shard_bytes: int, folder: str) -> list[tuple[int, int, int]]:
    """The first place of every shard: wherever the bytes before a page, summed in order, reach a multiple of ``shard_bytes``."""
    spark = sizes.sparkSession
    ordered = sizes.select("place", (F.col("size") + 500).alias("size")).repartitionByRange("place")
    ordered.withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    # sums within each part go on from the sum of the parts before it; only parts, not pages, meet in one task
    parts = ordered.groupBy("part").agg(F.sum("size").alias("all"))
    before = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("part").orderBy("place")) - F.col("size")
    shard = F.floor((F.col("before") + F.col("within")) / shard_bytes)
    cuts = ordered.withColumn("within", within).join(F.broadcast(before), "part").groupBy(shard.alias("shard")).agg(F.min("place").alias("place"))
    return sorted(tuple(r["place"]) for r in cuts.collect())


def _shard_of(place: Column, cuts: list[tuple[int, int, int]]) -> Column:
    """Number of the last shard that begins at the place or before it, found by halving."""
    starts = F.arrays_zip(*[F.split(F.lit(",".join(str(c[k]) for c in cuts)), ",").cast("array<bigint>").alias(name)
                            for k, name in enumerate(("id", "payload", "row"))])
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]

    def halve(at: Column, step: Column) -> Column:
        return F.when((at + step < len(cuts)) & (F.get(starts, at + step) <= place), at + step).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), halve) if len(cuts) > 1 else F.lit(0)


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000, shard_bytes: int = 16 << 20, roll_bytes: int = 4 << 20,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``page_id, url, html`` as a record; returns the manifest: ``file, records, bytes``.

    Of records with equal payloads of at least ``least_shared`` bytes, the one with
    the largest id keeps the payload and the others are revisits of it. A null page
    is an empty payload. ``date`` stands in every header.
    """
    spark = pages.sparkSession
    store, archives = _store(f"{folder}/archives")
    store.create_dir(archives, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumns({"digest": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    place = _place(F.col("page_id"), F.col("digest"))
    pages.select("page_id", "digest", "size", place.alias("place")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    heads = sizes.where(F.col("size") >= least_shared).groupBy("digest").agg(
        F.max("page_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # stored, so that Spark knows its size: while it is small, pages need no shuffle to meet it
    heads.write.parquet(f"{folder}/heads")
    heads = spark.read.parquet(f"{folder}/heads")
    cuts = _first_places(sizes, shard_bytes, folder)
    placed = (pages.withColumn("shard", _shard_of(place, cuts)).join(heads, "digest", "left")
              .select("shard", "page_id", "url", "html", "head")
              .repartitionById(max(1, len(cuts)), "shard").sortWithinPartitions("shard", "page_id", "html", "url"))
    placed.mapInArrow(_writer(f"{folder}/archives", roll_bytes, date), "file string, records long, bytes long") \
        .write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of each compressed member."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        unpack, out = zlib.decompressobj(31), []
        while not unpack.eof:
            if not rest and not (rest := stream.read(1 << 20)):
                raise EOFError("an archive ends within a record")
            out.append(unpack.decompress(rest))
            rest = unpack.unused_data
        yield b"".join(out)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD``; checks the digests of what the record holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.decode().rpartition("Content-Length: ")[2])
    if not revisit and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` lists."""
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/archives")
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    rows = [parse_record(r) for r in _records(stream)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = max(1, manifest.count())
    return manifest.select("file").repartition(min(files, 10_000), "file").mapInArrow(read, RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages into a new folder of this run and read them back."""
    folder = run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
