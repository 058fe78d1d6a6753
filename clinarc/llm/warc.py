"""Write pages as WARC archives with a two-level capture index, and read them back.

Every record is a gzip member of its own, so it can be read by its byte range.  The capture
index sorts all records by reversed-host URL key into compressed blocks; each index file has
a sparse directory with the first key of every block, and one small table names the first
key of every index file.  A look-up searches these two levels and then reads one block and
one record.  Archives and index go to any store that pyarrow.fs can write, in files named by
the task that wrote them: a task that is run again leaves files that no index refers to.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000
#: Bytes after which a task starts a new archive.
ARCHIVE_BYTES = 256 << 20
#: Captures in a block of the index.
BLOCK_CAPTURES = 1000

#: Names records whose payload equals that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, page_id long, archive string, offset long, length long"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def url_key(url: Column) -> Column:
    """Host labels in reverse, then the rest: com,example,www)/path.  No scheme, lower-case host.

    Null gives an empty key; text without :// is its own key.
    """
    text = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    turned = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.when(text.contains("://"), turned).otherwise(text)


def shared_address(spark: SparkSession, root: str) -> str:
    """``root`` with the scheme of Spark's default store where it names none, so that tasks write where Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def arrow_address(address: str) -> str:
    """A store address as pyarrow.fs spells it; Spark has other names for two kinds of stores."""
    scheme, mark, rest = address.partition("://")
    if scheme in ("s3a", "s3n"):
        return f"s3{mark}{rest}"
    if scheme in ("wasb", "wasbs"):
        return f"{scheme.replace('wasb', 'abfs')}{mark}{rest.replace('.blob.', '.dfs.', 1)}"
    return address


def _store(root: str) -> tuple[pafs.FileSystem, str]:
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(arrow_address(root)) if "://" in root else (pafs.LocalFileSystem(), root)


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, kind: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record; ``digest`` is a hex SHA-1 and a revisit has no block.

    The block of a response is an HTTP response with the payload as its body.  Characters that
    no URI may hold are percent-encoded; Page-URL then keeps the address as it was.
    """
    revisit = kind == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = b"" if revisit else http.encode() + payload
    target = None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Page-ID": page_id,
        "Page-URL": None if target == url else json.dumps(url),
        "Payload-Length": size,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of RECORD from one record.  Digest and size of a response come from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    number = lambda name: int(fields[name]) if name in fields else None
    stored = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != stored:
        raise ValueError(f"payload of page {fields.get('Page-ID')} does not match its digest")
    return {
        "page_id": number("Page-ID"),
        "url": json.loads(fields["Page-URL"]) if "Page-URL" in fields else fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_digest": stored,
        "payload_bytes": len(payload) if response else number("Payload-Length"),
        "refers_to": number("Refers-To-Page-ID"),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, root: str) -> None:
    """Write pages (page_id, url, html) below ``root``, a new folder, with their capture index.

    A null html is an empty payload.  Of equal payloads of at least 1,000 bytes the page with
    the largest page_id is stored as a response and the others refer to it as revisits; rows
    that repeat that page_id are responses too, and so are all if no page has an id.
    """
    spark = pages.sparkSession
    root = shared_address(spark, root)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    shared = (
        pages.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("shared"))
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1 AND latest IS NOT NULL")
    )
    revisit = F.expr("latest IS NOT NULL AND NOT (page_id <=> latest)")
    rows = pages.join(shared, F.col("digest") == F.col("shared"), "left").select(
        url_key(F.col("url")).alias("url_key"), "page_id", "url", F.when(~revisit, F.col("html")).alias("html"), "digest", "size",
        F.when(revisit, F.col("latest")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for key, page_id, url, html, digest, size, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    store.create_dir(f"{base}/archives", recursive=True)
                    out = store.open_output_stream(f"{base}/archives/{name}", compression=None)
                kind = "response" if refers_to is None else "revisit"
                data = gzip.compress(format_record(page_id, url, (html or "").encode(), digest, size, kind, refers_to), 3, mtime=0)
                out.write(data)
                found.append((key, page_id, name, offset, len(data)))
                offset += len(data)
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["url_key", "page_id", "archive", "offset", "length"])
        if out is not None:
            out.close()

    rows.mapInArrow(write, CAPTURE).write.parquet(f"{root}/captures")
    _write_index(spark.read.parquet(f"{root}/captures"), root)


def _write_index(captures: DataFrame, root: str) -> None:
    """Sort captures into compressed blocks, with a directory beside each index file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        store.create_dir(f"{base}/index", recursive=True)
        name, offset, directory, waiting = uuid.uuid4().hex, 0, [], []
        with store.open_output_stream(f"{base}/index/{name}.blocks", compression=None) as out:

            def flush(block: list) -> None:
                nonlocal offset
                data = zlib.compress(json.dumps(block).encode(), 6)
                out.write(data)
                directory.append([block[0][0], offset, len(data)])
                offset += len(data)

            for batch in batches:
                waiting += zip(*(c.to_pylist() for c in batch.columns), strict=True)
                while len(waiting) >= BLOCK_CAPTURES:
                    flush(waiting[:BLOCK_CAPTURES])
                    waiting = waiting[BLOCK_CAPTURES:]
            if waiting:
                flush(waiting)
        with store.open_output_stream(f"{base}/index/{name}.directory", compression=None) as out:
            out.write(json.dumps(directory).encode())
        if directory:
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "name": [name]})

    # Equal URLs are told apart by page_id, so one of them may hold most rows.
    ordered = captures.repartitionByRange("url_key", "page_id", "archive", "offset").sortWithinPartitions("url_key", "page_id", "archive", "offset")
    ordered.mapInArrow(write, "first_key string, name string").write.parquet(f"{root}/index_files")


class _Reader:
    """Range reads of index blocks and archives, each file opened once in a row."""

    def __init__(self, root: str):
        self.store, self.base = _store(root)
        self.name, self.file = "", None
        self.block = lru_cache(4)(self._block)
        self.directory = lru_cache(16)(self._directory)

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            if self.file is not None:
                self.file.close()
            self.name, self.file = name, self.store.open_input_file(f"{self.base}/{name}")
        return self.file.read_at(length, offset)

    def _directory(self, name: str) -> list:
        with self.store.open_input_stream(f"{self.base}/index/{name}.directory", compression=None) as file:
            return json.loads(file.read())

    def _block(self, name: str, at: int) -> list:
        _, offset, length = self.directory(name)[at]
        return json.loads(zlib.decompress(self.read(f"index/{name}.blocks", offset, length)))


def _records(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """Read the records named by (archive, offset, length) rows."""
    reader = _Reader(root)
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    for batch in batches:
        # A few hundred records at a time keep payloads of any table in bounds.
        for begin in range(0, batch.num_rows, 500):
            rows = batch.slice(begin, 500).to_pylist()
            found = [parse_record(gzip.decompress(reader.read(f"archives/{r['archive']}", r["offset"], r["length"]))) for r in rows]
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(kinds))


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every indexed record: page_id, url, record_type, payload_digest (hex), payload_bytes, refers_to, payload.

    Captures are taken from the index blocks and read archive by archive, in file order.
    """
    root = shared_address(spark, root)

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(root)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                for at in range(len(reader.directory(name))):
                    _, _, archive, offset, length = zip(*reader.block(name, at), strict=True)
                    yield pa.RecordBatch.from_pydict({"archive": archive, "offset": offset, "length": length})

    files = spark.read.parquet(f"{root}/index_files").select("name").repartition("name")
    found = files.mapInArrow(captures, "archive string, offset long, length long")
    # Stretches of 8 MB of one archive are read together.  The number of tasks is stated, as
    # these rows are tiny beside the records they name and would be merged into few tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = found.repartition(tasks, "archive", F.expr(f"offset div {8 << 20}")).sortWithinPartitions("archive", "offset")
    return found.mapInArrow(lambda batches: _records(batches, root), RECORD)


def look_up(urls: DataFrame, root: str) -> DataFrame:
    """The captures of each row's url: wanted (the url) and the columns of read_archives.

    Only the names and first keys of the index files reach the driver.  URLs that were never
    captured, and null, give no row; a repeated url gives its captures again.
    """
    spark = urls.sparkSession
    root = shared_address(spark, root)
    files = sorted((r["first_key"], r["name"]) for r in spark.read.parquet(f"{root}/index_files").toLocalIterator())
    firsts = [key for key, _ in files]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(root)
        for batch in batches:
            out: dict[str, list] = {"wanted": [], "archive": [], "offset": [], "length": []}
            for key, url in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # Equal keys may begin in the file and block before the first that starts with it.
                file = max(0, bisect.bisect_left(firsts, key) - 1)
                while file < len(files) and firsts[file] <= key:
                    name = files[file][1]
                    starts = [entry[0] for entry in reader.directory(name)]
                    at = max(0, bisect.bisect_left(starts, key) - 1)
                    while at < len(starts) and starts[at] <= key:
                        for found, _, archive, offset, length in reader.block(name, at):
                            if found == key:
                                for column, value in zip(out.values(), (url, archive, offset, length), strict=True):
                                    column.append(value)
                        at += 1
                    file += 1
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("wanted", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    keyed = urls.where("url IS NOT NULL").select(url_key(F.col("url")).alias("url_key"), "url").sortWithinPartitions("url_key")
    found = keyed.mapInArrow(search, "wanted string, archive string, offset long, length long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for records in _records(iter([batch.select(["archive", "offset", "length"])]), root):
                wanted = batch.column(0).slice(begin, records.num_rows)
                begin += records.num_rows
                yield pa.RecordBatch.from_arrays([wanted, *records.columns], ["wanted", *records.schema.names])

    return found.mapInArrow(read, "wanted string, " + RECORD)
