"""Web pages as WARC archives with a two-level capture index.

Archives are gzip files of one member per record, so a record can be read by its
offset. Pages with the same content are stored once; the others are ``revisit`` records
that refer to the stored one.

The index lists the captures by key: the host name reversed, then the path, so the pages
of a site and of its subdomains lie together. Sorted lines are packed into compressed
blocks, and a sparse directory holds the first key of each block. A lookup searches the
directory by bisection, then reads just the blocks and records it needs.

Archives and index blocks are written to the shared checkpoint folder by the tasks
themselves. A file belongs to the archive only once the table of its records is written,
so a repeated task leaves an unused file at most.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.session import scratch_folder
from paddock.sources.tables import load

# Payloads shorter than this are always stored: a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1_000_000_000
# Index lines in a block, or more, so that the directory never exceeds ``MOST_BLOCKS`` by
# more than one block per task. Its keys are cut, so it is never larger than some 20 MB.
BLOCK_LINES = 3000
MOST_BLOCKS = 50_000
KEY_CHARS = 200
# Records that lie close together are fetched by one read of about this size.
READ_BYTES = 4_000_000
TASK_BYTES = 64_000_000
COMPRESSION = 4
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
UNPRINTABLE = r"[\x00-\x20\x7F]"


def shared_files(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder on storage that all executors share."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def capture_key(url: Column) -> Column:
    """The index key of an address: host labels reversed, then path and query.

    White space and control characters become '_'. Texts that are no address stand for
    themselves, and a null one is empty.
    """
    host = F.reverse(F.split(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), r"\."))
    path = F.regexp_extract(url, HOST_PATTERN, 2)
    key = F.when(url.rlike(HOST_PATTERN), F.concat(F.array_join(host, ","), F.lit(")"), F.when(path == "", "/").otherwise(path)))
    return F.regexp_replace(F.coalesce(key, url, F.lit("")), UNPRINTABLE, "_")


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A record with the response header and, unless it refers to another page, the payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    response = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = response if refers_to is not None else response + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
              "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(COMPRESSION, wbits=31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])


def read_record(member: bytes) -> dict:
    """A record of an archive: type, page, address, digest and size of the full payload, and the payload."""
    head, block = zlib.decompress(member, wbits=31).split(b"\r\n\r\n", 1)
    fields = _fields(head)
    response, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(name[10:-1]) if name != "<urn:page:>" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kept = fields["WARC-Type"] == "response"
    if kept and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": int(_fields(response)["Content-Length"]), "payload_digest": digest,
            "refers_to": None if kept else number(fields["WARC-Refers-To"]), "payload": payload if kept else None}


@dataclass
class WebArchive:
    """Archives in a shared folder, with the directory of their capture index."""
    folder: str
    directory: DataFrame


def _first_copies(pages: DataFrame) -> DataFrame:
    """``(digest, first_id)`` of every payload that several pages have."""
    return stored(pages.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
                  .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").drop("n"), "shared_payloads")


def write_archive(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> WebArchive:
    """Writes every page as a record and indexes the records.

    A null page is empty, a null address too. Of pages with equal payloads of
    ``LEAST_SHARED_BYTES`` or more, the one with the smallest id is stored; rows that share
    this id are each stored. Repeated rows are records of their own. Other columns are ignored.
    """
    folder, date = scratch_folder(pages.sparkSession, "web_archive"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    repeats = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    # A payload that very many pages have meets one row here: Spark sends the table to every
    # task while it is small, and splits a common payload's pages over many tasks beyond that.
    placed = rows.join(_first_copies(rows), "digest", "left").select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), UNPRINTABLE, "_").alias("url"), "payload", "digest",
        repeats.alias("refers_to"), capture_key(F.col("url")).alias("key"))

    def write(batches):
        files, path = shared_files(folder)
        files.create_dir(path, recursive=True)
        file, size, name = None, 0, ""
        try:
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to", "key")]
                places = []
                for i, (page_id, address, digest, refers_to, _) in enumerate(zip(*columns)):
                    if file is None or size >= ARCHIVE_BYTES:
                        if file is not None:
                            file.close()
                        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                        file = files.open_output_stream(f"{path}/{name}", compression=None)
                    member = _record(page_id, address, batch.column("payload")[i].as_py(), digest, refers_to, date)
                    file.write(member)
                    places.append((name, size, len(member)))
                    size += len(member)
                names, offsets, sizes = zip(*places) if places else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[4], pa.string()), pa.array(names, pa.string()), pa.array(offsets, pa.int64()),
                     pa.array(sizes, pa.int64())], names=["key", "file", "offset", "size"])
        finally:
            if file is not None:
                file.close()

    captures = stored(placed.mapInArrow(frugal(write), "key string, file string, offset long, size long"), "captures")
    return WebArchive(folder, _write_index(captures, folder))


def _write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Packs the sorted captures into blocks and returns their directory."""
    lines_per_block = max(BLOCK_LINES, -(-captures.count() // MOST_BLOCKS))

    def write(batches):
        files, path = shared_files(folder)
        name, at, lines, first = f"{uuid.uuid4().hex}.index", 0, [], ""
        with files.open_output_stream(f"{path}/{name}", compression=None) as file:
            def close_block():
                block = zlib.compress("\n".join(lines).encode(), COMPRESSION)
                file.write(block)
                return pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "first_key": [first[:KEY_CHARS]],
                                                   "file": [name], "offset": [at], "size": [len(block)]})

            for batch in batches:
                for key, *place in zip(*(c.to_pylist() for c in batch.columns)):
                    first = first if lines else key
                    lines.append(" ".join(map(str, (key, *place))))
                    if len(lines) >= lines_per_block:
                        done = close_block()
                        lines, at = [], at + done.column("size")[0].as_py()
                        yield done
            if lines:
                yield close_block()

    # Captures of one address may fill many blocks, so the place in the archives orders them too.
    order = ["key", "file", "offset"]
    return stored(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(frugal(write), "part long, first_key string, file string, offset long, size long"), "capture_directory")


def find_captures(archive: WebArchive, addresses: DataFrame, url: str = "url") -> DataFrame:
    """``(file, offset, size)`` of every capture of the given addresses, each once.

    Addresses that were never captured give nothing; a null one stands for pages without an address.
    """
    # Parts follow each other in key order, and so do the blocks of a part; cut keys alone would not tell.
    blocks = archive.directory.orderBy("part", "offset").drop("part")
    directory = [tuple(r) for r in blocks.collect()]
    spark = addresses.sparkSession
    shared = spark.sparkContext.broadcast((archive.folder, [d[0] for d in directory], [d[1:] for d in directory]))

    def choose(batches):
        _, firsts, _ = shared.value
        for batch in batches:
            keys, blocks = [], []
            for key in batch.column("key").to_pylist():
                start = key[:KEY_CHARS]
                # The block before the first equal key may end with this key as well.
                some = range(max(bisect_left(firsts, start) - 1, 0), bisect_right(firsts, start))
                keys += [key] * len(some)
                blocks += some
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(blocks, pa.int64())], names=["key", "block"])

    def search(batches):
        folder, _, places = shared.value
        files, path = shared_files(folder)
        opened, lines = None, []
        for batch in batches:
            found = []
            for key, block in zip(*(c.to_pylist() for c in batch.columns)):
                if block != opened:
                    name, offset, size = places[block]
                    with files.open_input_file(f"{path}/{name}") as file:
                        lines = zlib.decompress(file.read_at(size, offset)).decode().split("\n")
                    opened = block
                at = bisect_left(lines, key + " ")
                while at < len(lines) and lines[at].startswith(key + " "):
                    found.append(lines[at].rsplit(" ", 3)[1:])
                    at += 1
            names, offsets, sizes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(map(int, offsets), pa.int64()), pa.array(map(int, sizes), pa.int64())],
                names=["file", "offset", "size"])

    keys = addresses.select(capture_key(F.col(url).cast("string")).alias("key")).distinct()
    return (keys.mapInArrow(frugal(choose), "key string, block long").repartition("block").sortWithinPartitions("block")
            .mapInArrow(frugal(search), "file string, offset long, size long"))


def read_records(archive: WebArchive, captures: DataFrame, payloads: bool = True) -> DataFrame:
    """The records at the given places, their digests checked. ``payloads=False`` leaves the contents out."""
    folder = archive.folder
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * payloads
    kinds = dict(page_id="long", url="string", record_type="string", payload_bytes="long", payload_digest="string",
                 refers_to="long", payload="binary")
    schema = ", ".join(f"{n} {kinds[n]}" for n in names)
    shape = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kinds[n]]) for n in names])

    def read(batches):
        files, path = shared_files(folder)
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            at = 0
            while at < len(places):
                name, start, size = places[at]
                end, until = start + size, at + 1
                while until < len(places) and places[until][0] == name and places[until][1] - end < READ_BYTES // 10 \
                        and sum(places[until][1:]) - start <= READ_BYTES:
                    end, until = sum(places[until][1:]), until + 1
                with files.open_input_file(f"{path}/{name}") as file:
                    raw = file.read_at(end - start, start)
                rows = [read_record(raw[o - start:o - start + n]) for _, o, n in places[at:until]]
                yield pa.RecordBatch.from_pylist(rows, shape)
                at = until

    # Places are short but records long, so the number of tasks follows the bytes to read. Records are
    # read in the order in which they lie, a stretch of an archive per group.
    places = stored(captures.select("file", "offset", "size"), "places")
    tasks = (places.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + places.sparkSession.sparkContext.defaultParallelism
    stretch = F.floor(F.col("offset") / (4 * READ_BYTES))
    return (places.withColumn("_stretch", stretch).repartition(tasks, "file", "_stretch")
            .sortWithinPartitions("file", "offset").drop("_stretch").mapInArrow(frugal(read), schema))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page, then looks up each address and reads all records back."""
    pages = load(spark, root, "pages")
    archive = write_archive(pages)
    return read_records(archive, find_captures(archive, pages), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
