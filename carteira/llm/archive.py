"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with a seek table, a frame that ordinary decompressors skip, with the sizes of
all frames before it.  The index names each record's bundle, frame and offset
within the decompressed frame, so one record costs one frame to read.

Every task writes bundles of its own, under names that no other attempt uses.
Only the index of completed tasks tells which bundles count: what a lost task
left behind is never read.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator

import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Record bytes that one task reads back, about.
READ_BYTES = 32 << 20
#: Marks of a skippable frame and of a seek table, from the format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _line(text: str | None) -> str:
    """A header value: one line, whatever the text."""
    return " ".join((text or "").split())


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           written: str) -> bytes:
    """A response record, or a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {written}",
             f"WARC-Target-URI: {_line(url)}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; a payload that does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        digits = fields.get(name, "")[len(_urn(None)) - 1:-1]
        return int(digits) if digits else None

    found = {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
             "record_type": fields["WARC-Type"], "payload_bytes": int(http.rsplit(b": ", 1)[1]),
             "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
             "refers_to": number("WARC-Refers-To"), "payload": None}
    if found["record_type"] == "response":
        if hashlib.sha256(payload).hexdigest() != found["payload_digest"]:
            raise ValueError(f"record {found['page_id']} is damaged")
        found["payload"] = payload
    return found


class BundleWriter:
    """Writes records to one bundle, frame by frame."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.sizes, self.waiting, self.written = [], bytearray(), 0

    def add(self, data: bytes) -> tuple[int, int]:
        """The record's frame and its offset there."""
        if self.waiting and len(self.waiting) + len(data) > FRAME_BYTES:
            self.end_frame()
        self.waiting += data
        return len(self.sizes), len(self.waiting) - len(data)

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.waiting))
        self.file.write(packed)
        self.sizes.append((len(packed), len(self.waiting)))
        self.written += len(self.waiting)
        self.waiting.clear()

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        frames, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * frames, size - 9 - 8 * frames)
        self.places, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.places.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at))


def write_archive(spark: SparkSession, pages: DataFrame, folder: str, written: str,
                  least_revisit: int = 100) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``, a
    shared folder's URI, and return the index, which is stored beside the bundles.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with
    the smallest page_id keeps the payload and the others refer to it; repeated
    rows of that page keep it too, and so does a row with a null page_id.  A null
    html is an empty payload, a null url an empty one.  ``written`` is the
    records' date.  An empty table gives an empty index.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    # Only payloads that occur more than once: a short list of digests.
    firsts = keep(spark, rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
                  .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("digest", "first"), "archive-firsts")
    rows = rows.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first")))

    def work(batches) -> Iterator[dict[str, list]]:
        bundle = None
        for batch in batches:
            found = {name: [] for name in ("page_id", "bundle", "frame", "offset", "length")}
            for page_id, url, data, digest, refers in zip(
                    *(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if bundle is not None and bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
                bundle = bundle or BundleWriter(folder)
                data = record(page_id, url, data, digest, refers, written)
                frame, offset = bundle.add(data)
                for name, value in zip(found, (page_id, bundle.name, frame, offset, len(data))):
                    found[name].append(value)
            yield found
        if bundle is not None:
            bundle.close()

    index = map_batches(rows.select("page_id", "url", "payload", "digest", "refers_to"), INDEX, work)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, with verified payloads (null in revisits).

    An index of a few records reads only their frames.
    """
    # The index is small, but what it names may not be: its bytes decide the tasks.
    size = index.agg(F.sum("length")).first()[0] or 0
    frames = index.repartition(1 + size // READ_BYTES, "bundle", "frame").groupBy("bundle", "frame").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))

    def work(batches) -> Iterator[dict[str, list]]:
        name, bundle = None, None
        for batch in batches:
            for wanted, frame, records in zip(batch["bundle"], batch["frame"], batch["records"]):
                if wanted != name:
                    name, bundle = wanted, BundleReader(folder, wanted)
                data = bundle.frame(frame)
                found = [parse_record(data[r["offset"]:r["offset"] + r["length"]]) for r in records]
                yield {field: [f[field] for f in found] for field in found[0]}

    return map_batches(frames.sortWithinPartitions("bundle", "frame"), RECORDS, work)
