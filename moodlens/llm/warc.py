"""Web archives (WARC 1.1) whose records share a Zstandard dictionary.

An archive begins with a skippable frame that holds a dictionary built from
the archive's own records. Each record follows as a frame of its own, so that
one can be read without the others. Tasks write whole archives under names of
their own; only archives named in the returned table count, so a task that is
run again leaves nothing behind that a reader would see.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.tables import sized
from moodlens.session import saved

#: Payloads from this many bytes on are stored once and revisited by their copies.
REVISIT_FROM = 1000
#: Bytes of records that an archive holds before the next one begins.
ARCHIVE_BYTES = 256 << 20
#: Bytes of an archive's first records that its dictionary is built from, and the dictionary's size.
DICTIONARY_FROM, DICTIONARY_BYTES = 4 << 20, 64 << 10
#: Frame magic of the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD, _LINE = "urn:page:", "\r\n"


def record(page: pd.Series, date: str) -> bytes:
    """One response record, or a revisit record if ``refers_to`` is set."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    digest = hashlib.sha1(payload).hexdigest()
    revisit = page["refers_to"] is not None
    http = _LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""])
    block = http.encode() + (b"" if revisit else payload)
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_RECORD}{page['page_id']}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if page["url"]:
        # Control characters and spaces would end the field.
        fields.append(f"WARC-Target-URI: {quote(page['url'], safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        fields += [f"WARC-Refers-To: <{_RECORD}{page['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return (_LINE.join([*fields, f"Content-Length: {len(block)}", "", ""])).encode() + block + 2 * _LINE.encode()


def _dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary; if there is too little to train on, the first records themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def _archives(records: Iterator[bytes]) -> Iterator[Iterator[bytes]]:
    """Frames of one archive after the other."""
    ahead: list[bytes] = []

    def frames() -> Iterator[bytes]:
        sample = [ahead.pop()]
        size = len(sample[0])
        while size < DICTIONARY_FROM and (more := next(records, None)) is not None:
            size += len(more)
            sample.append(more)
        words = _dictionary(sample)
        yield struct.pack("<II", DICTIONARY_FRAME, len(words)) + words
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
        for x in sample:
            yield pack.compress(x)
        while size < ARCHIVE_BYTES and (more := next(records, None)) is not None:
            size += len(more)
            yield pack.compress(more)

    while (first := next(records, None)) is not None:
        ahead.append(first)
        yield frames()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` and return the ``archive`` files.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload. Of equal payloads of ``REVISIT_FROM`` bytes or more, the page with
    the largest id is the response and the others revisit it; rows that repeat
    that id are all responses. Null urls are left out of the record. Other
    columns do not matter. ``folder`` is any location that pyarrow can write to
    and all workers share.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"))
    large = rows.where(F.octet_length("html") >= REVISIT_FROM).select("page_id", F.sha2("html", 256).alias("same"))
    first = (large.groupBy("same").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("same", "first"))
    first = saved(first, "repeated-payloads")
    if not first.isEmpty():
        digest = F.when(F.octet_length("html") >= REVISIT_FROM, F.sha2("html", 256))
        rows = rows.withColumn("same", digest).join(sized(first), "same", "left")
        rows = rows.withColumn("refers_to", F.when(F.coalesce("page_id", F.lit(-(2 ** 63))) != F.col("first"), F.col("first")))
    else:
        rows = rows.withColumn("refers_to", F.lit(None).cast("long"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        read = (record(page, date) for batch in batches for page in batch.astype(object).where(batch.notna(), None).to_dict("records"))
        for frames in _archives(read):
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                for frame in frames:
                    out.write(frame)
            yield pd.DataFrame({"archive": [f"{folder}/{name}"]})

    # Ids travel as text: whole numbers with gaps would turn into fractions in pandas.
    rows = rows.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return saved(rows.mapInPandas(write, "archive string"), "archive-list")


def _frames(archive: str) -> Iterator[bytes]:
    """Records of one archive, read in bounded pieces."""
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_stream(path, compression=None) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{archive} does not begin with a dictionary")
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
        rest = b""
        while rest or (rest := file.read(1 << 17)):
            frame, parts = unpack.decompressobj(), []
            while not frame.eof:
                if not rest and not (rest := file.read(1 << 17)):
                    raise ValueError(f"{archive} ends within a record")
                parts.append(frame.decompress(rest))
                rest = frame.unused_data if frame.eof else b""
            yield b"".join(parts)


def parse(data: bytes) -> dict[str, object]:
    """Fields of a record. A response's length and digest are those of its payload as read."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split(_LINE)[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(dict(x.split(": ", 1) for x in http.decode().split(_LINE)[1:])["Content-Length"])
    if kind == "response":
        if (size, digest) != (len(payload), hashlib.sha1(payload).hexdigest()):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")

    def page(field: str) -> str | None:
        found = fields.get(field, "").strip("<>").removeprefix(_RECORD)
        return found if found not in ("", "None") else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of all ``archive`` files: ids, url, length and SHA-1 of the full payload, type, and a response's payload.

    Fails if a payload does not match its digest.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (x for batch in batches for x in batch["archive"]):
            held, size = [], 0
            for data in _frames(archive):
                held.append(parse(data))
                size += len(data)
                if size > 8 << 20:
                    yield pd.DataFrame(held)
                    held, size = [], 0
            if held:
                yield pd.DataFrame(held)

    count = max(1, archives.count())
    found = archives.repartition(count, "archive").mapInPandas(
        read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
