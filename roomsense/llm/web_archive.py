"""Web archives in ZIP packages: writing, and reading records by byte range.

A package holds WARC files under ``archive/``, with every record compressed on
its own, and an index under ``indexes/``; the package stores them as they are.  The reader parses the package's central
directory (and its ZIP64 form), finds where the stored members begin, reads the
index and then fetches records by range; nothing is extracted.

Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` are archived once.
The page with the smallest id becomes a ``response`` record and the others
``revisit`` records, which name it and repeat the HTTP headers without the body.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import shared_filesystem, shared_folder, stored

MIN_REVISIT_BYTES = 100
# A member is written when it has so many bytes, a package closed when it has so many.
MEMBER_BYTES, PACKAGE_BYTES = 8 << 20, 128 << 20
RANGE_BYTES = 4 << 20
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload binary, "
                 "payload_bytes long, payload_digest string")


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC/1.1 record; a revisit of page ``refers_to`` if that is not None."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {json.dumps(url)[1:-1]}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """A record's fields in the order of ``RECORD_SCHEMA``; checks the payload's digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[10:-1]
        return int(number) if number else None

    if fields["WARC-Type"] == "response":
        if len(payload) != length or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    else:
        payload = None
    url = fields.get("WARC-Target-URI")
    return (page("WARC-Record-ID"), None if url is None else json.loads(f'"{url}"'), fields["WARC-Type"],
            page("WARC-Refers-To"), payload, length, digest)


def write_packages(rows: Iterator[tuple], folder: str) -> Iterator[str]:
    """Write records into packages under ``folder``; yields the path of each finished one.

    ``rows``: (page_id, url, payload, digest, refers_to).  File names are new on
    every attempt, so a repeated task never touches a finished package.
    """
    files, root = shared_filesystem(folder)
    files.create_dir(root, recursive=True)
    rows, row = iter(rows), None
    row = next(rows, None)
    while row is not None:
        name, size, index, members = f"{uuid.uuid4().hex}.wacz", 0, [], 0
        with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
            while row is not None and size < PACKAGE_BYTES:
                member, data = f"archive/data-{members:05d}.warc.gz", bytearray()
                while row is not None and len(data) < MEMBER_BYTES:
                    record = gzip.compress(warc_record(*row), 6, mtime=0)
                    index.append({"member": member, "offset": len(data), "length": len(record)})
                    data += record
                    row = next(rows, None)
                z.writestr(member, bytes(data))
                size, members = size + len(data), members + 1
            z.writestr("indexes/index.jsonl", "\n".join(map(json.dumps, index)))
        yield f"{folder}/{name}"


def stored_members(f) -> dict[str, tuple[int, int]]:
    """``{name: (first byte, length)}`` of a package's members, from its central directory."""
    f.seek(0, 2)
    end = f.tell()
    f.seek(max(0, end - 65_557))  # the end record and the longest comment
    tail, base = f.read(), max(0, end - 65_557)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no central directory: not a ZIP package")
    count, size, start = struct.unpack_from("<10xHLL", tail, at)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        f.seek(base + at - 20)
        mark, where = struct.unpack("<4s4xQ4x", f.read(20))
        if mark != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        f.seek(where)
        count, size, start = struct.unpack("<32xQQQ", f.read(56))
    f.seek(start)
    directory, at, found = f.read(size), 0, {}
    for _ in range(count):
        (method, packed, plain, n_name, n_extra, n_comment, first) = struct.unpack_from(
            "<4x6xH8xLLHHH8xL", directory, at)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, values = directory[at + 46 + n_name:at + 46 + n_name + n_extra], []
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:
                values = list(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
            extra = extra[4 + length:]
        # ZIP64 values follow in this order, only for the fields that overflowed.
        plain, packed, first = (values.pop(0) if x == 0xFFFFFFFF else x for x in (plain, packed, first))
        if method == 0:
            f.seek(first + 26)
            own_name, own_extra = struct.unpack("<HH", f.read(4))
            found[name] = (first + 30 + own_name + own_extra, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def read_package(path: str) -> Iterator[tuple]:
    """All records of one package, fetched in ranges of neighbouring records."""
    files, inner = shared_filesystem(path)
    with files.open_input_file(inner) as f:
        members = stored_members(f)
        start, length = members["indexes/index.jsonl"]
        f.seek(start)
        index = [json.loads(x) for x in f.read(length).splitlines()]
        places = [(members[x["member"]][0] + x["offset"], x["length"]) for x in index]
        at = 0
        while at < len(places):
            first, stop = places[at][0], at + 1
            while stop < len(places) and 0 <= places[stop][0] + places[stop][1] - first <= RANGE_BYTES:
                stop += 1
            f.seek(first)
            data = f.read(places[stop - 1][0] + places[stop - 1][1] - first)
            for begin, size in places[at:stop]:
                yield parse_record(gzip.decompress(data[begin - first:begin - first + size]))
            at = stop


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns the packages' ``path``s.

    A null html is an empty payload.  Pages without an id can revisit another
    page but are never revisited.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                            F.sha2(payload, 256).alias("digest"))
    first = (digested.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where("n > 1 and first_id is not null").select("digest", "first_id"))
    rows = digested.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def plain(x):
            return None if pd.isna(x) else int(x)
        records = ((plain(a), b, bytes(c), d, plain(e)) for batch in batches
                   for a, b, c, d, e in zip(*(batch[k] for k in ("page_id", "url", "payload", "digest", "refers_to"))))
        for path in write_packages(records, folder):
            yield pd.DataFrame({"path": [path]})

    return stored(rows.mapInPandas(write, "path string"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of all packages named in column ``path``, one row each (``RECORD_SCHEMA``)."""
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                for row in read_package(path):
                    rows.append(row)
                    size += 1000 + len(row[4] or b"")
                    if size > RANGE_BYTES:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    # A task for each package: by size alone, the short list of paths would be one task's work.
    return packages.repartition(max(1, packages.count())).mapInPandas(read, RECORD_SCHEMA)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared checkpoint folder and read every record back."""
    return read_archives(archive_pages(pages, shared_folder(pages.sparkSession, "web-archive")))
