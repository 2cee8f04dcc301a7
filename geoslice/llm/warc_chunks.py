"""Web archives (WARC) written and read as chunked records.

A payload travels as rows of record identifier, chunk number and bytes, so no
step holds more than a chunk of an oversized one in Python.  Each chunk row read
back carries the digest of the payload so far; the last one's is the record's.
Records whose payload another record holds are written as revisits without it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.operators.common import cut_lineage
from geoslice.session import checkpoint_dir

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = ("page_id long, chunk int, record_type string, refers_to long, url string, payload_bytes long, "
              "content binary, digest string, last boolean")


def _filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(root if ":/" in root else "file://" + posixpath.abspath(root))


def _base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def payload_chunks(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows ``id, url, refers_to, size, sha, chunk, content`` of each page's payload in UTF-8.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest id is the response and the others refer to it; they have one chunk
    without content.  A null payload is empty.  Rows that repeat an id are
    written each.
    """
    data = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    keyed = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), data.alias("data")) \
        .withColumn("size", F.octet_length("data").cast("long")).withColumn("sha", F.sha1("data"))
    # Only digests are shuffled to find copies, and only of payloads that have any.
    owners = keyed.where(F.col("size") >= least).groupBy("sha").agg(F.max("id").alias("owner"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select(F.col("sha").alias("_sha"), "owner")
    copies = keyed.select("id", "sha").join(owners, F.col("sha") == F.col("_sha")).where("id <> owner") \
        .select(F.col("id").alias("_id"), "owner").distinct()
    marked = keyed.join(copies, F.col("id") == F.col("_id"), "left")
    shown = F.when(F.col("owner").isNull(), F.greatest(F.ceil(F.col("size") / chunk_bytes), F.lit(1))).otherwise(1).cast("int")
    return marked.select("id", "url", F.col("owner").alias("refers_to"), "size", "sha", "data",
                         F.explode(F.sequence(F.lit(0), shown - 1)).alias("chunk")) \
        .withColumn("content", F.when(F.col("refers_to").isNull(), F.substring(
            "data", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))).drop("data")


def _header(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if row['id'] is None else row['id']}>",
             f"WARC-Payload-Digest: sha1:{_base32(row['sha'])}", f"WARC-Payload-Length: {row['size']}",
             f"Content-Length: {0 if revisit else row['size']}"]
    if row["url"] is not None:
        # A line break in a url would end the header line.
        lines.append("WARC-Target-URI: " + row["url"].replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode()


def write_archives(chunks: DataFrame, root: str) -> DataFrame:
    """Write one gzipped archive per partition under ``root``; returns ``path, records``, written once.

    Every attempt of a task writes a file of its own; only those that the
    returned table names belong to the archive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records, packer = None, None, 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                if out is None:
                    filesystem, base = _filesystem(root)
                    filesystem.create_dir(base, recursive=True)
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    out = filesystem.open_output_stream(posixpath.join(base, path), compression=None)
                if row["chunk"] == 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    packer, records = zlib.compressobj(1, wbits=31), records + 1
                    out.write(packer.compress(_header(row)))
                out.write(packer.compress(row["content"] or b""))
        if out is not None:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])
    return cut_lineage(chunks.mapInArrow(run, "path string, records long"))


class _Members:
    """The text of a file of gzip members, read piece by piece."""

    def __init__(self, source, piece: int = 1 << 18):
        self.source, self.piece, self.raw, self.ready = source, piece, b"", bytearray()
        self.unpacker = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.unpacker.eof:
            self.raw, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(wbits=31)
        if not self.raw:
            self.raw = self.source.read(self.piece)
            if not self.raw:
                return False
        self.ready += self.unpacker.decompress(self.raw, self.piece)
        self.raw = b"" if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to ``mark``, which is dropped; empty at the end of the file."""
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                return b""
        found = bytes(self.ready[:at])
        del self.ready[:at + len(mark)]
        return found

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self._more():
            pass
        found = bytes(self.ready[:size])
        del self.ready[:size]
        return found


def read_archives(archives: DataFrame, root: str, content: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of all records in the ``archives`` (column ``path``) under ``root``.

    ``digest`` is the SHA-1, in base 32, of the payload up to and including the
    chunk.  A revisit has one row with the digest and length of the payload it
    refers to.  Without ``content`` the bytes are checked but not returned.
    """
    def rows(path: str) -> Iterator[tuple]:
        filesystem, base = _filesystem(root)
        with filesystem.open_input_stream(posixpath.join(base, path), compression=None) as source:
            members = _Members(source)
            while head := members.until(b"\r\n\r\n"):
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
                url = fields.get("WARC-Target-URI")
                url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
                left, chunk, digest = int(fields["Content-Length"]), 0, hashlib.sha1()
                common = (fields["WARC-Type"], number("WARC-Refers-To"), url, int(fields["WARC-Payload-Length"]))
                said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                while True:
                    data = members.take(min(left, chunk_bytes))
                    left -= len(data)
                    digest.update(data)
                    so_far = said if common[0] == "revisit" else _base32(digest.hexdigest())
                    if (not left and so_far != said) or (left and not data):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                    yield (number("WARC-Record-ID"), chunk, *common, data if content else None, so_far, not left)
                    chunk += 1
                    if not left:
                        break
                members.take(4)

    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.bool_()]
    names = [part.split()[0] for part in CHUNK_ROWS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row[6] or b"") + 200
                    if size > 8 * chunk_bytes:
                        yield batch_of(held)
                        held, size = [], 0
                if held:
                    yield batch_of(held)
    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(run, CHUNK_ROWS)


def archive_round_trip(pages: DataFrame, root: str | None = None) -> DataFrame:
    """Write ``pages`` as archives under a new folder of ``root`` and read all chunk rows back, without content.

    By default the folder lies in the shared checkpoint folder.  An empty table makes no archive.
    """
    root = f"{root or checkpoint_dir(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    return read_archives(write_archives(payload_chunks(pages), root), root, content=False)
