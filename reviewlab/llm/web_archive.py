"""Write pages as WARC archives, read them back, and merge their captures into one ordered index.

Of pages with equal payloads, one is stored and the others become revisit records that refer
to it. Each archive read back gives a run of captures sorted by URL key and time. Ranges of
that order are dealt to tasks, where a loser tree merges the runs' shares.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.few import may_hold
from reviewlab.llm.scratch import new_folder, written
from reviewlab.llm.words import slices

SHORTEST_SHARED = 1000
_CAPTURE = "url_key string, captured_at string, url string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long"
_NAMES = [f.split()[0] for f in _CAPTURE.split(", ")]
_TYPES = [pa.int64() if f.endswith("long") else pa.string() for f in _CAPTURE.split(", ")]


def url_key(url: str | None) -> str:
    """The URL with its host's parts reversed, so that a site's captures stand together."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path.lower()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, captured_at: str) -> bytes:
    """One compressed WARC record: a response, or a revisit without payload if there is an ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": captured_at,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = "".join(url.splitlines())
    if original is not None:
        head |= {"WARC-Refers-To": _name(original), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http + (payload if original is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", 1, mtime=0)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        key, _, value = line.decode("utf-8", "surrogatepass").partition(":")
        found[key.lower()] = value.strip()
    return found


def read_records(data: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=data))
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            block.readline()
            yield head, _headers(block), block.read()


def _write(folder: str, captured_at: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        out, path = None, f"{root}/{uuid.uuid4().hex}.warc.gz"
        for whole in batches:
            for batch in slices(whole, 2):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(path, compression=None)
                for page_id, url, html, digest, original in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(page_id, url, (html or "").encode(), digest, original, captured_at))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["archive"])

    return run


def _read(folder: str):
    """Each archive's captures as a run in order; payloads are checked against their digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as data:
                    for k, (head, http, payload) in enumerate(read_records(data)):
                        digest, url = head["warc-payload-digest"].removeprefix("sha1:"), head.get("warc-target-uri")
                        if head["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: payload of {head['warc-record-id']} is damaged")
                        page_id, original = _number(head["warc-record-id"]), _number(head.get("warc-refers-to"))
                        rows.append((url_key(url), head["warc-date"], url, page_id, int(http["content-length"]), digest, head["warc-type"], original, path, k))
                rows.sort(key=_order)
                for k in range(0, len(rows), 10_000):
                    yield _batch(rows[k : k + 10_000])

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[3] is not None, row[3] or 0, row[8], row[9]


def merge_runs(runs: list[list[tuple]], key=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from leaf to root.

    Inner nodes hold the run that lost there, so a new row is compared once per level.
    """
    size = max(1, len(runs))
    at, end = [0] * size, (1,)
    heads = [(0, key(r[0])) if r else end for r in runs] or [end]
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while heads[best] != end:
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = (0, key(runs[best][at[best]])) if at[best] < len(runs[best]) else end
        node = (best + size) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs that reach one range of the order; rows of a run come in its order or are put so."""
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    rows.sort(key=itemgetter(8))
    runs = [sorted(run, key=_order) for _, run in groupby(rows, key=itemgetter(8))]
    held = []
    for row in merge_runs(runs):
        held.append(row)
        if len(held) == 10_000:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def archive_pages(
    pages: DataFrame, folder: str | None = None, captured_at: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Archive all pages under ``folder`` and return their captures as read back, ordered by URL key and time.

    Payloads are the html in UTF-8; null is empty. Of pages with an equal payload of at least
    1,000 bytes, that with the largest id is a response and the others are revisits of it;
    shorter payloads are always responses. Rows that repeat the largest id are all responses.
    Pages without an id never serve as originals unless none of the equal ones has one; then
    all are responses. ``folder`` is a URI that executors can write to; by default a new one
    under the shared folder. Each task writes an archive of its own name, and only archives
    of finished tasks are read.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    html = F.col(html_col).cast("string")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    long_enough = F.coalesce(F.octet_length("html") >= SHORTEST_SHARED, F.lit(False))
    shared = rows.where(long_enough).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    shared = written(shared.drop("n"), "shared-payloads")
    maybe = may_hold(shared, "digest")("digest")
    alone = rows.where(~maybe).withColumn("original", F.lit(None).cast("long"))
    met = rows.where(maybe).join(shared, "digest", "left").select("id", "url", "html", "digest", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
    archives = written(alone.unionByName(met).mapInArrow(_write(folder, captured_at), "archive string"), "archive-list")
    # The list of archives is tiny; a stated number keeps Spark from reading them all in one task.
    captures = written(archives.repartition(max(1, archives.count()), "archive").mapInArrow(_read(folder), _CAPTURE), "capture-runs")
    return captures.repartitionByRange("url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(_merge, _CAPTURE)
