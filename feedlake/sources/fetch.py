"""Copying delivered files from their URLs to shared storage, in parallel on the executors.

The file list is spread over tasks; each task streams its files from the source URL (``http``, ``https``,
``ftp`` or ``file``) to ``<dest_root>/<file_id>/<file_name>`` through pyarrow's filesystem layer (local,
HDFS or an object store, whichever the destination URI names).  A copy is written under a temporary name
and moved into place only if it has the length that was announced for it, so a transfer that breaks off
never leaves part of a file under the real name.  Each file gets a row with its status, length and checksum.

Such a report is also a manifest: given to the next run, files that still lie there in full length are not
copied again.
"""

from __future__ import annotations

import hashlib
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import share_package

FETCH_SCHEMA = "file_id long, file_name string, status string, bytes long, sha256 string, attempts long"
CHUNK = 1 << 20


def _copy(open_source: Callable, url: str, length: int | None, dest: str) -> tuple[int, str]:
    """Copy one file and return its length and checksum; raises if it is shorter or longer than announced."""
    filesystem, path = fs.FileSystem.from_uri(dest)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    part = f"{path}.partial-{uuid.uuid4().hex}"
    n, digest = 0, hashlib.sha256()
    try:
        with open_source(url) as source, filesystem.open_output_stream(part) as out:
            announced = {int(x) for x in (length, source.headers.get("Content-Length")) if x is not None}
            while block := source.read(CHUNK):
                out.write(block)
                digest.update(block)
                n += len(block)
        if announced - {n}:
            raise OSError(f"{n} bytes arrived, announced were {announced}")
        filesystem.move(part, path)
    except BaseException:
        if filesystem.get_file_info(part).type != fs.FileType.NotFound:
            filesystem.delete_file(part)
        raise
    return n, digest.hexdigest()


def _lies_there(dest: str, length: int) -> bool:
    filesystem, path = fs.FileSystem.from_uri(dest)
    info = filesystem.get_file_info(path)
    return info.type == fs.FileType.File and info.size == length


def fetch_sources(
    files: DataFrame, dest_root: str, manifest: DataFrame | None = None, retries: int = 0, timeout: float = 600.0, tasks: int | None = None,
    open_source: Callable | None = None,
) -> DataFrame:
    """Copy each file (``file_id``, ``file_name``, ``url`` and, if the source tells it, ``length``) to ``dest_root``.

    Returns ``status`` (fetched or failed), ``bytes`` and ``sha256`` (null on failure) and the number of
    ``attempts``, 0 for a file that ``manifest``, an earlier report, vouches for.  ``open_source`` opens a
    URL in place of urllib.  Write the report before using it twice: every evaluation fetches again.
    """
    if not dest_root.startswith(("/", "file:", "hdfs:", "s3:", "gs:", "abfs:")):
        raise ValueError(f"destination must be an absolute path or URI: {dest_root!r}")
    root = (dest_root if ":" in dest_root.split("/")[0] else "file://" + dest_root).rstrip("/")

    def fetch(row) -> tuple:
        dest = f"{root}/{row.file_id}/{row.file_name}"
        if row.known_bytes is not None and _lies_there(dest, row.known_bytes):
            return row.file_id, row.file_name, "fetched", row.known_bytes, row.known_sha256, 0
        opener = open_source or (lambda url: urllib.request.urlopen(url, timeout=timeout))
        for attempt in range(1, retries + 2):
            try:
                return row.file_id, row.file_name, "fetched", *_copy(opener, row.url, row.length, dest), attempt
            except Exception:  # whatever went wrong, the file's row says that it isn't there
                continue
        return row.file_id, row.file_name, "failed", None, None, retries + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fetch(r) for r in batch.astype(object).where(batch.notna(), None).itertuples()]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")]).astype({"bytes": "Int64"})

    share_package(files.sparkSession)
    wanted = files.select("file_id", "file_name", "url", (F.col("length") if "length" in files.columns else F.lit(None)).cast("long").alias("length"))
    if manifest is None:
        wanted = wanted.select("*", F.lit(None).cast("long").alias("known_bytes"), F.lit(None).cast("string").alias("known_sha256"))
    else:
        held = manifest.where("status = 'fetched'").select("file_id", "file_name", F.col("bytes").alias("known_bytes"), F.col("sha256").alias("known_sha256"))
        wanted = wanted.join(held.dropDuplicates(["file_id", "file_name"]), ["file_id", "file_name"], "left")
    n = tasks or files.sparkSession.sparkContext.defaultParallelism
    return wanted.repartition(n, "file_id").mapInPandas(run, FETCH_SCHEMA)


def require_fetched(report: DataFrame) -> None:
    """Fail when any copy failed, so nothing downstream loads from a missing or partial file."""
    failed = report.where(F.col("status") != "fetched").select("file_name").limit(20).collect()
    if failed:
        raise RuntimeError(f"fetch failed for: {[r['file_name'] for r in failed]}")
