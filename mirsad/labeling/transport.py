"""Executor-side HTTP transport and call logging for hosted models."""

from __future__ import annotations

import secrets
import sys
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mirsad.schemas import MODEL_REPLIES

# Pickle these functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends one JSON request with a timeout in seconds, and returns the HTTP status and the body.
Send = Callable[[str, float], tuple[int, str]]

LOG_SCHEMA = StructType([*MODEL_REPLIES, StructField("text_id", StringType())])


def http_endpoint(url: str, headers: Mapping[str, str] | None = None) -> Send:
    """Create an HTTP POST sender. Put credentials in ``headers``, which are not logged or forwarded on redirects.

    The timeout is a deadline for the whole call. Socket timeouts reset with every byte received, so the request
    runs in a background thread: the caller can stop waiting, and the thread disconnects after the deadline.
    """

    def post(request: str, timeout: float) -> tuple[int, str]:
        deadline = time.monotonic() + timeout
        http_request = urllib.request.Request(
            url, request.encode(), {"Content-Type": "application/json"}
        )
        for name, value in (headers or {}).items():
            http_request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = bytearray()
            while chunk := response.read1(2**16):
                if time.monotonic() > deadline:
                    raise TimeoutError
                body += chunk
            return response.status, body.decode(errors="replace")

    def send(request: str, timeout: float) -> tuple[int, str]:
        future = Future()

        def run() -> None:
            try:
                future.set_result(post(request, timeout))
            except Exception as exc:
                future.set_exception(exc)

        threading.Thread(target=run, daemon=True).start()
        return future.result(timeout)

    return send


def _send_and_record(send: Send, row: dict, timeout: float) -> dict:
    call = row | {"call_id": secrets.randbits(63), "called_at": time.time_ns() // 1000}
    start_time = time.monotonic()
    try:
        call["status"], call["body"] = send(row["request"], timeout)
    except Exception as exc:
        # Log only the exception type, because the message may include a URL containing an API key.
        cause = (
            exc.reason if isinstance(getattr(exc, "reason", None), Exception) else exc
        )
        error_type = type(cause).__name__
        call["error"] = "timeout" if "Timeout" in error_type else error_type
    call["latency_ms"] = int(1000 * (time.monotonic() - start_time))
    return call


def send_and_log(
    batches: Iterator[pa.RecordBatch],
    send: Send,
    threads: Sequence[int],
    timeout: float,
    log: str,
    run: str,
    chunk_size: int,
) -> Iterator[pa.RecordBatch]:
    """Send each ``request`` once and log the calls in chunks. ``threads`` holds the thread count per partition.

    Each chunk's file is committed atomically, and is opened before the chunk's first billable call.
    """
    partition_id = TaskContext.get().partitionId()
    # Hadoop and PyArrow use different URI schemes for S3, and only PyArrow expects percent-encoded paths.
    fs, log_dir = FileSystem.from_uri(
        urllib.parse.quote(log.replace("s3a://", "s3://", 1), safe=":/@")
    )
    rows = (row for batch in batches for row in batch.to_pylist())
    with ThreadPoolExecutor(threads[partition_id]) as pool:
        for chunk_index, chunk in enumerate(batched(rows, chunk_size)):
            path, tmp_path = (
                f"{log_dir}/{run}-{partition_id}-{chunk_index}.parquet",
                f"{log_dir}/_{secrets.token_hex(16)}",
            )
            if fs.get_file_info(path).type == FileType.NotFound:
                with fs.open_output_stream(tmp_path) as stream:
                    calls = list(
                        pool.map(
                            lambda row: _send_and_record(send, row, timeout), chunk
                        )
                    )
                    pq.write_table(
                        pa.Table.from_pylist(calls, to_arrow_schema(LOG_SCHEMA)), stream
                    )
                fs.move(tmp_path, path)
                yield pa.record_batch({"calls": [len(calls)]})
