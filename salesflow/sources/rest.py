"""REST source that sends requests in parallel from the executors.

The executor-side functions are closures that depend only on the standard library and Arrow, so they are
serialized with the task and this package does not need to be installed on the executors.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ANSWER = "http_status int, body string, error_text string, fetched_at timestamp_ntz"

# Maximum number of response bodies a task buffers at a time.
CALLS_PER_BATCH = 256

# Takes a request row and returns the response status and body, or raises if no response was received.
type Transport = Callable[[Mapping[str, Any]], tuple[int | None, str | None]]


def http_transport(
    timeout_seconds: float = 30, headers: Mapping[str, str] | None = None
) -> Transport:
    """Build a transport that sends a GET to the request's ``url``. HTTP error responses are returned, not raised."""
    request_headers = dict(headers or {})

    def send(request: Mapping[str, Any]) -> tuple[int, str]:
        try:
            response = urlopen(
                Request(request["url"], headers=request_headers),
                timeout=timeout_seconds,
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status or 200, response.read().decode(
                charset, errors="replace"
            )

    return send


def call_id() -> Column:
    """Return an ID for a `rest_source` row, hashed from its URL and fetch time."""
    return F.xxhash64("url", "fetched_at")


def rest_source(
    requests_df: DataFrame,
    transport: Transport,
    tasks: int | None = None,
    threads_per_task: int = 4,
) -> DataFrame:
    """Call ``transport`` once per row of ``requests_df`` and append the `ANSWER` columns, with ``fetched_at`` in UTC.

    A request that raises gets ``error_text`` instead of a status and body. At most ``tasks * threads_per_task``
    requests run concurrently; ``tasks`` defaults to the cluster's default parallelism. Every action on the result
    resends the requests, so materialize it before use.
    """
    response_type = to_arrow_type(StructType.fromDDL(ANSWER))

    def send_request(
        request: Mapping[str, Any],
    ) -> tuple[int | None, str | None, str | None, datetime]:
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            return *transport(request), None, fetched_at
        except Exception as error:
            return (
                None,
                None,
                str(error) if error.args else type(error).__name__,
                fetched_at,
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, CALLS_PER_BATCH):
                    chunk = batch.slice(offset, CALLS_PER_BATCH)
                    responses = pa.array(
                        list(pool.map(send_request, chunk.to_pylist())), response_type
                    )
                    yield pa.record_batch(
                        chunk.columns + responses.flatten(),
                        chunk.column_names + response_type.names,
                    )

    schema = StructType([*requests_df.schema, *StructType.fromDDL(ANSWER)])
    repartitioned_df = requests_df.repartition(
        tasks or requests_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(fetch_partition, schema)
