"""Send HTTP requests to web services from the executors."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from hazemart.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDENTIAL_HEADER = "X-API-Key"
# Response bodies can be hundreds of kilobytes each, so tasks emit them in small batches.
RESPONSES_PER_BATCH = 64
# Upper bound on the delay that a service can request through Retry-After.
MAX_RETRY_DELAY_SECONDS = 300.0


class ServiceResponse(NamedTuple):
    """An HTTP response's status, body and ``Retry-After`` delay in seconds."""

    status: int | None
    body: str | None
    retry_after: float = 0.0


# Sends one request row with the given headers and timeout, and returns the ServiceResponse fields.
Send = Callable[[Mapping[str, Any], Mapping[str, str], float], tuple]


def http_get(
    request: Mapping[str, Any], headers: Mapping[str, str], timeout: float
) -> ServiceResponse:
    """GET the request's ``full_url``. The headers are not forwarded on redirects."""
    http_request = urllib.request.Request(request["full_url"])
    for name, value in headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(http_request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return _read_response(response)


class HttpSession:
    """Like :func:`http_get`, but reuses one connection per host. Each task gets its own copy."""

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(
        self, request: Mapping[str, Any], headers: Mapping[str, str], timeout: float
    ) -> ServiceResponse:
        url = urlsplit(request["full_url"])
        connection_types = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }
        if (
            url.scheme not in connection_types
            or url.scheme in urllib.request.getproxies()
        ):
            return http_get(request, headers, timeout)
        origin = url.scheme, url.netloc
        connection = self._connections.get(origin) or connection_types[url.scheme](
            url.netloc, timeout=timeout
        )
        self._connections[origin] = connection
        try:
            connection.request(
                "GET", url._replace(scheme="", netloc="").geturl(), headers=headers
            )
            response = _read_response(connection.getresponse())
        except Exception:
            # The next request reconnects automatically.
            connection.close()
            raise
        return (
            http_get(request, headers, timeout)
            if 300 <= response.status < 400
            else response
        )


@dataclass(frozen=True)
class Transport:
    """Controls how requests are sent. Defaults to HTTP(S) with one connection per task.

    Attributes:
        send: called on the executors, once per attempt.
        connections: maximum number of concurrent requests; defaults to one per core.
    """

    send: Send = field(default_factory=HttpSession)
    connections: int | None = None

    def distribute(self, requests_df: DataFrame) -> DataFrame:
        """Repartition the requests across tasks. Columns added here are visible only to ``send``."""
        default_parallelism = requests_df.sparkSession.sparkContext.defaultParallelism
        return requests_df.repartition(self.connections or default_parallelism)


@dataclass(frozen=True)
class Service:
    """Connection and retry settings for a web service.

    The credential is only sent in a request header and never appears in rows, files or query plans.
    """

    base_url: str
    credential: str | None = field(default=None, repr=False)
    transport: Transport = Transport()
    timeout_seconds: float = 10.0
    attempts: int = 3
    backoff_seconds: float = 1.0


def fetch_responses(
    requests_df: DataFrame, service: Service, last_fetch_id: int = 0
) -> DataFrame:
    """Fetch each ``full_url``; add ``http_status``, ``api_result``, ``error`` and ``fetch_id``.

    Exceptions, rate limiting (429) and server errors (5xx) are retried with exponential backoff,
    honoring ``Retry-After``. A request that never gets a response does not fail the others. Its
    row has a null status and the last exception's type, but not its message, which could leak the
    credential. Responses are materialized immediately, so reusing the result or losing an executor
    afterwards does not resend requests. Fetch ids are unique and greater than ``last_fetch_id``.
    """
    send = service.transport.send
    timeout = service.timeout_seconds
    headers = {CREDENTIAL_HEADER: service.credential} if service.credential else {}
    backoff_delays = [
        service.backoff_seconds * 2**retry for retry in range(service.attempts - 1)
    ]
    request_columns = requests_df.columns

    def send_with_retries(
        request: Mapping[str, Any],
    ) -> tuple[int | None, str | None, str | None]:
        for delay in [*backoff_delays, None]:
            try:
                response, error = (
                    ServiceResponse(*send(request, headers, timeout)),
                    None,
                )
            except Exception as exc:
                response, error = ServiceResponse(None, None), type(exc).__name__
            if delay is None or not _is_retryable(response.status):
                break
            time.sleep(max(delay, min(response.retry_after, MAX_RETRY_DELAY_SECONDS)))
        return response.status, response.body, error

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                request_batch = batch.slice(offset, RESPONSES_PER_BATCH)
                statuses, bodies, errors = zip(
                    *map(send_with_retries, request_batch.to_pylist()), strict=True
                )
                yield (
                    request_batch.select(request_columns)
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("api_result", pa.array(bodies, pa.string()))
                    .append_column("error", pa.array(errors, pa.string()))
                )

    output_schema = (
        StructType(list(requests_df.schema))
        .add("http_status", IntegerType())
        .add("api_result", StringType())
        .add("error", StringType())
    )
    responses_df = service.transport.distribute(requests_df).mapInArrow(
        fetch_batches, output_schema
    )
    fetch_id = F.monotonically_increasing_id() + (last_fetch_id + 1)
    return materialize(responses_df.withColumn("fetch_id", fetch_id), "answers")


def _is_retryable(status: int | None) -> bool:
    return status in (None, HTTPStatus.TOO_MANY_REQUESTS) or status >= 500


def _read_response(response: http.client.HTTPResponse) -> ServiceResponse:
    body = response.read().decode("utf-8", errors="replace")
    retry_after = response.headers.get("Retry-After", "")
    if retry_at := parsedate_tz(retry_after):
        return ServiceResponse(response.status, body, mktime_tz(retry_at) - time.time())
    return ServiceResponse(
        response.status, body, float(retry_after) if retry_after.isdecimal() else 0.0
    )
