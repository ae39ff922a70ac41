"""Clients for the job-listing service.

A client processes a whole DataFrame of requests per call. It takes one row per request, with ``search_id``,
``job_title_or``, ``page_limit`` and ``request_cursor``, and returns those rows with ``response_id``,
``status_code``, ``fetched_at`` and ``body`` added. A request that received no response has a null ``status_code``.
"""

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirescope import defaults, schemas
from hirescope.scale.lookup import Lookup, equi_join, lookup_join

ListingService = Callable[[DataFrame], DataFrame]

# (url, payload, headers, timeout in seconds) -> (status, body). Raises OSError if no response is received.
Transport = Callable[[str, bytes, Mapping[str, str], float], tuple[int, str | None]]

_REQUEST_KEYS = ["search_id", "request_cursor"]
_ANSWER_TYPES = {
    "status_code": pa.int32(),
    "fetched_at": pa.timestamp("us", "UTC"),
    "body": pa.string(),
}
_ANSWERS_IN_MEMORY = 100


def post(
    url: str, payload: bytes, headers: Mapping[str, str], timeout: float
) -> tuple[int, str | None]:
    """Send an HTTP(S) POST, timing out if the server is unresponsive or still sending after ``timeout`` seconds."""
    deadline = time.monotonic() + timeout
    request = Request(url, data=payload, method="POST")
    for name, value in headers.items():
        # Avoid leaking the token if the request is redirected to another host.
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            chunks = []
            while chunk := response.read1():
                if time.monotonic() > deadline:
                    raise TimeoutError("the response took too long")
                chunks.append(chunk)
            return response.status, b"".join(chunks).decode(errors="replace")
    except HTTPError as error:
        # Discard the body, since error pages may echo the request headers.
        return error.code, None


def token_from_environment(env_var: str) -> Callable[[], str]:
    """Return a provider that reads the bearer token from the executor's environment, keeping it out of task closures."""
    return lambda: os.environ[env_var]


@dataclass(frozen=True)
class HttpService:
    """Client that calls the live service from the executors, with at most ``connections`` concurrent requests.

    ``token`` is called on the executors, and its result is used only in the request headers.
    """

    url: str
    token: Callable[[], str] = field(repr=False)
    connections: int = 8
    timeout: float = defaults.REQUEST_TIMEOUT_SECONDS
    transport: Transport = post

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests_df.schema, *(schemas.RESPONSE[name] for name in _ANSWER_TYPES)]
        )
        responses_df = requests_df.repartition(
            self.connections, "search_id"
        ).mapInArrow(self._answer_all, schema)
        return responses_df.withColumn(
            "response_id", F.xxhash64(*_REQUEST_KEYS, "fetched_at")
        )

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = self._headers()
            for offset in range(0, batch.num_rows, _ANSWERS_IN_MEMORY):
                chunk = batch.slice(offset, _ANSWERS_IN_MEMORY)
                responses = [
                    self._answer(request, headers) for request in chunk.to_pylist()
                ]
                for name, dtype in _ANSWER_TYPES.items():
                    chunk = chunk.append_column(
                        name,
                        pa.array([response[name] for response in responses], dtype),
                    )
                yield chunk

    def _headers(self) -> dict[str, str]:
        token = self.token().strip()
        if not (token.isascii() and token.isprintable()):
            # The HTTP library would also reject this token, but its error message would leak it into the logs.
            raise ValueError("the token has characters that a header cannot carry")
        return {"Authorization": f"Bearer {token}", "Content-Type": "application/json"}

    def _answer(self, request: dict, headers: Mapping[str, str]) -> dict:
        # Map the title filter, page size and cursor to the API's parameter names.
        params = {
            "job_title_or": request["job_title_or"],
            "limit": request["page_limit"],
            "cursor": request["request_cursor"],
        }
        payload = json.dumps(
            {name: value for name, value in params.items() if value is not None}
        ).encode()
        try:
            status, body = self.transport(self.url, payload, headers, self.timeout)
        except (OSError, HTTPException):
            status, body = None, None
        return {"status_code": status, "fetched_at": datetime.now(UTC), "body": body}


class RecordedService:
    """Client that replays recorded responses. If a request has several, the lowest ``response_id`` is used."""

    def __init__(self, responses: DataFrame):
        response_col = F.struct("response_id", *_ANSWER_TYPES)
        deduped_df = responses.groupBy(*_REQUEST_KEYS).agg(
            F.min_by(response_col, "response_id").alias("answer")
        )
        self._answers = Lookup.of(deduped_df.select(*_REQUEST_KEYS, "answer.*"))

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        if self._answers.fits_broadcast:
            return lookup_join(requests_df, self._answers, _REQUEST_KEYS, "left")
        # Both sides are unique on the join key. Semi-join first to keep unrequested response bodies out of the shuffle.
        matched_df = lookup_join(
            self._answers.frame,
            requests_df.select(*_REQUEST_KEYS),
            _REQUEST_KEYS,
            "left_semi",
        )
        return equi_join(requests_df, matched_df, _REQUEST_KEYS, "left")
