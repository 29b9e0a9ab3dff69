"""Senders: callables that take one request and return the response body as text.

A request is a mapping containing the ``body`` to send, a ``path`` if the API requires one, and its key columns.
The body is a string, or a seekable binary stream for file uploads. Senders run inside Spark tasks, so they must be
picklable. They raise an exception if no response is received.
"""

import csv
import io
import json
import os
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from http.client import HTTPConnection, HTTPSConnection
from itertools import chain
from typing import Any
from urllib.parse import quote, urlsplit
from uuid import uuid4

Sender = Callable[[Mapping[str, Any]], str | None]

_SEND_BYTES = 1024 * 1024


@dataclass(frozen=True)
class HttpSender:
    """Send each request to ``url``, whose path and query may contain column placeholders such as ``{user_id}``.

    ``authorization_variable`` names the executor environment variable that holds the ``Authorization`` header,
    which keeps secrets out of Spark plans. If ``upload_field`` is set, the body is sent as a multipart file upload.
    Each task reuses its connection and retries a request once if the server has since closed that connection.
    """

    url: str
    method: str = "POST"
    content_type: str = "application/json"
    authorization_variable: str | None = None
    upload_field: str | None = None
    timeout_seconds: float = 60

    def __call__(self, request: Mapping[str, Any]) -> str:
        was_open = self._connection.sock is not None
        try:
            return self._exchange(request)
        except ConnectionError:
            if not was_open:
                raise
            return self._exchange(request)

    @cached_property
    def _connection(self) -> HTTPConnection:
        parsed_url = urlsplit(self.url)
        connection_cls = {"http": HTTPConnection, "https": HTTPSConnection}[
            parsed_url.scheme
        ]
        return connection_cls(parsed_url.netloc, timeout=self.timeout_seconds)

    def _exchange(self, request: Mapping[str, Any]) -> str:
        body = (
            io.BytesIO(request["body"].encode())
            if isinstance(request["body"], str)
            else request["body"]
        )
        prefix = b""
        suffix = b""
        headers = {"Content-Type": self.content_type}
        if self.upload_field:
            boundary = uuid4().hex
            disposition = f'Content-Disposition: form-data; name="{self.upload_field}"; filename="upload.csv"'
            prefix = f"--{boundary}\r\n{disposition}\r\nContent-Type: {self.content_type}\r\n\r\n".encode()
            suffix = f"\r\n--{boundary}--\r\n".encode()
            headers["Content-Type"] = f"multipart/form-data; boundary={boundary}"
        headers["Content-Length"] = str(
            len(prefix) + body.seek(0, os.SEEK_END) + len(suffix)
        )
        if self.authorization_variable:
            headers["Authorization"] = os.environ[self.authorization_variable]
        url_params = {
            name: quote(str(value), safe="")
            for name, value in request.items()
            if name != "body"
        }
        path = (
            urlsplit(self.url)
            ._replace(scheme="", netloc="")
            .geturl()
            .format_map(url_params)
        )
        body.seek(0)
        chunks = chain([prefix], iter(partial(body.read, _SEND_BYTES), b""), [suffix])
        try:
            self._connection.request(self.method, path, chunks, headers)
            return self._connection.getresponse().read().decode(errors="replace")
        except Exception:
            self._connection.close()
            raise


def stand_in_track(request: Mapping[str, Any]) -> str:
    """Stub the track API for dry runs, accepting any row with a non-empty ``external_id``."""
    attributes = json.loads(request["body"])["attributes"][0]
    return (
        '{"message": "success"}'
        if attributes.get("external_id")
        else '{"message": "external_id is missing"}'
    )


def stand_in_flaky_track(request: Mapping[str, Any]) -> str:
    """Stub a flaky track API for dry runs, rejecting each row once per failure recorded in the call log."""
    return (
        stand_in_track(request)
        if request["attempt"] > request["past_failures"]
        else '{"message": "try again"}'
    )


def stand_in_profile(request: Mapping[str, Any]) -> str:
    """Stub the profile API for dry runs, rejecting profiles whose ``email`` is missing or null."""
    if json.loads(request["body"]).get("email") is None:
        return '{"status": 400, "title": "email is missing"}'
    return '{"status": 200, "title": "OK"}'


def stand_in_csv_import(request: Mapping[str, Any]) -> str:
    """Stub the bulk import API for dry runs, parsing a CSV upload and returning its header and record counts."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.DictReader(
        io.TextIOWrapper(request["body"], "utf-8", newline=""), strict=True
    )
    record_count = keyed_count = 0
    for record in reader:
        record_count = record_count + 1
        keyed_count = keyed_count + bool(record.get("user_id"))
    response = {
        "header": ",".join(reader.fieldnames),
        "records": record_count,
        "keyed_records": keyed_count,
    }
    return json.dumps({"status": 202 if record_count else 400, **response})


def stand_in_ndjson_import(request: Mapping[str, Any]) -> str:
    """Stub the bulk import API for dry runs, accepting an NDJSON body if every record has a non-empty ``user_id``."""
    records = [json.loads(line) for line in request["body"].split("\n")]
    all_have_user_id = all(record.get("user_id") for record in records)
    return json.dumps(
        {"status": 202 if all_have_user_id else 400, "records": len(records)}
    )
