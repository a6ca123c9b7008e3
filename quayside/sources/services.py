"""Salesforce, OneStream and SharePoint service settings, and an HTTP client with authentication and retries."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlencode

# Public OAuth token endpoints and scope for the three services.
SALESFORCE_TOKEN_PATH = "/services/oauth2/token"
ONESTREAM_TOKEN_PATH = "/connect/token"
MICROSOFT_TOKEN_URL = "https://login.microsoftonline.com/{tenant_id}/oauth2/v2.0/token"
MICROSOFT_GRAPH_SCOPE = "https://graph.microsoft.com/.default"

_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
_MAX_BACKOFF_SECONDS = 300


@dataclass(frozen=True)
class Request:
    """An HTTP request: POST if ``form`` is set, otherwise GET."""

    url: str
    timeout_seconds: float
    token: str | None = field(default=None, repr=False)
    form: Mapping[str, str] | None = field(default=None, repr=False)


@dataclass(frozen=True)
class Response:
    status: int
    text: str
    retry_after_seconds: float = 0


def send_over_http(request: Request) -> Response:
    data = None if request.form is None else urlencode(request.form).encode()
    http_request = urllib.request.Request(request.url, data)
    if request.token:
        # Downloads redirect to other hosts, which must not receive the token.
        http_request.add_unredirected_header("Authorization", f"Bearer {request.token}")
    try:
        response = urllib.request.urlopen(http_request, timeout=request.timeout_seconds)
    except urllib.error.HTTPError as exc:
        response = exc
    with response:
        text = response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
        retry_after = response.headers.get("Retry-After", "")
        return Response(
            response.status, text, int(retry_after) if retry_after.isdecimal() else 0
        )


@dataclass(frozen=True)
class Service:
    """Endpoint, authentication and retry settings for a service. ``connections`` limits concurrent tasks."""

    base_url: str
    token_url: str
    sign_in_form: Mapping[str, str] = field(repr=False)
    connections: int = 8
    attempts: int = 5
    backoff_seconds: float = 1.0
    timeout_seconds: float = 120.0
    transport: Callable[[Request], Response] = field(default=send_over_http, repr=False)

    @classmethod
    def salesforce(
        cls,
        instance_url: str,
        client_id: str,
        client_secret: str,
        refresh_token: str,
        **settings: Any,
    ) -> Service:
        form = _build_grant_form(
            "refresh_token", client_id, client_secret, refresh_token=refresh_token
        )
        return cls(instance_url, instance_url + SALESFORCE_TOKEN_PATH, form, **settings)

    @classmethod
    def onestream(
        cls,
        base_url: str,
        client_id: str,
        client_secret: str,
        refresh_token: str,
        **settings: Any,
    ) -> Service:
        form = _build_grant_form(
            "refresh_token", client_id, client_secret, refresh_token=refresh_token
        )
        return cls(base_url, base_url + ONESTREAM_TOKEN_PATH, form, **settings)

    @classmethod
    def sharepoint(
        cls,
        graph_url: str,
        site_id: str,
        tenant_id: str,
        client_id: str,
        client_secret: str,
        **settings: Any,
    ) -> Service:
        form = _build_grant_form(
            "client_credentials", client_id, client_secret, scope=MICROSOFT_GRAPH_SCOPE
        )
        return cls(
            f"{graph_url}/sites/{site_id}",
            MICROSOFT_TOKEN_URL.format(tenant_id=tenant_id),
            form,
            **settings,
        )


class AuthenticationError(RuntimeError):
    """Raised when the service rejects the credentials. Not retryable."""


@dataclass(frozen=True)
class CallResult:
    """The result of a call: the last response body, its parsed ``document``, and an ``error`` on failure."""

    body: str | None
    attempts: int
    error: str | None = None
    document: Any = None


class Client:
    """Per-task HTTP client that caches its access token and reauthenticates when it expires."""

    def __init__(self, service: Service) -> None:
        self._service = service
        self._token: str | None = None

    def get(self, path: str, expects_json: bool) -> CallResult:
        """Fetch ``path``, retrying transient HTTP errors, network errors and truncated JSON with exponential backoff."""
        if not path.startswith("/"):
            # Paths can come from responses, so reject any that could leak the token to another host.
            return CallResult(None, 0, f"Not a path on this service: {path}")
        body, error, delay_seconds = None, None, 0.0
        for attempt in range(1, self._service.attempts + 1):
            time.sleep(min(delay_seconds, _MAX_BACKOFF_SECONDS))
            delay_seconds = self._service.backoff_seconds * 2 ** (attempt - 1)
            try:
                response = self._send_signed_in(path)
                body = response.text
                if response.status == 200:
                    return CallResult(
                        body,
                        attempt,
                        document=json.loads(body) if expects_json else None,
                    )
            except (OSError, http.client.HTTPException, json.JSONDecodeError) as exc:
                error = f"{type(exc).__name__}: {exc}"
                continue
            error = f"HTTP {response.status}"
            delay_seconds = max(delay_seconds, response.retry_after_seconds)
            if response.status == 401:
                self._token = None
            elif response.status not in _RETRYABLE_STATUSES:
                return CallResult(body, attempt, error)
        return CallResult(body, self._service.attempts, error)

    def get_pages(
        self, path: str, expects_json: bool, next_page_key: str | None
    ) -> Iterator[CallResult]:
        """Fetch ``path`` and follow the pagination link in each response's ``next_page_key``."""
        visited = set()
        while path not in visited:
            visited.add(path)
            result = self.get(path, expects_json)
            yield result
            if not isinstance(result.document, dict) or not result.document.get(
                next_page_key
            ):
                return
            path = str(result.document[next_page_key])
        yield CallResult(None, 0, f"The pages lead back to {path}")

    def _send_signed_in(self, path: str) -> Response:
        service = self._service
        if self._token is None:
            response = service.transport(
                Request(
                    service.token_url,
                    service.timeout_seconds,
                    form=service.sign_in_form,
                )
            )
            if response.status in _RETRYABLE_STATUSES:
                return response
            if response.status != 200:
                raise AuthenticationError(
                    f"{service.token_url} answered HTTP {response.status}"
                )
            self._token = json.loads(response.text)["access_token"]
        return service.transport(
            Request(service.base_url + path, service.timeout_seconds, self._token)
        )


def _build_grant_form(
    grant_type: str, client_id: str, client_secret: str, **extra_fields: str
) -> dict[str, str]:
    return {
        "grant_type": grant_type,
        "client_id": client_id,
        "client_secret": client_secret,
        **extra_fields,
    }
