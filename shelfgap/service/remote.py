"""HTTP transport for the classification service."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from shelfgap.service.client import Request, Service, Transport
from shelfgap.service.policy import CallPolicy

try:
    import requests
    from urllib3.exceptions import ReadTimeoutError
except ImportError:
    requests = None


def http_service(
    url: str, api_key: str, policy: CallPolicy = CallPolicy(), keeps_order: bool = True
) -> Service:
    """Create a service that POSTs each batch to ``url``, using one connection per task."""
    if requests is None:
        raise ImportError("Calling a service over HTTP needs the requests package")
    return Service(partial(_connect, url), api_key, policy, keeps_order)


@contextmanager
def _connect(url: str) -> Iterator[Transport]:
    with requests.Session() as session:
        yield partial(_post, session, url)


def _post(session: "requests.Session", url: str, request: Request) -> tuple[int, str]:
    try:
        # Disable redirects to avoid leaking the API key to another host.
        response = session.post(
            url,
            data=request.body.encode(),
            headers=request.headers,
            timeout=request.timeout_seconds,
            allow_redirects=False,
        )
    except requests.RequestException as error:
        is_body_read_timeout = any(
            isinstance(cause, ReadTimeoutError) for cause in error.args
        )
        if is_body_read_timeout or isinstance(error, requests.Timeout):
            raise TimeoutError from error
        raise
    return response.status_code, response.content.decode("utf-8-sig", errors="replace")
