"""Batching, rate limiting and retry policy for service calls.

The client and the call log reports share these definitions.
"""

from dataclasses import dataclass
from http import HTTPStatus

# The service's published limits.
MAX_BATCH_SIZE = 200
MAX_REQUESTS_PER_SECOND = 5

NAMED_STATUSES = {
    HTTPStatus.OK.value: "ok",
    HTTPStatus.UNAUTHORIZED.value: "auth_error",
    HTTPStatus.TOO_MANY_REQUESTS.value: "rate_limited",
}
FIRST_SERVER_ERROR = HTTPStatus.INTERNAL_SERVER_ERROR.value

# Action to take for each outcome while attempts remain.
NEXT_STEPS = {
    "ok": "accept",
    "auth_error": "abort",
    "rate_limited": "retry",
    "server_error": "retry",
    "timeout": "retry",
    "bad_body": "drop",
    "other_status": "drop",
    "exception": "drop",
}


def classify_outcome(status: int | None, failure: str | None) -> str:
    """Classify a call without parsing the response body, since an HTTP 200 is never retried."""
    if status is None:
        return "timeout" if failure == "timeout" else "exception"
    if status >= FIRST_SERVER_ERROR:
        return "server_error"
    return NAMED_STATUSES.get(status, "other_status")


@dataclass(frozen=True)
class CallPolicy:
    """Batching, rate limit and retry settings. The defaults respect the published limits.

    ``senders`` tasks run concurrently, each pausing between batches, and their combined rate stays
    within ``requests_per_second``. Responses are committed to the call log every
    ``batches_per_commit`` batches, which bounds the work lost if the job is interrupted. ``None``
    disables a limit.
    """

    batch_size: int = MAX_BATCH_SIZE
    max_attempts: int = 3
    timeout_seconds: float = 30.0
    backoff_seconds: float = 1
    pause_seconds: float = 0.5
    requests_per_second: int | None = MAX_REQUESTS_PER_SECOND
    senders: int | None = MAX_REQUESTS_PER_SECOND
    batches_per_commit: int | None = 2_000

    def __post_init__(self) -> None:
        if not 1 <= self.batch_size <= MAX_BATCH_SIZE:
            raise ValueError(f"batch_size must be between 1 and {MAX_BATCH_SIZE}")
        for name in (
            "max_attempts",
            "requests_per_second",
            "senders",
            "batches_per_commit",
        ):
            if (limit := getattr(self, name)) is not None and limit < 1:
                raise ValueError(f"{name} must be at least 1")
        if (
            self.requests_per_second
            and not 0 < (self.senders or 0) <= self.requests_per_second
        ):
            raise ValueError("senders must be between 1 and requests_per_second")

    @property
    def spacing_seconds(self) -> float:
        """Minimum interval between consecutive requests from one sender.

        Each sender gets an integer quota of requests per second, so the global rate limit holds in
        any one-second window without shared state or synchronised clocks.
        """
        return (
            1 / (self.requests_per_second // self.senders)
            if self.requests_per_second
            else 0
        )

    def next_step(self, outcome: str, attempt: int) -> str:
        """Return ``accept``, ``abort``, ``retry``, ``give_up`` or ``drop``. Attempts are 0-based."""
        action = NEXT_STEPS[outcome]
        return (
            "give_up"
            if action == "retry" and attempt >= self.max_attempts - 1
            else action
        )

    def wait_seconds(self, outcome: str, attempt: int) -> float:
        """Return the backoff delay after a call.

        HTTP 429 and 5xx back off even after the final attempt, so an overloaded service can recover.
        """
        if outcome == "rate_limited":
            return self.backoff_seconds * 2 ** (attempt + 1)
        if outcome == "server_error" or self.next_step(outcome, attempt) == "retry":
            return self.backoff_seconds
        return 0


# For services without rate limits: all tasks send requests with no throttling.
UNTHROTTLED = CallPolicy(
    pause_seconds=0, requests_per_second=None, senders=None, batches_per_commit=None
)
