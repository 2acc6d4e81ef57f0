"""How one task calls the service: retries, waits and pace. The API key is made up for the tests."""

import io
from dataclasses import replace

import pytest
import requests
from shelfgap.service.policy import CallPolicy

API_KEY = "made-up-key"
NO_RATE_LIMIT_POLICY = CallPolicy(requests_per_second=None)


class FakeClock:
    def __init__(self, now: float = 0.0):
        self.now = now
        self.sleeps: list[float] = []

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.sleeps.append(seconds)
        self.now += seconds + 1e-5


def make_batches(n: int) -> list[dict]:
    batch = {"run_id": 1, "n_titles": 2, "body": "{}", "attachment": None}
    return [batch | {"batch_no": batch_no} for batch_no in range(n)]


@pytest.mark.parametrize(
    "options",
    [{"batch_size": 201}, {"max_attempts": 0}, {"senders": 6}, {"senders": None}],
)
def test_policy_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        CallPolicy(**options)
