"""Test doubles for the classification service. None of them opens a network connection."""

import json
import uuid
from dataclasses import replace
from pathlib import Path
from shelfgap.service.policy import UNTHROTTLED

NO_DELAY_POLICY = replace(UNTHROTTLED, backoff_seconds=0)
