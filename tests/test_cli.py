"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from starloom.__main__ import find_job
from starloom.jobs import loads


def test_unknown_job_stops():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
