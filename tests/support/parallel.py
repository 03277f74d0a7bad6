"""Run parametrized test cases concurrently, since a single small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

import pytest


def run_selected_cases(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> dict[Any, Future]:
    """Call `run_case` with the `param_name` value of every selected test that uses the calling fixture.

    Returns futures keyed by parameter value. Each test calls `result()` on its own future, which re-raises any
    exception from that case.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [test.callspec.params[param_name] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_case, case) for case in cases}
