"""Run parametrized test cases concurrently, since a small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 6


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[Hashable, Future]:
    """Call `run_case(case)` concurrently for each selected test that uses the requesting fixture.

    Each test must have a parameter named `case`. Returns completed futures keyed by case;
    calling `result()` re-raises any exception from that case.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {case: pool.submit(run_case, case) for case in cases}
