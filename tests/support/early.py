"""Fixtures that take long, computed in the background from the start of the test session."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from concurrent.futures import Executor, Future

import pytest

_FUNCTIONS: dict[tuple[str, str], Callable] = {}
_FUTURES: dict[Callable, Future] = {}


def early_fixture(function: Callable):
    """Declare a fixture of a test module. It may use fixtures of the whole session only."""
    _FUNCTIONS[function.__module__, function.__name__] = function

    @pytest.fixture(name=function.__name__)
    def awaited():
        return _FUTURES[function].result()

    return awaited


def needed_by(item: pytest.Item) -> list[Callable]:
    """The early fixtures of a test."""
    keys = ((item.module.__name__, name) for name in item.fixturenames)
    return [_FUNCTIONS[key] for key in keys if key in _FUNCTIONS]


def start(request: pytest.FixtureRequest, pool: Executor) -> None:
    """Start the early fixtures of all selected tests."""
    for function in dict.fromkeys(
        function for item in request.session.items for function in needed_by(item)
    ):
        arguments = map(request.getfixturevalue, inspect.signature(function).parameters)
        _FUTURES[function] = pool.submit(function, *arguments)
