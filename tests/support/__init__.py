"""Shared test utilities: table builders, comparison helpers and row-by-row reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
