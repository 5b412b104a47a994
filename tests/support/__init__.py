"""Test data and pure-Python reference implementations of the Spark jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
