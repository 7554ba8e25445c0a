"""Tests for the weatherstream library."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
