"""Tests for the casetrends library."""

import pytest

pytest.register_assert_rewrite("tests.support")
