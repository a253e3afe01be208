"""Test suite for millrace."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
