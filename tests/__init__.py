"""Test suite for the library. All people, cards, addresses and messages are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
