"""What several test modules share: the day ages are computed for and the data folder."""

import os

import pytest

AS_OF = "2025-06-15"


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
