"""Helpers of the corpus operators' tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
