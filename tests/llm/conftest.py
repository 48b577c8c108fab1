import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from rows import table


@pytest.fixture(scope="session")
def docs(spark):
    return table(spark).persist()


@pytest.fixture(scope="session")
def empty(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
