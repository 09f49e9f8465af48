"""Python workers import the package from the same folder as the tests."""

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def workers_find_package(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT
