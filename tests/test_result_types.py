"""Check that every built-in query returns the column names, types and order that its users rely on."""

import tomllib
from pathlib import Path

import pytest

from keepline.catalog import QUERIES

EXPECTED_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("result_types.toml").read_text()
)


@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
@pytest.mark.parametrize("query", QUERIES)
def test_result_matches_expected_schema(results, query, data_dir):
    results(query, data_dir)
    assert ", ".join(map(" ".join, results.types[query])) == " ".join(
        EXPECTED_SCHEMAS[query].split()
    )
