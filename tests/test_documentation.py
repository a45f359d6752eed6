"""Every query is documented in the CLI help and in docs/queries.md."""

import inspect
from pathlib import Path

import pytest

from storelens import cli
from storelens.queries.catalog import all_queries


def test_docs_and_cli_help_describe_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in all_queries().items():
        assert f"{name}: {inspect.getdoc(query)}" in help_text
        assert f"| `{name}` | {inspect.getdoc(query)} |" in docs_text
