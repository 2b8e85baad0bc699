"""Tests for the CLI, from ingesting a fetcher's output directory to querying the exported store."""

import json

import pytest
from shelfwatch.cli import main
from shelfwatch.registry import all_queries
from tests.support import timestamp_at


@pytest.mark.parametrize("platform", [[], ["--platform", "invalid"]])
def test_run_command_requires_valid_platform(platform):
    with pytest.raises(SystemExit):
        main(["run", "--data", "in", "--home", "out", "--run-id", "1", *platform])


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert query_names == list(all_queries())
