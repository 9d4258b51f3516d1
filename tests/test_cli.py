"""Tests for the CLI and the README quick start."""

import re
from pathlib import Path

import pytest
from tests.support import entry, numbers, values


def test_readme_quick_start_runs(spark, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], {})
    assert "ORDERS" in capsys.readouterr().out
