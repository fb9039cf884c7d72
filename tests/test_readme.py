from pathlib import Path

from lakeloom.cli import COMMANDS
from lakeloom.results import QUERIES


def test_readme_lists_all_commands_and_queries():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in (*COMMANDS, *QUERIES) if f"`{name}`" not in readme] == []
