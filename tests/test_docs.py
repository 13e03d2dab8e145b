"""Check that the documentation matches the library's behavior."""

import re
import shlex
import shutil
from pathlib import Path

from cardsieve import cli
from cardsieve.plans import all_queries

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")
QUERY_LIST = (ROOT / "docs/queries.md").read_text(encoding="utf-8")


def test_quick_start_examples_run(spark, data_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copyfile(f"{data_dir}/card_transactions.parquet", inbox / "arrivals.parquet")
    namespace = {
        "spark": spark,
        "data_dir": data_dir,
        "workspace_dir": f"{tmp_path}/fraud",
        "inbox_dir": str(inbox),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert namespace["scored"].count() == namespace["payments"].count()


def test_readme_commands_match_cli():
    for line in re.findall(r"^python -m cardsieve (\w.*)$", README, re.MULTILINE):
        cli.build_parser().parse_args(shlex.split(line))
    assert all(f"`{command}`" in README for command in cli.COMMANDS)


def test_every_query_is_listed_with_its_docstring_summary():
    documented_queries = re.findall(
        r"^\| `(\w+)` \| (.*) \|$", QUERY_LIST, re.MULTILINE
    )
    assert dict(documented_queries) == {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
