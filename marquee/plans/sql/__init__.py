"""Expected-result SQL (DuckDB dialect) stating what each report returns.

Each file reads the warehouse tables as views under their own names.  The
test suite runs these on DuckDB and compares them with the Spark plans.
``{{name}}`` in a file stands for another file's SQL.
"""

import re
from importlib import resources


def load(name: str) -> str:
    """The expected-result SQL of one query."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda used: load(used[1]), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
