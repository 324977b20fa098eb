"""What the queries compute, stated a second time in DuckDB's SQL. The tests hold the two against each other.

A statement reads the standard tables as views. ``{{name}}`` stands for the statement in ``name.sql``; those in
``parts/`` are shared steps that read a table which the including statement defines.
"""

import re
from importlib import resources


def render_statement(name: str) -> str:
    """The statement ``name`` with everything that it includes filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda include: f"(\n{render_statement(include[1])})", text
    )
