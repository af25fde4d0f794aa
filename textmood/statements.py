"""Reference implementations of the jobs in DuckDB SQL.

The statements are in the ``sql`` directories next to the jobs. They prioritize readability over speed and
share no logic with the Spark code, so the tests use them to verify its results.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from textmood.functions.stop_words import STOP_WORDS

_SQL_PACKAGES = ("textmood.plans", "textmood.streaming")

# Shared SQL fragments. Any other $name placeholder expands to the statement of that name.
_SQL_FRAGMENTS = {
    "SPACE": r"\t-\r\x1c-\x1f\x85\p{Z}",
    "WORD": r"\p{L}\p{N}_",
    "STOP_WORDS": str(list(STOP_WORDS)),
    "TERMS": r"regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]{2,}')",
    "DRAW": "('0x' || left(md5('26105111:' || text), 8))::BIGINT",
    "CLASS_COUNTS": (
        "count(*) FILTER (sentiment = 'Positive') AS positive, "
        "count(*) FILTER (sentiment = 'Neutral') AS neutral, "
        "count(*) FILTER (sentiment = 'Negative') AS negative"
    ),
    "MEAN_POLARITY": "if(abs(avg(polarity)) < 5e-7, 0, avg(polarity)) AS mean_polarity",
}


def _source(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _SQL_PACKAGES)
    return next((candidate for candidate in candidates if candidate.is_file()), None)


def has_statement(name: str) -> bool:
    """Return whether a job has a reference SQL statement. Approximate and iteratively fitted results have none."""
    return _source(name) is not None


def render_statement(name: str) -> str:
    """Render the named statement as a self-contained query over the input tables."""
    sql_file = _source(name)
    if sql_file is None:
        raise KeyError(f"no statement is named {name!r}")
    return expand_placeholders(sql_file.read_text(encoding="utf-8"))


def expand_placeholders(query: str) -> str:
    """Replace each ``$name`` placeholder in a query with the statement or fragment of that name."""
    template = Template(query)
    substitutions = {
        key: _SQL_FRAGMENTS.get(key) or f"(\n{render_statement(key)})"
        for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
