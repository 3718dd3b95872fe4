"""DuckDB statements for the corpus queries that can be expressed entirely in SQL."""

from pathlib import Path
from string import Template

from cradlewatch.llm.columns import STOP_WORDS


def build_sql(query_name: str) -> str:
    """Render a query's SQL template. The input tables must exist as views with the same names."""
    template = Template(
        Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")
    )
    stop_word_literals = (
        f"'{form}'" for word in STOP_WORDS for form in (word, word.capitalize())
    )
    return template.substitute(stop_words=", ".join(stop_word_literals))
