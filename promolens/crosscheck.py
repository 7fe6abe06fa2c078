"""DuckDB reference queries for validating job results on a second engine.

Each query is stored in a ``sql`` folder next to its job, in a file named after its result, and uses the
as-of time and campaigns of the sample feeds. Queries favor clarity over scalability. A query can select
from another by name, or from ``merged_<name>``, which runs that query with the incremental delivery
appended to the feeds.
"""

import re
from pathlib import Path

from promolens.sources.feeds import DELIVERIES

_SOURCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SOURCE_TABLE_PATTERN = "merged_"


class SqlStatementRegistry:
    """SQL statements from this package and any additional ``folders``, indexed by name."""

    def __init__(self, *folders: Path):
        files = [
            file
            for folder in (Path(__file__).parent, *folders)
            for file in folder.glob("*/sql/*.sql")
        ]
        self._texts = {
            file.stem: file.read_text(encoding="utf-8").strip() for file in files
        }

    def __contains__(self, name: str) -> bool:
        return name.removeprefix(_SOURCE_TABLE_PATTERN) in self._texts

    def __getitem__(self, name: str) -> str:
        return self.complete(f"SELECT * FROM {name}")

    def complete(self, query: str) -> str:
        """Return ``query`` with its dependencies as CTEs, ready to run against views named after the feeds."""
        ctes = ",\n".join(
            f"{name} AS MATERIALIZED (\n{sql}\n)"
            for name, sql in self._inputs(query).items()
        )
        return f"WITH {ctes}\nSELECT * FROM ({query})" if ctes else query

    def _inputs(self, query: str) -> dict[str, str]:
        dependencies = {}
        for name in dict.fromkeys(_SOURCE.findall(query)):
            if name in self._texts:
                dependencies |= self._inputs(self._texts[name]) | {
                    name: self._texts[name]
                }
            elif name in self:
                feed_ctes = ", ".join(
                    f"{feed} AS (FROM {feed} UNION ALL FROM {delivery})"
                    for delivery, feed in DELIVERIES.items()
                )
                dependencies[name] = (
                    f"WITH {feed_ctes}\nSELECT * FROM ({self[name.removeprefix(_SOURCE_TABLE_PATTERN)]})"
                )
        return dependencies
