"""Extract and repair the JSON payload that a crawled page assigns to a script variable."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions.columns import ColumnOrName, as_column
from dockflow.functions.text import null_if_empty

Repairs = Iterable[tuple[str, str]]

_ESCAPED_BACKSLASHES = r"(?<!\\)(?<pairs>(?:\\\\)*?)"


def extract_payload(html: ColumnOrName, variable: str) -> Column:
    """Extract the single-quoted string assigned to ``variable``, or null if the page has none.

    Uses the first line with a complete assignment. Within that line, the payload runs from the last
    assignment to the last ``';``. Only line feeds terminate a line, because station names can
    contain U+2028.
    """
    prefix = f"var {variable} = '"
    assignments = F.regexp_extract(html, f"(?d)({re.escape(prefix)}.*)';", 1)
    return F.substring_index(null_if_empty(assignments), prefix, -1)


def apply_repairs(payload: ColumnOrName, repairs: Repairs) -> Column:
    """Apply the literal replacements to the payload in the given order.

    A match that starts with a backslash is skipped if that backslash is itself escaped.
    """
    payload = as_column(payload)
    for search, replacement in repairs:
        if search.startswith("\\"):
            payload = F.regexp_replace(
                payload,
                _build_repair_pattern(search),
                f"${{pairs}}{re.escape(replacement)}",
            )
        else:
            payload = F.replace(payload, F.lit(search), F.lit(replacement))
    return payload


def count_repairs(payload: ColumnOrName, repairs: Repairs) -> Column:
    """Count the replacements that `apply_repairs` makes, returning 0 for a null payload."""
    count = F.lit(0)
    for search, replacement in repairs:
        count += F.regexp_count(payload, F.lit(_build_repair_pattern(search)))
        payload = apply_repairs(payload, [(search, replacement)])
    return F.coalesce(count, F.lit(0))


def _build_repair_pattern(search: str) -> str:
    return (_ESCAPED_BACKSLASHES if search.startswith("\\") else "") + re.escape(search)
