"""Index type selector: which index types a collection keeps.

A selector is a comma list such as ``ALL,-HEAP``. Tokens are whole words in
any letter case; ``_`` stands for a space (``CLUSTERED_COLUMNSTORE``); spaces
and line breaks around commas are ignored, as are unknown tokens. ``ALL``
means the five standard types; ``XML`` and ``SPATIAL`` are kept only when
named. A leading ``-`` excludes, and an exclusion wins over any inclusion.
A null selector keeps nothing.

The selector is a job parameter, so it resolves to a literal type list that
Spark pushes into the scan as an ``IN`` filter.
"""

from __future__ import annotations

import re

# The five index types that ALL stands for.
STANDARD_TYPES = (
    "HEAP",
    "CLUSTERED",
    "NONCLUSTERED",
    "CLUSTERED COLUMNSTORE",
    "NONCLUSTERED COLUMNSTORE",
)
# Types that a selector must name explicitly.
OTHER_TYPES = ("XML", "SPATIAL")
ALL_TYPES = STANDARD_TYPES + OTHER_TYPES


def _expand(token: str) -> tuple[str, ...]:
    name = re.sub(r"\s+", " ", token.replace("_", " ")).strip().upper()
    if name == "ALL":
        return STANDARD_TYPES
    return (name,) if name in ALL_TYPES else ()


def resolve_index_types(selector: str | None) -> tuple[str, ...]:
    """The index types a selector keeps, in a fixed order."""
    if selector is None:
        return ()
    keep: set[str] = set()
    drop: set[str] = set()
    for raw in selector.split(","):
        token = raw.strip()
        if token.startswith("-"):
            drop.update(_expand(token[1:]))
        elif token:
            keep.update(_expand(token))
    return tuple(t for t in ALL_TYPES if t in keep and t not in drop)
