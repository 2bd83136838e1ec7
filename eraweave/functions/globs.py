"""Wildcard path selection.

A layout names its files with a glob in which ``*`` matches any run of
characters, ``/`` included, and every other character stands for itself.
Matching is case-sensitive.  Every archive line is matched, so the glob is not
left to a regular expression: its fixed parts are looked up in order, each as
far left as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIKE_ESCAPE = "\\"


def glob_to_like(glob: str) -> str:
    """Translate a ``*`` glob into a LIKE pattern with backslash escapes."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("%")
        elif ch in ("%", "_", _LIKE_ESCAPE):
            out.append(_LIKE_ESCAPE + ch)
        else:
            out.append(ch)
    return "".join(out)


def glob_matches(path: Column, glob: str) -> Column:
    """True when ``path`` matches the glob."""
    first, *rest = glob.split("*")
    if not rest:
        return path == glob
    middle, last = [part for part in rest[:-1] if part], rest[-1]
    matches = path.startswith(first) & path.endswith(last)
    # Most paths lack a part altogether, which is cheaper to see than where it stands.
    for part in middle:
        matches = matches & path.contains(part)
    free = F.lit(len(first) + 1)
    for part in middle:
        found = F.call_function("locate", F.lit(part), path, free)
        matches = matches & (found > 0)
        free = found + len(part)
    return matches & (F.length(path) >= free + (len(last) - 1))
