"""Path helpers: basenames, stems, suffixes and glob matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def suffix(path: Column) -> Column:
    """Lower-cased text of the basename from its last '.', '' when it has none."""
    name = basename(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.concat(F.lit("."), F.substring_index(name, ".", -1)))).otherwise(
        F.lit("")
    )


def stem(path: Column) -> Column:
    """The path without its last suffix (case kept)."""
    name = basename(path)
    has_dot = F.instr(name, ".") > 0
    return F.when(has_dot, F.regexp_extract(path, r"^(.*)\.[^./]*$", 1)).otherwise(path)


def glob_to_regex(glob: str) -> str:
    """Translate a path glob into an anchored Java regular expression.

    '*' and '?' stay within one folder level, '**/' matches zero or more
    whole folders, a '**' elsewhere matches any text, and '[...]' is a
    character class. Everything else matches literally and case-sensitively.
    """
    out = ["^"]
    i, n = 0, len(glob)
    while i < n:
        c = glob[i]
        if glob.startswith("**/", i):
            out.append("(?:[^/]*/)*")
            i += 3
        elif glob.startswith("**", i):
            out.append(".*")
            i += 2
        elif c == "*":
            out.append("[^/]*")
            i += 1
        elif c == "?":
            out.append("[^/]")
            i += 1
        elif c == "[":
            end = glob.find("]", i + 2)
            if end == -1:
                out.append(re.escape(c))
                i += 1
            else:
                body = glob[i + 1 : end]
                negate = body.startswith("!")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("^", "\\^")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = end + 1
        else:
            out.append(re.escape(c))
            i += 1
    out.append("$")
    return "".join(out)


def glob_stem(glob: str) -> str:
    """Basename of a glob without its last suffix, e.g. 'area_000_000'."""
    name = glob.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name
