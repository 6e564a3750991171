"""Column functions over file paths and names.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are evaluated next to the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_path(path="path", level: int = -2) -> Column:
    """The ``level``-th ``/`` segment of a path; -2 is the parent folder.

    A path with too few segments gives null instead of an error.
    """
    return F.try_element_at(F.split(_col(path), "/"), F.lit(level))


def file_name(path="path") -> Column:
    """The last ``/`` segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path="path") -> Column:
    """Everything before the last ``/`` of a path (null when there is none)."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/[^/]*$", 1))


def place_below(root: str, path="path") -> Column:
    """The part of a path below the folder ``root``, whichever way the scheme
    of either is written (``file:/a``, ``file:///a`` or ``/a``)."""
    folder = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    p = _col(path)
    return F.substr(p, F.instr(p, folder) + F.lit(len(folder)))


def is_hidden_name(name) -> Column:
    """Names starting with ``_`` or ``.``, which file scans skip."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".")


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``, ``{a,b}``) to an
    anchored Java regular expression, matched case-sensitively."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            j = glob.find("}", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                alts = [glob_to_regex(a)[1:-2] for a in glob[i + 1 : j].split(",")]
                out.append("(?:" + "|".join(alts) + ")")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + r"\z"


def name_matches(name, glob: str | None) -> Column:
    """Whether a file name matches ``glob`` (always true without a glob)."""
    if glob is None:
        return F.lit(True)
    return _col(name).rlike(glob_to_regex(glob))


def listed_file(path="path", length="length") -> Column:
    """Files a file scan returns: not empty and not hidden."""
    return (_col(length) > 0) & ~is_hidden_name(file_name(path))


def image_file(path="path", length="length", glob: str = "*.jpg") -> Column:
    """Files that a recursive ``*.jpg`` scan returns: listed and matching."""
    return listed_file(path, length) & name_matches(file_name(path), glob)
