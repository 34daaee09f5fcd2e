"""Reference statements: what jobs return, stated in DuckDB SQL over the landed tables.

Statements lie beside the jobs as ``<name>.sql``. A line ``-- include <file>`` stands for the text
of a part that several statements share.
"""

from __future__ import annotations

import re
from pathlib import Path


def statement(name: str) -> str:
    """The complete statement ``name``, its shared parts filled in."""
    text = (Path(__file__).parent / f"{name}.sql").read_text()
    return re.sub(r"^-- include (\w+)\.sql\n", lambda part: statement(part[1]), text, flags=re.M)
