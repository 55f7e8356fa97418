"""DuckDB reference SQL for the jobs, stated independently of the Spark code.

Each ``.sql`` file here states what one job returns, over views named after the
raw inputs (``ae_visits``, ``ward_census``, ``return_lines``). Files may use
``{name}`` to embed another file as a subquery; :func:`render` expands them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def _lenient(field: str) -> str:
    t = f"trim({field})"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END, 0)::INT"


_FRAGMENTS = {
    "lenient_att": _lenient("att_type1"),
    "lenient_over": _lenient("over4h_type1"),
    "lenient_w412": _lenient("waited_4_12h"),
    "lenient_w12": _lenient("waited_12h_plus"),
    "lenient_adm": _lenient("adm_type1"),
}


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


@cache
def render(name: str) -> str:
    """The full SQL of ``name``.sql with every ``{other}`` expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))

    def sub(m: re.Match) -> str:
        key = m.group(1)
        if key in _FRAGMENTS:
            return _FRAGMENTS[key]
        if (_DIR / f"{key}.sql").exists():
            return render(key)
        return m.group(0)

    return _PLACEHOLDER.sub(sub, body).strip()
