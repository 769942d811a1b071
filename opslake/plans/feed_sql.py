"""DuckDB SQL for current source tables, written in the slow, obvious form.

Used as independent reference queries in tests: the change feed is a view
named ``change_events``; the current rows of table T are, per id, the
highest-offset valid-JSON message of topic ``opsdb.raw.T``, absent when it is
a delete, else its after image with the declared types.
"""

from __future__ import annotations

from opslake import specs

_DUCK_TYPES = {specs.STRING: "VARCHAR", specs.D4: "DECIMAL(19,4)", specs.D8: "DECIMAL(19,8)",
               specs.TS: "TIMESTAMPTZ", specs.BOOL: "BOOLEAN"}


def _field(name: str, typ: str) -> str:
    raw = f"json_extract_string(img, '$.{name}')"
    if typ == specs.STRING:
        return f"{raw} AS {name}"
    return f"TRY_CAST({raw} AS {_DUCK_TYPES[typ]}) AS {name}"


def current_sql(table: str, with_offset: bool = False, feed: str = "change_events") -> str:
    """A SELECT of the current rows of ``table`` from the feed view."""
    cols = ",\n       ".join(_field(c, t) for c, t in specs.spec(table).all_columns)
    extra = ",\n       off AS last_offset" if with_offset else ""
    return f"""SELECT {cols}{extra}
FROM (
  SELECT op, img, off,
         row_number() OVER (PARTITION BY json_extract_string(img, '$.id') ORDER BY off DESC) AS rn
  FROM (
    SELECT json_extract_string(value, '$.op') AS op,
           CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
                ELSE json_extract(value, '$.after') END AS img,
           "offset" AS off
    FROM (SELECT * FROM {feed} WHERE topic = 'opsdb.raw.{table}' AND json_valid(value))
  )
  WHERE op IN ('c', 'r', 'u', 'd') AND json_extract_string(img, '$.id') IS NOT NULL
)
WHERE rn = 1 AND op <> 'd'"""


def with_current(tables: list[str], body: str, feed: str = "change_events") -> str:
    """``WITH`` one CTE per current table (named ``cur_<table>``), then ``body``."""
    ctes = ",\n".join(f"cur_{t} AS (\n{current_sql(t, feed=feed)}\n)" for t in tables)
    return f"WITH {ctes}\n{body}"
