"""Text cleaning expressions with Python string semantics, written with Spark SQL built-ins.

Spark's ``trim`` removes only spaces and ``initcap`` starts words only after a space, so the
job's rules (strip every Unicode white space, start a word after any non-letter) are spelled
out with ``btrim``, regular expressions and ``initcap``. Each expression is built as one SQL
expression, so a plan needs one call per cleaned column.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space.
WHITESPACE_CODEPOINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)
# The same set as a SQL string literal, and as a regex character class inside one.
_WS_LITERAL = "'" + "".join(f"\\u{c:04x}" for c in WHITESPACE_CODEPOINTS) + "'"
_WS_CLASS = "[" + "".join(f"\\\\x{{{c:x}}}" for c in WHITESPACE_CODEPOINTS) + "]"
# Mark put after every non-letter so that the next character starts a word for initcap; the
# mark begins with a Unicode noncharacter, which text does not contain.
_WORD_MARK = "\\uffff "


def sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(x: str) -> str:
    return f"btrim({x}, {_WS_LITERAL})"


def title_case_sql(x: str) -> str:
    marked = f"regexp_replace({x}, '(\\\\P{{L}})', '$1{_WORD_MARK}')"
    return f"replace(initcap({marked}), '{_WORD_MARK}', '')"


def canonical_label_sql(x: str, aliases: Mapping[str, str], null_label: str | None = None) -> str:
    u = f"upper({strip_sql(x)})"
    cases = " ".join(f"WHEN {_sql_literal(k)} THEN {_sql_literal(v)}" for k, v in aliases.items())
    out = f"CASE {u} {cases} ELSE {u} END"
    return f"coalesce({out}, {_sql_literal(null_label)})" if null_label is not None else out


def normalized_name_sql(x: str, null_label: str | None = None) -> str:
    spaced = f"translate(lower({strip_sql(x)}), '-_', '  ')"
    collapsed = f"regexp_replace({spaced}, '{_WS_CLASS}+', ' ')"
    out = title_case_sql(collapsed)
    return f"coalesce({out}, {_sql_literal(null_label)})" if null_label is not None else out


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, ...)."""
    return F.expr(strip_sql(sql_name(c))) if isinstance(c, str) else F.btrim(c, F.lit(WHITESPACE_CHARS))


def title_case(c) -> Column:
    """Title case: a letter that follows a letter is lower-cased, any other letter capitalised.

    ``o'neil`` gives ``O'Neil`` and ``4k tv`` gives ``4K Tv``. Spark's ``initcap`` starts words
    only after a space, so a mark ending in a space is put after every non-letter, ``initcap``
    runs, and the marks are taken out again.
    """
    if isinstance(c, str):
        return F.expr(title_case_sql(sql_name(c)))
    marked = F.regexp_replace(c, "(\\P{L})", "$1￿ ")
    return F.replace(F.initcap(marked), F.lit("￿ "), F.lit(""))


def canonical_label(c, aliases: Mapping[str, str], null_label: str | None = None) -> Column:
    """Strip, upper-case and map through ``aliases``; unknown values keep the upper-case form."""
    if isinstance(c, str):
        return F.expr(canonical_label_sql(sql_name(c), aliases, null_label))
    upper = F.upper(strip(c))
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    out = F.coalesce(F.try_element_at(mapping, upper), upper)
    return F.coalesce(out, F.lit(null_label)) if null_label is not None else out


def normalized_name(c, null_label: str | None = None) -> Column:
    """Strip, lower-case, turn '-' and '_' into spaces, collapse white space runs, title-case.

    Stripping happens before the separators become spaces, so ``-tv`` keeps a leading space.
    """
    if isinstance(c, str):
        return F.expr(normalized_name_sql(sql_name(c), null_label))
    ws_class = "[" + "".join(f"\\x{{{cp:x}}}" for cp in WHITESPACE_CODEPOINTS) + "]"
    spaced = F.translate(F.lower(strip(c)), "-_", "  ")
    out = title_case(F.regexp_replace(spaced, ws_class + "+", " "))
    return F.coalesce(out, F.lit(null_label)) if null_label is not None else out
