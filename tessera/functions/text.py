"""Column expressions for cleaning text and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.strip() sees it.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def has_visible_char(c: Column) -> Column:
    """True when the text holds at least one character that is not white space; null gives false."""
    return F.coalesce(F.length(ustrip(c)) > 0, F.lit(False))


def destination_id(link: Column) -> Column:
    """A bare id (letters, digits, '_' or '-') passes; a URL gives the token after '/d/'; else null."""
    s = ustrip(link)
    bare = F.when(s.rlike(r"^[A-Za-z0-9_-]+$"), s)
    token = F.nullif(F.regexp_extract(s, r"/d/([^/]*)", 1), F.lit(""))
    return F.coalesce(bare, token)


def destination_id_or_link(link: Column) -> Column:
    """As :func:`destination_id`, falling back to the stripped link itself."""
    return F.coalesce(destination_id(link), ustrip(link))
