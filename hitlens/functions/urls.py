"""Splitting URLs as browsers send them: odd characters and bad escapes included.

Strict URI parsers reject such URLs, so the parts are cut out of the text as it stands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlens.functions.text import nonempty, once

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(?=//)"
AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\\]*)"


def decode(text: Column) -> Column:
    """Resolve percent escapes; text with any escape that is no valid UTF-8 stays as it is."""
    def choose(both: Column) -> Column:
        raw, plain = both["raw"], both["plain"]
        damaged = plain.contains("�") & ~raw.contains("�") & ~F.upper(raw).contains("%EF%BF%BD")
        return F.when(plain.isNull() | damaged, raw).otherwise(plain)

    plain = lambda raw: F.struct(raw.alias("raw"), F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))).alias("plain"))
    return once(once(text, plain), choose)


#: Escapes of characters that part a URL (; / ? : @ & = + $ , #). Decoded, they would change what a path means.
PARTING = r"(?i)%(3B|2F|3F|3A|40|26|3D|2B|24|2C|23)"


def decode_path(text: Column) -> Column:
    """As :func:`decode`, but escapes of characters that part a URL stay."""
    def resolve(raw: Column) -> Column:
        kept = F.regexp_replace(raw, PARTING, "%25$1")
        return once(decode(kept), lambda plain: F.when(plain == kept, raw).otherwise(plain))

    return once(text, resolve)


def resolve_dots(path: Column) -> Column:
    """The path without its ``.`` and ``..`` steps."""
    return once(path, _without_dots)


def _without_dots(path: Column) -> Column:
    def step(done: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                .when(part == ".", done).otherwise(F.concat(done, F.array(part))))

    steps = F.aggregate(F.split(F.substring(path, 2, 1 << 30), "/"), F.array().cast("array<string>"), step)
    ends_in_folder = path.rlike(r"/\.\.?$") & (F.size(steps) > 0)
    resolved = F.concat(F.lit("/"), F.array_join(steps, "/"), F.when(ends_in_folder, F.lit("/")).otherwise(F.lit("")))
    return F.when(path.rlike(r"/\.\.?(/|$)"), resolved).otherwise(path)


def url_host(url: Column, base_host: Column) -> Column:
    """Host of the URL in lower case, without user and port; ``base_host`` for a relative URL."""
    own = F.regexp_replace(F.regexp_extract(url, AUTHORITY, 1), r"^.*@|:[0-9]*$", "")
    return F.when(url.isNotNull(), F.lower(F.when(own != "", own).otherwise(base_host)))


def url_path(url: Column) -> Column:
    """Path of the URL resolved against the root of a site, escapes kept; it starts with ``/``."""
    path = F.regexp_extract(F.regexp_replace(url, AUTHORITY, ""), r"^[^?#]*", 0)
    return resolve_dots(F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def url_query(url: Column) -> Column:
    """What stands between ``?`` and ``#``; NULL without a ``?``."""
    return F.when(url.rlike(r"^[^?#]*\?"), F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1))


def url_fragment(url: Column) -> Column:
    """What stands after the first ``#``; empty without one."""
    return F.regexp_extract(url, r"(?s)^[^#]*#(.*)$", 1)


def query_value(query: Column, key: str) -> Column:
    """First value of ``key`` in a query string, decoded (``+`` is a space); NULL when absent."""
    raw = F.when(query.rlike(f"(?:^|&){key}="), F.regexp_extract(query, f"(?:^|&){key}=([^&]*)", 1))
    return F.when(raw.isNotNull(), decode(F.replace(raw, F.lit("+"), F.lit(" "))))


def is_absolute(url: Column) -> Column:
    return F.coalesce(url.rlike(SCHEME), F.lit(False))


def site_host(hostname: Column) -> Column:
    """The host that relative URLs of a hit belong to."""
    return F.when(nonempty(hostname), hostname).otherwise(F.lit("localhost"))
