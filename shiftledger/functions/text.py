"""Normalization of free text and manually entered names."""

from __future__ import annotations

from shiftledger.functions.sql import literal

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def name_key(name: str) -> str:
    """Build a join key by lowercasing, removing accents and collapsing whitespace. Null or blank names become `''`.

    Spark has no function for Unicode decomposition, but it bundles ICU for its collations, so this still
    runs in the JVM. `reflect` is only allowed in a projection, so add the key as a column before joining on it.
    """
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', coalesce({name}, ''), false)"
    unaccented = rf"regexp_replace({decomposed}, r'\p{{M}}+', '')"
    return rf"trim(regexp_replace(lower({unaccented}), r'(?U)\s+', ' '))"


def stable_uuid(*parts: str) -> str:
    """Hash `parts` into a deterministic UUID-formatted ID, so that task retries produce the same value."""
    string_parts = ", ".join(f"CAST({part} AS STRING)" for part in parts)
    digest = f"md5(to_json(array({string_parts})))"
    return (
        f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    )
