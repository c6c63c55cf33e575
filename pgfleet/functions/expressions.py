"""Column expressions shared by the reports.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes per unit step of a WAL position: 'HI/LO' is HI * 2^32 + LO.
WAL_HI_FACTOR = 4294967296


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_us(start: str | Column, end: str | Column = "snapshot_ts") -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if start is later)."""
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def ms_half_even(us: Column) -> Column:
    """Microseconds to milliseconds, rounded half to even.

    ``us / 1000.0`` is exact on ties (k + 0.5 is representable), so ``rint``
    gives banker's rounding without decimal arithmetic.
    """
    return F.rint(us / F.lit(1000.0)).cast("bigint")


def ms_truncated(us: Column) -> Column:
    """Microseconds to whole milliseconds, truncated toward zero.

    Spark's integral division ``div`` truncates toward zero, as in Java.
    """
    return F.call_function("div", us, F.lit(1000))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds (with microseconds) from ``start`` to ``end`` as double."""
    return age_us(start, end).cast("double") / F.lit(1_000_000.0)


def wal_bytes(position: str | Column) -> Column:
    """Byte offset of a WAL position written 'HI/LO' in hexadecimal (either case)."""
    p = col(position)
    hi = F.conv(F.substring_index(p, "/", 1), 16, 10).cast("bigint")
    lo = F.conv(F.substring_index(p, "/", -1), 16, 10).cast("bigint")
    return hi * F.lit(WAL_HI_FACTOR) + lo


# Display names of the one-letter relation kinds (case-sensitive codes).
RELKIND_NAMES = {
    "r": "table",
    "v": "view",
    "m": "materialized view",
    "i": "index",
    "S": "sequence",
    "t": "toast",
    "f": "foreign table",
    "c": "composite",
}

# Upper-case kind names of the user-object listing, spelled exactly as its
# consumers expect them ('FOREING TABLE' included).
RELKIND_UPPER_NAMES = {
    "r": "TABLE",
    "v": "VIEW",
    "m": "MATERIALIZED VIEW",
    "i": "INDEX",
    "S": "SEQUENCE",
    "t": "TOAST",
    "f": "FOREING TABLE",
    "c": "COMPOSITE",
}

# Function volatility codes.
VOLATILITY_NAMES = {"i": "IMMUTABLE", "s": "STABLE", "v": "VOLATILE"}


def code_lookup(code: str | Column, names: dict[str, str]) -> Column:
    """Map a code to its name with a CASE chain; unknown codes give NULL."""
    c = col(code)
    out = None
    for k, v in names.items():
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(None).cast("string"))


def owner_name(rolname: str | Column, owner_oid: str | Column) -> Column:
    """Role name, or 'unknown (OID=n)' when the role is missing."""
    return F.coalesce(
        col(rolname),
        F.concat(F.lit("unknown (OID="), col(owner_oid).cast("string"), F.lit(")")),
    )


def is_user_schema(nspname: str | Column) -> Column:
    """A user schema does not start with 'pg_' and is not information_schema."""
    n = col(nspname)
    return ~n.startswith("pg_") & (n != F.lit("information_schema"))


# Memory units in kB and time units in ms, smallest first, for display.
MEMORY_UNITS_KB = [("kB", 1), ("MB", 1024), ("GB", 1024**2), ("TB", 1024**3)]
TIME_UNITS_MS = [("ms", 1), ("s", 1000), ("min", 60_000), ("h", 3_600_000), ("d", 86_400_000)]
# Base-unit factor of each stored unit: memory to kB, time to ms.
UNIT_TO_BASE = {"kB": ("mem", 1), "8kB": ("mem", 8), "MB": ("mem", 1024), "ms": ("time", 1), "s": ("time", 1000), "min": ("time", 60_000)}


def display_setting(setting: str | Column, unit: str | Column) -> Column:
    """Show a parameter value in the largest unit that divides it exactly.

    Applies when ``unit`` is a known unit and ``setting`` is a positive
    integer: the value is converted to the base unit (kB or ms) and printed
    with the largest of kB/MB/GB/TB or ms/s/min/h/d dividing it.  Any other
    value is returned unchanged.
    """
    s, u = col(setting), col(unit)
    is_pos_int = s.rlike(r"^[0-9]+$")
    n = F.when(is_pos_int, s.try_cast("decimal(24,0)"))
    shown = None
    for stored, (kind, factor) in UNIT_TO_BASE.items():
        base = n * F.lit(factor)
        units = MEMORY_UNITS_KB if kind == "mem" else TIME_UNITS_MS
        pick = None
        for name, size in reversed(units):
            text = F.concat((base / F.lit(size)).cast("decimal(29,0)").cast("string"), F.lit(name))
            cond = (base % F.lit(size)) == F.lit(0)
            pick = F.when(cond, text) if pick is None else pick.when(cond, text)
        branch = (u == F.lit(stored)) & (n > F.lit(0))
        shown = F.when(branch, pick) if shown is None else shown.when(branch, pick)
    return shown.otherwise(s)


def size_pretty(nbytes: str | Column) -> Column:
    """Readable byte count: 'n bytes' below 10240, else kB/MB/GB/TB.

    The first unit whose half-up rounded value is below 10240 is used, TB at
    the latest, printed as that integer, a space and the unit.
    """
    b = col(nbytes).cast("decimal(38,0)")
    out = F.when(F.abs(b) < F.lit(10240), F.concat(b.cast("string"), F.lit(" bytes")))
    units = [("kB", 1024), ("MB", 1024**2), ("GB", 1024**3), ("TB", 1024**4)]
    for i, (name, size) in enumerate(units):
        rounded = F.round(b / F.lit(size), 0).cast("decimal(38,0)")
        text = F.concat(rounded.cast("string"), F.lit(" " + name))
        if i < len(units) - 1:
            out = out.when(F.abs(rounded) < F.lit(10240), text)
        else:
            out = out.otherwise(text)
    return out


US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.call_function("div", F.unix_micros(col(ts)), F.lit(US_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the UTC hour, independent of the session time zone."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def utc_hour_of_day(ts: str | Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.call_function("div", F.pmod(F.unix_micros(col(ts)), F.lit(US_PER_DAY)), F.lit(US_PER_HOUR)).cast("int")


def inet_sort_key(addr: str | Column) -> Column:
    """Sort key ordering client addresses as network addresses.

    IPv4 before IPv6; IPv4 numerically by octet ('10.0.0.9' before
    '10.0.0.10'); IPv6 by text.  NULL stays NULL (callers put it last).
    """
    a = col(addr)
    v6 = a.contains(":")
    octets = F.transform(F.split(a, r"\."), lambda o: o.try_cast("int"))
    return F.when(
        a.isNotNull(),
        F.struct(
            F.when(v6, F.lit(6)).otherwise(F.lit(4)).alias("family"),
            F.when(~v6, octets).alias("octets"),
            a.alias("text"),
        ),
    )


# What can be part of a plain SQL name: letters, digits, '_', '$' and all beyond ASCII.
NAME_CHARS = r"A-Za-z0-9_$\x{80}-\x{10FFFF}"


def lower_ascii(text: str | Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def names_mentioned(text: str | Column, names: str | Column) -> Column:
    """Those of ``names`` that stand in ``text`` with no name character right before or after.

    Both are compared as they are written.  Plain names are looked up among the
    text's words, all at once; only names with other characters inside, such as
    spaces, are searched for one by one.
    """
    t = col(text)
    plain = F.array_intersect(F.split(t, f"[^{NAME_CHARS}]+"), F.filter(col(names), lambda n: n != F.lit("")))

    def stands_in_text(name: Column) -> Column:
        quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.rlike(t, F.concat(F.lit(f"(?<![{NAME_CHARS}])"), quoted, F.lit(f"(?![{NAME_CHARS}])")))

    return F.array_union(plain, F.filter(col(names), lambda n: n.rlike(f"[^{NAME_CHARS}]") & stands_in_text(n)))


def query_shape(query: str | Column) -> Column:
    """A query text without what differs between runs of the same kind of query.

    Quoted strings, numbers and parameters become ``?``, and a list of them one
    ``?``.  Case (A-Z), the layout of white space and closing semicolons do not
    matter.  An unclosed string reaches to the end of the text.
    """
    s = F.regexp_replace(col(query), r"'[^']*+(?:''[^']*+)*+(?:'|\z)", "?")
    s = F.regexp_replace(s, r"(?<![A-Za-z0-9_.$])[0-9$][A-Za-z0-9_.$]*+", "?")
    s = lower_ascii(s)
    s = F.regexp_replace(s, r"[ \t\n\x0B\f\r]+", " ")
    s = F.regexp_replace(s, r"\?(?: ?, ?\?)++", "?")
    return F.rtrim(F.ltrim(s), F.lit(" ;"))
