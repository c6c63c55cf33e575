"""Catalog reports over the nested per-database catalog dumps.

Each dump row holds lists (classes, namespaces, statistics, files, ...).
They are exploded into flat rows keyed by KD = (instance_id, snapshot_ts,
dbname) and joined on KD plus an oid, so a large dump is spread over many
tasks by oid instead of being handled as one row.  Role and tablespace
names come from the server catalog of the same snapshot, looked up in the
dump row before it is exploded.
Object ids repeat across databases and servers, so every join carries the
full key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import (
    RELKIND_NAMES,
    RELKIND_UPPER_NAMES,
    VOLATILITY_NAMES,
    code_lookup,
    is_user_schema,
    owner_name,
    size_pretty,
)
from pgfleet.schemas import CATALOG_LISTS, K, KD


def flat(db_catalog: DataFrame, name: str) -> DataFrame:
    """One row per element of list ``name`` with the dump key KD."""
    if name not in CATALOG_LISTS:
        raise ValueError(f"unknown catalog list {name!r}")
    return db_catalog.select(*KD, F.explode(name).alias("_e")).select(*KD, "_e.*")


def keyed(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that shuffles both sides by its key.

    By the size of the packed files Spark would take flattened dumps for short
    lists, and send them whole to the driver and to every executor.
    """
    return rows.hint("merge")


def name_of(entries: str, name: str, oid: str) -> Column:
    """``name`` of the entry with this oid in a list column, or NULL."""
    return F.get(F.filter(entries, lambda e: e["oid"] == F.col(oid)), F.lit(0))[name]


def flat_named(db_catalog: DataFrame, name: str, schema: str, server_catalog: DataFrame | None = None, owner: str | None = None) -> DataFrame:
    """``flat`` with the schema's name and, with a server catalog, the owner's and for classes the tablespace's.

    The short lists of names are part of the dump's row, or joined to it, before
    it is exploded.  A join per element would send all relations of one owner or
    of the default tablespace to one task.
    """
    dumps, lists = db_catalog.select(*KD, name, "namespaces"), ["namespaces"]
    looked_up = [name_of("namespaces", "nspname", f"_e.{schema}").alias("nspname")]
    if server_catalog is not None:
        dumps = dumps.join(keyed(server_catalog.select(*K, "roles", "tablespaces")), K, "left")
        lists += ["roles", "tablespaces"]
        looked_up.append(name_of("roles", "rolname", f"_e.{owner}").alias("rolname"))
        if name == "classes":
            looked_up.append(name_of("tablespaces", "spcname", "_e.reltablespace").alias("spcname"))
    return dumps.select(*KD, *lists, F.explode(name).alias("_e")).select(*KD, "_e.*", *looked_up)


def newest_table_names(db_catalog: DataFrame) -> DataFrame:
    """The distinct names of the user tables in each database's newest dump, as a list per database.

    They are picked inside the dump's own lists; nothing is exploded or joined.
    """
    newest = db_catalog.groupBy("instance_id", "dbname").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    dumps = db_catalog.select(*KD, "namespaces", "classes").join(newest, KD, "left_semi")
    schemas = F.transform(F.filter("namespaces", lambda n: is_user_schema(n["nspname"])), lambda n: n["oid"])
    tables = F.filter(
        "classes",
        lambda c: (c["relkind"] == F.lit("r")) & (c["relname"] != F.lit("")) & F.array_contains(F.col("_schemas"), c["relnamespace"]),
    )
    names = F.array_distinct(F.transform(tables, lambda c: c["relname"]))
    return dumps.withColumn("_schemas", schemas).select("instance_id", "dbname", names.alias("table_names")).dropDuplicates(["instance_id", "dbname"])


def _tablespace_name() -> Column:
    """Tablespace name; the default tablespace (oid 0) shows as NULL."""
    return F.when(F.col("reltablespace") != F.lit(0), F.col("spcname"))


def _classes_named(db_catalog: DataFrame, server_catalog: DataFrame | None = None, kinds: list[str] | None = None) -> DataFrame:
    """Classes with schema name and, with a server catalog, owner and tablespace names."""
    c = flat_named(db_catalog, "classes", "relnamespace", server_catalog, "relowner")
    return c if kinds is None else c.filter(F.col("relkind").isin(*kinds))


def db_objects(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Every relation of every dump with schema, kind, owner, tablespace and options."""
    c = _classes_named(db_catalog, server_catalog)
    return c.select(
        *KD,
        F.col("oid").alias("object_oid"),
        F.col("nspname").alias("schema_name"),
        F.col("relname").alias("object_name"),
        code_lookup("relkind", RELKIND_NAMES).alias("object_type"),
        owner_name("rolname", "relowner").alias("object_owner"),
        _tablespace_name().alias("tablespace"),
        F.col("reloptions").alias("object_options"),
    )


TABLE_STATS = ["seq_scan", "seq_tup_read", "idx_scan", "idx_tup_fetch", "n_tup_ins", "n_tup_upd", "n_tup_del", "n_tup_hot_upd"]


def db_tables(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Ordinary tables with owner, tablespace and access statistics."""
    c = _classes_named(db_catalog, server_catalog, ["r"])
    stats = flat(db_catalog, "table_stats").withColumnRenamed("relid", "oid")
    c = c.join(keyed(stats), KD + ["oid"], "left")
    return c.select(
        *KD,
        F.col("oid").alias("table_oid"),
        F.col("nspname").alias("schema_name"),
        F.col("relname").alias("table_name"),
        owner_name("rolname", "relowner").alias("table_owner"),
        _tablespace_name().alias("tablespace"),
        *TABLE_STATS,
    )


def file_bytes(db_catalog: DataFrame) -> DataFrame:
    """Bytes of all forks per relation of each dump: (KD, relid, bytes)."""
    return flat(db_catalog, "relation_files").groupBy(*KD, "relid").agg(F.sum("bytes").alias("bytes"))


def relation_sizes(db_catalog: DataFrame) -> DataFrame:
    """Table, index and total bytes per relation of each dump.

    table_size is the relation's own files plus, when it has a TOAST table,
    the TOAST table's files and its indexes' files; indexes_size is the
    files of the relation's own indexes; total_size is their sum.
    """
    files = file_bytes(db_catalog)
    idx = flat(db_catalog, "indexes").select(*KD, "indexrelid", "indrelid")
    idx_bytes = (
        idx.join(keyed(files.withColumnRenamed("relid", "indexrelid")), KD + ["indexrelid"], "left")
        .groupBy(*KD, "indrelid")
        .agg(F.sum(F.coalesce(F.col("bytes"), F.lit(0))).alias("idx_bytes"))
    )
    classes = flat(db_catalog, "classes").select(*KD, "oid", "reltoastrelid")
    own = files.select(*KD, F.col("relid").alias("oid"), F.col("bytes").alias("own_bytes"))
    own_idx = idx_bytes.select(*KD, F.col("indrelid").alias("oid"), F.col("idx_bytes").alias("own_idx_bytes"))
    # Most relations have no TOAST table; only the others take part in its joins.
    toasted = classes.filter(F.col("reltoastrelid") != F.lit(0)).distinct()
    toast = files.select(*KD, F.col("relid").alias("reltoastrelid"), F.col("bytes").alias("toast_bytes"))
    toast_idx = idx_bytes.select(*KD, F.col("indrelid").alias("reltoastrelid"), F.col("idx_bytes").alias("toast_idx_bytes"))
    toast_sizes = (
        toasted.join(keyed(toast), KD + ["reltoastrelid"], "left")
        .join(keyed(toast_idx), KD + ["reltoastrelid"], "left")
        .groupBy(*KD, "oid")
        .agg(F.sum(F.coalesce("toast_bytes", F.lit(0)) + F.coalesce("toast_idx_bytes", F.lit(0))).alias("toast_total"))
    )
    j = (
        classes.select(*KD, "oid")
        .join(keyed(own), KD + ["oid"], "left")
        .join(keyed(own_idx), KD + ["oid"], "left")
        .join(keyed(toast_sizes), KD + ["oid"], "left")
    )
    zero = F.lit(0).cast("bigint")
    table_size = F.coalesce(F.col("own_bytes"), zero) + F.coalesce(F.col("toast_total"), zero)
    indexes_size = F.coalesce(F.col("own_idx_bytes"), zero)
    return j.select(
        *KD,
        "oid",
        table_size.cast("bigint").alias("table_size"),
        indexes_size.cast("bigint").alias("indexes_size"),
        (table_size + indexes_size).cast("bigint").alias("total_size"),
    )


def db_tables_size(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Ordinary tables with statistics plus their table, index and total bytes."""
    sizes = relation_sizes(db_catalog).withColumnRenamed("oid", "table_oid")
    t = db_tables(db_catalog, server_catalog)
    return t.join(keyed(sizes), KD + ["table_oid"], "left").select(*t.columns, "table_size", "indexes_size", "total_size")


def db_indexes(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Indexes with their table, definition and usage statistics."""
    c = _classes_named(db_catalog, server_catalog, ["i"])
    stats = flat(db_catalog, "index_stats").select(
        *KD,
        F.col("indexrelid").alias("oid"),
        F.col("relid").alias("table_oid"),
        F.col("relname").alias("table_name"),
        "idx_scan",
        "idx_tup_read",
        "idx_tup_fetch",
    )
    defs = flat(db_catalog, "indexes").select(*KD, F.col("indexrelid").alias("oid"), "index_def")
    c = c.join(keyed(stats), KD + ["oid"], "left").join(keyed(defs), KD + ["oid"], "left")
    return c.select(
        *KD,
        "table_oid",
        F.col("oid").alias("index_oid"),
        F.col("nspname").alias("schema_name"),
        "table_name",
        F.col("relname").alias("index_name"),
        _tablespace_name().alias("tablespace"),
        "index_def",
        "idx_scan",
        "idx_tup_read",
        "idx_tup_fetch",
    )


def db_indexes_size(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Indexes with statistics plus the bytes of the index itself."""
    files = file_bytes(db_catalog).select(*KD, F.col("relid").alias("index_oid"), "bytes")
    ix = db_indexes(db_catalog, server_catalog)
    return ix.join(keyed(files), KD + ["index_oid"], "left").select(
        *ix.columns, F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("index_size")
    )


def db_attributes(db_catalog: DataFrame) -> DataFrame:
    """Live user columns of every relation; a relation without any keeps one NULL row."""
    c = _classes_named(db_catalog)
    attrs = flat(db_catalog, "attributes").filter((F.col("attnum") > F.lit(0)) & (F.col("attisdropped") == F.lit(False)))
    attrs = attrs.withColumnRenamed("attrelid", "oid")
    return c.join(keyed(attrs), KD + ["oid"], "left").select(
        *KD,
        F.col("oid").alias("object_oid"),
        F.col("nspname").alias("schema_name"),
        F.col("relname").alias("object_name"),
        code_lookup("relkind", RELKIND_NAMES).alias("object_type"),
        F.col("attnum").alias("attribute_num"),
        F.col("attname").alias("attribute_name"),
        F.col("formatted_type").alias("attribute_type"),
        F.col("attnotnull").alias("is_not_null"),
    )


def _procedures_named(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    return flat_named(db_catalog, "procedures", "pronamespace", server_catalog, "proowner")


def db_functions(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Every function with schema, signature, owner and definition (NULL for aggregates)."""
    p = _procedures_named(db_catalog, server_catalog)
    return p.select(
        *KD,
        F.col("oid").alias("function_oid"),
        F.col("nspname").alias("schema_name"),
        F.concat(F.col("proname"), F.lit("("), F.col("identity_arguments"), F.lit(")")).alias("function_name"),
        owner_name("rolname", "proowner").alias("function_owner"),
        F.when(F.col("proisagg") == F.lit(True), F.lit(None).cast("string")).otherwise(F.col("definition")).alias("function_def"),
    )


def user_objects(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Relations and functions in user schemas, de-duplicated per dump."""
    rel = _classes_named(db_catalog, server_catalog).filter(F.col("nspname").isNotNull() & is_user_schema("nspname"))
    rel = rel.select(
        *KD,
        F.col("nspname").alias("object_schema"),
        F.col("relname").alias("object_name"),
        code_lookup("relkind", RELKIND_UPPER_NAMES).alias("object_type"),
        owner_name("rolname", "relowner").alias("object_owner"),
    )
    fn = _procedures_named(db_catalog, server_catalog).filter(F.col("nspname").isNotNull() & is_user_schema("nspname"))
    fn = fn.select(
        *KD,
        F.col("nspname").alias("object_schema"),
        F.concat(F.col("proname"), F.lit("("), F.col("arguments"), F.lit(")")).alias("object_name"),
        F.lit("FUNCTION").alias("object_type"),
        owner_name("rolname", "proowner").alias("object_owner"),
    )
    return rel.unionByName(fn).distinct()


def function_details(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Functions in user schemas with types, source, language, volatility and security."""
    p = _procedures_named(db_catalog, server_catalog).filter(F.col("nspname").isNotNull() & is_user_schema("nspname"))
    langs = flat(db_catalog, "languages").select(*KD, F.col("oid").alias("prolang"), "lanname")
    p = p.join(keyed(langs), KD + ["prolang"], "left")
    return p.select(
        *KD,
        F.col("oid").alias("function_oid"),
        F.col("nspname").alias("function_schema"),
        F.col("proname").alias("function_name"),
        owner_name("rolname", "proowner").alias("function_owner"),
        F.col("result_type").alias("result_data_type"),
        F.col("arguments").alias("argument_data_type"),
        F.col("prosrc").alias("source_code"),
        F.col("lanname").alias("function_language"),
        code_lookup("provolatile", VOLATILITY_NAMES).alias("function_volatility"),
        F.when(F.col("prosecdef") == F.lit(True), F.lit("SECURITY DEFINER")).otherwise(F.lit("SECURITY INVOKER")).alias("function_security"),
    )


def table_size_report(db_catalog: DataFrame, ordered: bool = False) -> DataFrame:
    """Readable sizes of user base tables per dump.

    Temporary schemas (``pg_temp_*``), ``pg_catalog`` and
    ``information_schema`` are left out.  With ``ordered`` the rows are
    sorted by total bytes, largest first (a global sort, so off by default).
    """
    c = _classes_named(db_catalog, kinds=["r"])
    n = F.col("nspname")
    c = c.filter(n.isNotNull() & ~n.isin("pg_catalog", "information_schema") & ~n.startswith("pg_temp_"))
    j = c.join(keyed(relation_sizes(db_catalog)), KD + ["oid"], "left")
    out = j.select(
        *KD,
        F.concat(F.lit('"'), n, F.lit('"."'), F.col("relname"), F.lit('"')).alias("table_name"),
        size_pretty("table_size").alias("table_size"),
        size_pretty("indexes_size").alias("indexes_size"),
        size_pretty("total_size").alias("total_size"),
        F.col("total_size").alias("_bytes"),
    )
    if ordered:
        out = out.orderBy(F.col("_bytes").desc())
    return out.drop("_bytes")


def user_schemas(db_catalog: DataFrame, exclude: list[str | None] | None = None) -> DataFrame:
    """User schemas of each dump minus ``exclude`` (a NULL element excludes everything)."""
    ns = flat(db_catalog, "namespaces").filter(is_user_schema("nspname"))
    if exclude:
        if any(e is None for e in exclude):
            ns = ns.filter(F.lit(False))
        else:
            ns = ns.filter(~F.col("nspname").isin(*exclude))
    return ns.select(*KD, F.col("nspname").alias("schemaname"))


def database_sizes(db_catalog: DataFrame) -> DataFrame:
    """Bytes and object counts per database dump, computed inside each dump row."""
    return db_catalog.select(
        *KD,
        F.aggregate("relation_files", F.lit(0).cast("bigint"), lambda acc, f: acc + F.coalesce(f["bytes"], F.lit(0).cast("bigint"))).alias("total_bytes"),
        F.size("classes").cast("bigint").alias("relations"),
        F.size(F.filter("classes", lambda c: c["relkind"] == F.lit("r"))).cast("bigint").alias("tables"),
        F.size(F.filter("classes", lambda c: c["relkind"] == F.lit("i"))).cast("bigint").alias("indexes"),
        F.size("procedures").cast("bigint").alias("functions"),
    )


def dump_sequence(db_catalog: DataFrame) -> DataFrame:
    """Dumps of each database with the previous and next dump time."""
    w = Window.partitionBy("instance_id", "dbname").orderBy("snapshot_ts")
    return db_catalog.select(*KD).distinct().select(
        *KD,
        F.lag("snapshot_ts").over(w).alias("prev_ts"),
        F.lead("snapshot_ts").over(w).alias("next_ts"),
        F.row_number().over(w).alias("dump_no"),
    )


def latest_dumps(db_catalog: DataFrame) -> DataFrame:
    """KD of the latest dump of each (instance_id, dbname)."""
    return db_catalog.groupBy("instance_id", "dbname").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def schema_drift(db_catalog: DataFrame) -> DataFrame:
    """Table columns that differ between the servers holding a database of the same name.

    Only each database's newest dump counts.  ``missing_on`` lists the servers
    that have the database but not the column.  Columns that are alike
    everywhere are left out before any list of servers is made.
    """
    newest = db_catalog.join(latest_dumps(db_catalog), KD, "left_semi")
    holders = newest.select("dbname", "instance_id").distinct()
    shared = holders.groupBy("dbname").agg(F.count(F.lit(1)).alias("servers")).filter(F.col("servers") > F.lit(1))
    found = db_attributes(newest).filter(
        (F.col("object_type") == F.lit("table")) & F.col("attribute_name").isNotNull() & F.col("schema_name").isNotNull() & is_user_schema("schema_name")
    )
    # As a struct, the names of a column are compared as a whole, NULLs included.
    column = F.struct("dbname", "schema_name", F.col("object_name").alias("table_name"), F.col("attribute_name").alias("column_name"))
    found = found.join(shared.select("dbname"), "dbname", "left_semi").select(
        "instance_id", column.alias("column"), F.struct("attribute_type", "is_not_null").alias("definition")
    )
    counts = found.groupBy("column").agg(F.countDistinct("instance_id").alias("servers_with"), F.countDistinct("definition").alias("definitions"))
    drifted = counts.withColumn("dbname", F.col("column.dbname")).join(shared, "dbname")
    drifted = drifted.filter((F.col("servers_with") < F.col("servers")) | (F.col("definitions") > F.lit(1)))
    expected = drifted.filter(F.col("servers_with") < F.col("servers")).select("dbname", "column").join(holders, "dbname")
    lacking = expected.join(found.select("instance_id", "column"), ["instance_id", "column"], "left_anti")
    missing = lacking.groupBy("column").agg(F.sort_array(F.collect_list("instance_id")).alias("missing_on"))
    return drifted.join(missing, "column", "left").select(
        "column.*", "servers", "servers_with", "definitions", F.coalesce("missing_on", F.array().cast("array<string>")).alias("missing_on")
    )


def table_growth(db_catalog: DataFrame) -> DataFrame:
    """Growth of each table between the first and last dump that contain it."""
    sizes = relation_sizes(db_catalog)
    tables = flat(db_catalog, "classes").filter(F.col("relkind") == F.lit("r")).select(*KD, "oid", "relname")
    j = tables.join(keyed(sizes), KD + ["oid"], "left")
    agg = j.groupBy("instance_id", "dbname", "oid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"),
        F.min_by("total_size", "snapshot_ts").alias("first_total"),
        F.max_by("total_size", "snapshot_ts").alias("last_total"),
        F.max_by("relname", "snapshot_ts").alias("relname"),
    ).filter(F.col("_n") >= F.lit(2))
    days = (F.unix_micros("last_ts") - F.unix_micros("first_ts")).cast("double") / F.lit(86_400_000_000.0)
    growth = F.col("last_total") - F.col("first_total")
    return agg.select(
        "instance_id",
        "dbname",
        "oid",
        "relname",
        "first_ts",
        "last_ts",
        "first_total",
        "last_total",
        growth.alias("growth_bytes"),
        (growth.cast("double") / days).alias("bytes_per_day"),
    )


def catalog_changes(db_catalog: DataFrame) -> DataFrame:
    """Relations created or dropped between successive dumps of each database."""
    seq = dump_sequence(db_catalog)
    cls = flat(db_catalog, "classes").select(*KD, "oid", "relname", "relkind")
    present = cls.select(*KD, "oid")
    later = cls.join(seq, KD).filter(F.col("prev_ts").isNotNull())
    added = later.join(
        present.withColumnRenamed("snapshot_ts", "prev_ts"), ["instance_id", "dbname", "prev_ts", "oid"], "left_anti"
    ).select("instance_id", "dbname", "snapshot_ts", "prev_ts", "oid", F.lit("added").alias("change"), "relname", "relkind")
    earlier = cls.join(seq, KD).filter(F.col("next_ts").isNotNull())
    dropped = earlier.join(
        present.withColumnRenamed("snapshot_ts", "next_ts"), ["instance_id", "dbname", "next_ts", "oid"], "left_anti"
    ).select(
        "instance_id",
        "dbname",
        F.col("next_ts").alias("snapshot_ts"),
        F.col("snapshot_ts").alias("prev_ts"),
        "oid",
        F.lit("dropped").alias("change"),
        "relname",
        "relkind",
    )
    return added.unionByName(dropped)


def unused_indexes(db_catalog: DataFrame, server_catalog: DataFrame) -> DataFrame:
    """Non-unique indexes never scanned, at each database's latest dump."""
    latest = latest_dumps(db_catalog)
    dbc = db_catalog.join(latest, KD, "left_semi")
    ix = db_indexes_size(dbc, server_catalog)
    d = F.col("index_def")
    ix = ix.filter(
        (F.col("idx_scan") == F.lit(0))
        & d.isNotNull()
        & ~d.startswith("CREATE UNIQUE INDEX")
        & ~F.col("schema_name").isin("pg_catalog", "pg_toast")
    )
    return ix.select("instance_id", "dbname", "snapshot_ts", "schema_name", "table_name", "index_name", "index_oid", "index_size", "index_def")


def seq_scan_heavy_tables(db_catalog: DataFrame, server_catalog: DataFrame, min_bytes: int = 10 * 1024 * 1024) -> DataFrame:
    """Tables of at least ``min_bytes`` read mostly by sequential scans, at the latest dump."""
    latest = latest_dumps(db_catalog)
    dbc = db_catalog.join(latest, KD, "left_semi")
    t = db_tables_size(dbc, server_catalog)
    t = t.filter(
        F.col("seq_scan").isNotNull()
        & (F.col("seq_scan") > F.coalesce(F.col("idx_scan"), F.lit(0)))
        & (F.col("table_size") >= F.lit(min_bytes))
    )
    return t.select(
        "instance_id",
        "dbname",
        "table_oid",
        "schema_name",
        "table_name",
        "seq_scan",
        "idx_scan",
        "seq_tup_read",
        F.when(F.col("seq_scan") != F.lit(0), F.col("seq_tup_read").cast("double") / F.col("seq_scan")).alias("rows_per_seq_scan"),
        "table_size",
    )


def hot_update_ratio(db_catalog: DataFrame) -> DataFrame:
    """Share of in-place (HOT) row updates per table at each database's latest dump."""
    latest = latest_dumps(db_catalog)
    dbc = db_catalog.join(latest, KD, "left_semi")
    tables = flat(dbc, "classes").filter(F.col("relkind") == F.lit("r")).select(*KD, "oid", "relname")
    stats = flat(dbc, "table_stats").select(*KD, F.col("relid").alias("oid"), "n_tup_upd", "n_tup_hot_upd")
    j = tables.join(stats, KD + ["oid"], "inner").filter(F.col("n_tup_upd") > F.lit(0))
    return j.select(
        "instance_id",
        "dbname",
        "oid",
        "relname",
        "n_tup_upd",
        "n_tup_hot_upd",
        (F.col("n_tup_hot_upd").cast("double") / F.col("n_tup_upd")).alias("hot_ratio"),
    )


def table_growth_forecast(db_catalog: DataFrame, origin: str = "2026-11-02", horizon_days: float = 33.0, min_points: int = 3) -> DataFrame:
    """Least-squares linear trend of each table's total size and its forecast.

    t is days since ``origin`` (UTC midnight), y the total bytes; the fit uses
    Spark's regression aggregates, so each table's points are combined
    map-side.  ``r2`` is NULL when all sizes are equal.
    """
    import datetime as dt

    origin_us = int(dt.datetime.fromisoformat(origin).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    sizes = relation_sizes(db_catalog)
    tables = flat(db_catalog, "classes").filter(F.col("relkind") == F.lit("r")).select(*KD, "oid")
    pts = tables.join(keyed(sizes), KD + ["oid"], "left").select(
        "instance_id",
        "dbname",
        "oid",
        ((F.unix_micros("snapshot_ts") - F.lit(origin_us)).cast("double") / F.lit(86_400_000_000.0)).alias("t"),
        F.col("total_size").cast("double").alias("y"),
    )
    fit = pts.groupBy("instance_id", "dbname", "oid").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.regr_r2("y", "t").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    ).filter(F.col("n") >= F.lit(min_points))
    return fit.select(
        "instance_id",
        "dbname",
        "oid",
        F.col("n").cast("int").alias("n"),
        F.col("slope").alias("slope_bytes_per_day"),
        "intercept",
        (F.col("intercept") + F.col("slope") * F.lit(horizon_days)).alias("forecast_bytes"),
        F.when(F.col("_vy") > F.lit(0), F.col("_r2")).alias("r2"),
    )
