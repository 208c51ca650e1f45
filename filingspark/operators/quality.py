"""Data-quality audits and identifier lookups over the filing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.archives import archive_window_end, archive_window_start
from filingspark.functions.parsing import CENTURY_PIVOT, strip_text
from filingspark.operators.normalize import _raw_field, typed_value
from filingspark.operators.warehouse import key_not_null
from filingspark.schemas import CHILD_TABLES, Table, table as lookup_table


def _spec(table: Table | str) -> Table:
    return lookup_table(table) if isinstance(table, str) else table


def find_orphans(submission: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose accession number has no filing: ``(table_name, accession_number, rows)``."""
    parts = [
        df.select(F.lit(name).alias("table_name"), "accession_number").filter(F.col("accession_number").isNotNull())
        for name, df in children.items()
    ]
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    counted = counted.groupBy("table_name", "accession_number").agg(F.count(F.lit(1)).alias("rows"))
    known = submission.select("accession_number").filter(F.col("accession_number").isNotNull()).distinct()
    return counted.join(known, "accession_number", "left_anti").select("table_name", "accession_number", "rows")


def duplicate_key_report(typed: DataFrame, table: Table | str) -> DataFrame:
    """Keys delivered in more than one row, with their row, content and archive counts.

    One shuffle by key: the window count and the per-key aggregate share it.
    """
    spec = _spec(table)
    key = list(spec.key)
    content = F.struct(*[F.col(c) for c in spec.column_names])
    rows = typed.filter(key_not_null(key)).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    dupes = rows.filter(F.col("_rows") > 1)
    key2 = F.col(key[1]).cast("string") if len(key) > 1 else F.lit(None).cast("string")
    return dupes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(content).alias("contents"),
        F.count_distinct("archive").alias("archives"),
    ).select(F.lit(spec.name).alias("table_name"), "accession_number", key2.alias("key2"), "rows", "contents", "archives")


def audit_table(raw: DataFrame, table: Table | str) -> DataFrame:
    """Violations per column and rule over delivered rows: ``(column_name, rule, violations)``.

    Rules: ``required`` (null), ``max_length`` (text longer than the publisher's
    limit), ``code_list`` (value outside the list, case ignored), ``unparsed``
    (raw text present but not a valid number or date) and ``unique_key`` (keys
    carrying more than one distinct content). All counts but the last come from
    one aggregate pass; zero counts are reported too.
    """
    spec = _spec(table)
    checks: list[tuple[str, str, Column]] = []
    cols = []
    for c in spec.columns:
        raw_text = strip_text(_raw_field(raw, c.raw))
        value = typed_value(_raw_field(raw, c.raw), c)
        cols += [value.alias(c.name), raw_text.alias(f"_raw_{c.name}")]
    typed = raw.select(*cols, _raw_field(raw, "archive").alias("archive"))
    for c in spec.columns:
        v = F.col(c.name)
        if c.required:
            checks.append((c.name, "required", v.isNull()))
        if c.dtype == "string" and c.max_length:
            checks.append((c.name, "max_length", F.length(v) > c.max_length))
        if c.name in spec.code_lists:
            allowed = [x.upper() for x in spec.code_lists[c.name]]
            checks.append((c.name, "code_list", v.isNotNull() & ~F.upper(v).isin(allowed)))
        if c.dtype != "string":
            checks.append((c.name, "unparsed", F.col(f"_raw_{c.name}").isNotNull() & v.isNull()))
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)]
    counted = typed.agg(*aggs)
    per_rule = counted.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, (col, rule, _) in enumerate(checks)
    ])).alias("r")).select("r.*")
    key = list(spec.key)
    content = F.struct(*[F.col(c) for c in spec.column_names])
    conflicted = (
        typed.filter(key_not_null(key)).groupBy(*key).agg(F.count_distinct(content).alias("_contents"))
        .agg(F.count_if(F.col("_contents") > 1).alias("violations"))
        .select(F.lit(key[0]).alias("column_name"), F.lit("unique_key").alias("rule"), "violations")
    )
    return per_rule.unionByName(conflicted)


def filing_index(submission: DataFrame) -> DataFrame:
    """Accession numbers split into submitter, year and sequence, with the publisher's paths."""
    a = F.col("accession_number")
    pattern = r"^([0-9]{10})-([0-9]{2})-([0-9]{6})$"
    yy = F.regexp_extract(a, pattern, 2).cast("int")
    year = F.when(yy <= CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    base = F.concat(F.lit("/Archives/edgar/data/"), F.col("cik").cast("string"), F.lit("/"))
    return submission.filter(a.rlike(pattern)).select(
        "accession_number",
        "cik",
        F.regexp_extract(a, pattern, 1).cast("bigint").alias("submitter"),
        year.cast("int").alias("year"),
        F.regexp_extract(a, pattern, 3).cast("bigint").alias("sequence"),
        F.concat(base, a, F.lit(".txt")).alias("text_path"),
        F.concat(base, F.replace(a, F.lit("-"), F.lit("")), F.lit("/"), a, F.lit(".txt")).alias("folder_path"),
        F.concat(base, a, F.lit("-index.html")).alias("index_path"),
    )


def issuer_name_variants(holdings: DataFrame) -> DataFrame:
    """Securities reported under two or more issuer spellings."""
    named = holdings.filter(F.col("cusip").isNotNull() & F.col("nameofissuer").isNotNull())
    per_name = named.groupBy("cusip", "nameofissuer").agg(F.count(F.lit(1)).alias("n"))
    agg = per_name.groupBy("cusip").agg(
        F.sort_array(F.collect_list("nameofissuer")).alias("spellings"),
        F.sum("n").alias("holdings"),
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("nameofissuer").alias("name")))).alias("_ranked"),
    ).filter(F.size("spellings") >= 2)
    return agg.select(
        "cusip",
        "spellings",
        F.size(F.array_distinct(F.transform("spellings", F.upper))).cast("bigint").alias("case_variants"),
        F.col("_ranked").getItem(0).getField("name").alias("canonical"),
        "holdings",
    )


def manager_name_history(filings: DataFrame, covers: DataFrame) -> DataFrame:
    joined = filings.select("accession_number", "cik", "filing_date").join(
        covers.select("accession_number", "filingmanager_name"), "accession_number"
    ).filter(F.col("cik").isNotNull() & F.col("filingmanager_name").isNotNull())
    return joined.groupBy("cik", "filingmanager_name").agg(
        F.min("filing_date").alias("first_filed"),
        F.max("filing_date").alias("last_filed"),
        F.count(F.lit(1)).alias("filings"),
    )


def cusip_figi_map(holdings: DataFrame) -> DataFrame:
    """Global identifiers reported per security; more than one is a conflict."""
    rows = holdings.filter(F.col("cusip").isNotNull() & F.col("figi").isNotNull())
    per_figi = rows.groupBy("cusip", F.upper("figi").alias("figi")).agg(F.count(F.lit(1)).alias("n"))
    agg = per_figi.groupBy("cusip").agg(
        F.sort_array(F.collect_list("figi")).alias("figis"), F.sum("n").alias("holdings_with_figi")
    )
    return agg.withColumn("conflict", F.size("figis") > 1)


def filing_lag(filings: DataFrame) -> DataFrame:
    rows = filings.filter(F.col("filing_date").isNotNull() & F.col("periodofreport").isNotNull())
    return rows.select(
        "accession_number", "cik", F.upper("submissiontype").alias("submissiontype"), "periodofreport",
        "filing_date", F.datediff("filing_date", "periodofreport").alias("lag_days"),
    )


def archive_period_spread(filings_delivered: DataFrame) -> DataFrame:
    """Per archive: its window, the span of periods and filing dates, and filings dated outside it."""
    start, end = archive_window_start("archive"), archive_window_end("archive")
    rows = filings_delivered.withColumn("window_start", start).withColumn("window_end", end)
    outside = F.when(
        F.col("filing_date").isNotNull()
        & ((F.col("filing_date") < F.col("window_start")) | (F.col("filing_date") > F.col("window_end"))),
        F.col("accession_number"),
    )
    return rows.groupBy("archive", "window_start", "window_end").agg(
        F.count_distinct("accession_number").alias("filings"),
        F.count_distinct("periodofreport").alias("periods"),
        F.min("periodofreport").alias("min_period"),
        F.max("periodofreport").alias("max_period"),
        F.min("filing_date").alias("min_filed"),
        F.max("filing_date").alias("max_filed"),
        F.count_distinct(outside).alias("outside_window"),
    )


DIRECTORY_COLUMNS = [
    "filingmanager_name", "filingmanager_street1", "filingmanager_city",
    "filingmanager_stateorcountry", "filingmanager_zipcode", "form13ffilenumber",
]


def manager_directory(filings: DataFrame, covers: DataFrame) -> DataFrame:
    """Name and address of each manager from its most recent filing with a cover page."""
    joined = filings.select("accession_number", "cik", "filing_date").join(
        covers.select("accession_number", *DIRECTORY_COLUMNS), "accession_number"
    ).filter(F.col("cik").isNotNull())
    w = Window.partitionBy("cik").orderBy(F.col("filing_date").desc_nulls_last(), F.col("accession_number").desc())
    latest = joined.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return latest.select(
        "cik", *DIRECTORY_COLUMNS, F.col("filing_date").alias("last_filed"), F.col("accession_number").alias("last_accession")
    )


def upsert_directory(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge a fresh directory into an existing one: a row is replaced only by a later filing."""
    both = existing.unionByName(fresh)
    w = Window.partitionBy("cik").orderBy(F.col("last_filed").desc_nulls_last(), F.col("last_accession").desc())
    return both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def reconcile_summary(summaries: DataFrame, holdings: DataFrame, managers_delivered: DataFrame) -> DataFrame:
    """Declared totals of each filing against its actual holdings and included managers."""
    actual = holdings.groupBy("accession_number").agg(
        F.count(F.lit(1)).alias("actual_entries"), F.sum("value").alias("_value")
    )
    content = [c for c in managers_delivered.columns if c not in ("archive", "line_no")]
    managers = (
        managers_delivered.filter(F.col("accession_number").isNotNull()).select(*content).distinct()
        .groupBy("accession_number").agg(F.count(F.lit(1)).alias("actual_managers"))
    )
    declared = summaries.select(
        "accession_number",
        F.col("table_entry_total").alias("declared_entries"),
        F.col("table_value_total").alias("declared_value"),
        F.col("other_included_managers").alias("declared_managers"),
    )
    joined = declared.join(actual, "accession_number", "full_outer").join(managers, "accession_number", "left")
    entries = F.coalesce(F.col("actual_entries"), F.lit(0).cast("bigint"))
    value = F.coalesce(F.col("_value"), F.lit(0).cast("bigint"))
    mgrs = F.coalesce(F.col("actual_managers"), F.lit(0).cast("bigint"))
    return joined.select(
        "accession_number",
        "declared_entries", entries.alias("actual_entries"), (F.col("declared_entries") == entries).alias("entries_match"),
        "declared_value", value.alias("actual_value"), (F.col("declared_value") == value).alias("value_match"),
        "declared_managers", mgrs.alias("actual_managers"), (F.col("declared_managers") == mgrs).alias("managers_match"),
    )


def check_voting_authority(holdings: DataFrame, tolerance: int = 0) -> DataFrame:
    """Equity holdings whose sole + shared + none voting authority misses the share count."""
    zero = F.lit(0).cast("bigint")
    total = (
        F.coalesce(F.col("votingauth_sole"), zero) + F.coalesce(F.col("votingauth_shared"), zero)
        + F.coalesce(F.col("votingauth_none"), zero)
    )
    equity = holdings.filter(
        (F.upper(F.col("sshprnamttype")) == "SH") & F.col("putcall").isNull() & F.col("sshprnamt").isNotNull()
    )
    diff = total - F.col("sshprnamt")
    return equity.select(
        "accession_number", "infotable_sk", "sshprnamt", total.alias("voting_total"), diff.alias("difference")
    ).filter(F.abs(F.col("difference")) > F.lit(tolerance))


def manager_numbers(othermanagers: Column) -> Column:
    """The distinct sequence numbers in a holding's list of other managers."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(othermanagers, F.lit(r"([0-9]+)"), 1), lambda s: s.try_cast("int")
    ))


def resolve_other_managers(holdings: DataFrame, managers: DataFrame) -> DataFrame:
    """Expand each holding's other-manager sequence numbers into the included managers."""
    exploded = holdings.filter(F.col("othermanagers").isNotNull()).select(
        "accession_number", "infotable_sk", F.explode(manager_numbers(F.col("othermanagers"))).alias("sequencenumber")
    )
    m = managers.select("accession_number", "sequencenumber", "cik", "name", F.lit(True).alias("_m"))
    joined = exploded.join(m, ["accession_number", "sequencenumber"], "left")
    return joined.select(
        "accession_number", "infotable_sk", "sequencenumber",
        F.coalesce(F.col("_m"), F.lit(False)).alias("matched"), "cik", "name",
    )


def run_report(typed_tables: dict[str, DataFrame]) -> DataFrame:
    """Archives, rows, keys, null keys and loaded rows per filing table, plus a total row."""
    parts = []
    archive_parts = []
    for name, df in typed_tables.items():
        spec = _spec(name)
        key_ok = key_not_null(spec.key)
        key_text = F.when(key_ok, F.to_json(F.struct(*[F.col(k) for k in spec.key])))
        parts.append(df.select(F.lit(name).alias("table_name"), key_text.alias("_key")))
        archive_parts.append(df.select(F.lit(name).alias("table_name"), "archive").distinct())
    keyed = parts[0]
    for p in parts[1:]:
        keyed = keyed.unionByName(p)
    archives = archive_parts[0]
    for p in archive_parts[1:]:
        archives = archives.unionByName(p)
    per_key = keyed.groupBy("table_name", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    per_table = per_key.groupBy("table_name").agg(
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("_key").isNotNull()).alias("keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0).cast("bigint")).alias("null_keys"),
    ).withColumn("loaded", F.col("keys"))
    every_archive = archives.select(F.lit(None).cast("string").alias("table_name"), "archive").distinct()
    per_archive = archives.unionByName(every_archive).groupBy("table_name").agg(F.count("archive").alias("archives"))
    tables = per_table.join(per_archive, "table_name", "left").select(
        "table_name", F.coalesce("archives", F.lit(0).cast("bigint")).alias("archives"), "rows", "keys", "null_keys", "loaded"
    )
    sums = tables.agg(
        F.sum("rows").alias("rows"), F.sum("keys").alias("keys"),
        F.sum("null_keys").alias("null_keys"), F.sum("loaded").alias("loaded"),
    ).withColumn("table_name", F.lit(None).cast("string"))
    totals = sums.join(per_archive, sums["table_name"].eqNullSafe(per_archive["table_name"])).select(
        sums["table_name"], "archives", "rows", "keys", "null_keys", "loaded"
    )
    return tables.unionByName(totals)


__all__ = [
    "CHILD_TABLES", "archive_period_spread", "audit_table", "check_voting_authority", "cusip_figi_map",
    "duplicate_key_report", "filing_index", "filing_lag", "find_orphans", "issuer_name_variants",
    "manager_directory", "manager_name_history", "reconcile_summary", "resolve_other_managers", "run_report",
    "upsert_directory",
]
