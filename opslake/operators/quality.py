"""Cleaning and constraint checks for the silver layer.

Every rule lets NULL pass: no non-key source column is required. A row that
breaks a rule is not dropped silently; it goes to a rejects table with every
rule it failed, so accepted plus rejected rows always add up to the input.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake import specs
from opslake.functions import normalize_heading
from opslake.sources.upserts import JSON_OPTIONS

NAME_MAX_LENGTH = 255


def standardize(col: Column | str) -> Column:
    """Trimmed, lower-cased label."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def clean_text(col: Column | str) -> Column:
    """Leading and trailing white space removed; each inner run of white space becomes one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def canonical_label(col: Column | str, labels: list[str]) -> Column:
    """The canonical spelling of a label matched after cleaning white space and ignoring case, else NULL."""
    key = F.lower(clean_text(col))
    expr = None
    for label in labels:
        cond = key == label.lower()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def range_broken(col: str, rule: specs.Range) -> Column:
    """True when a non-NULL value lies outside the designed range."""
    c = F.col(col)
    checks = []
    if rule.low is not None:
        low = F.lit(Decimal(rule.low))
        checks.append(c <= low if rule.low_open else c < low)
    if rule.high is not None:
        high = F.lit(Decimal(rule.high))
        checks.append(c >= high if rule.high_open else c > high)
    return c.isNotNull() & reduce(lambda a, b: a | b, checks)


def label_broken(col: str, labels: list[str]) -> Column:
    """True when a non-NULL label, trimmed and lower-cased, is not one of ``labels``."""
    return F.col(col).isNotNull() & ~standardize(col).isin(labels)


def rules_parse(col: Column | str) -> tuple[Column, Column]:
    """(valid, names) for a JSON list of rule names held in text.

    Valid means a JSON array whose elements are all strings; names are the
    elements trimmed and lower-cased, in order.
    """
    c = F.col(col) if isinstance(col, str) else col
    variant = F.try_parse_json(c)
    shape = F.schema_of_variant(variant)
    arr = F.from_json(c, "array<string>")
    no_nulls = ~F.exists(arr, lambda x: x.isNull())
    valid = F.coalesce(
        ((shape == "ARRAY<STRING>") & no_nulls) | ((shape == "ARRAY<VOID>") & (F.size(arr) == 0)), F.lit(False))
    return valid, F.transform(arr, lambda x: F.lower(F.trim(x)))


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(reason, broken) for every non-reference rule of a table's spec."""
    s = specs.spec(table)
    out: list[tuple[str, Column]] = []
    for r in s.ranges:
        out.append((f"range:{r.column}", range_broken(r.column, r)))
    for col, enum in s.enums.items():
        out.append((f"enum:{col}", label_broken(col, specs.ENUMS[enum])))
    for col, labels in {**s.vocab, **s.silver_vocab}.items():
        out.append((f"label:{col}", label_broken(col, labels)))
    if table == "units":
        out.append(("length:name", F.coalesce(F.length(clean_text("name")) > NAME_MAX_LENGTH, F.lit(False))))
    if table == "commands":
        out.append(("label:action", F.col("action").isNotNull() & canonical_label("action",
                                                                                  specs.COMMAND_ACTIONS).isNull()))
    if table == "roe_updates":
        valid, _ = rules_parse("rules")
        out.append(("json:rules", F.col("rules").isNotNull() & ~valid))
    return out


def with_reference_flags(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, list]:
    """Left-join each declared parent's ids; returns the frame and (reason, broken) per reference."""
    out, rules = df, []
    for col, parent in specs.spec(table).references:
        flag_col = f"__has_{col}"
        ids = parents[parent].select(F.col("id").alias(f"__pid_{col}")).distinct().withColumn(flag_col, F.lit(True))
        out = out.join(ids, out[col] == ids[f"__pid_{col}"], "left").drop(f"__pid_{col}")
        rules.append((f"ref:{col}", F.col(col).isNotNull() & F.col(flag_col).isNull()))
    return out, rules


def with_unique_flags(df: DataFrame, table: str) -> tuple[DataFrame, list]:
    """Left-join the values that several rows claim; returns the frame and (reason, broken) per unique column."""
    out, rules = df, []
    for col in specs.spec(table).unique:
        flag_col = f"__claimed_{col}"
        claimed = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(flag_col)).count().where("count > 1").drop("count")
        out = out.join(claimed, out[col] == claimed[flag_col], "left")
        rules.append((f"unique:{col}", F.col(flag_col).isNotNull()))
    return out, rules


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the reasons whose rule is broken (empty when the row passes)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(reason)) for reason, broken in rules]),
                    lambda x: x.isNotNull())


def silver_columns(table: str) -> list[Column]:
    """Accepted-row projection: labels standardized, text cleaned, src and ingest time dropped."""
    s = specs.spec(table)
    out = []
    labels = {*s.enums, *s.vocab, *s.silver_vocab, *s.silver_labels}
    for name, _ in s.downstream_columns:
        if name in ("src", "ingest_timestamp"):
            continue
        c = F.col(name)
        if name in labels or (table == "units" and name == "unit_type"):
            c = standardize(name)
        elif table == "units" and name == "name":
            c = clean_text(name)
        elif table == "regions" and name == "region_name":
            c = F.trim(F.col(name))
        elif table == "detections" and name == "heading_deg":
            c = normalize_heading(name)
        elif table == "commands" and name == "action":
            c = canonical_label(name, specs.COMMAND_ACTIONS)
        elif table == "roe_updates" and name == "rules":
            c = rules_parse(name)[1]
        out.append(c.alias(name))
    if s.dimension:
        out.append(F.col("ingest_timestamp").alias("update_timestamp"))
    return out


def validate(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with ``__reasons``: every failed rule, empty when the row is accepted."""
    flagged, ref_rules = with_reference_flags(df, table, parents)
    flagged, unique_rules = with_unique_flags(flagged, table)
    return flagged.withColumn("__reasons", failed_rules(row_rules(table) + ref_rules + unique_rules))


def split_silver(df: DataFrame, table: str, parents: dict[str, DataFrame],
                 keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted rows in silver shape; rejects with reasons and the raw row as JSON.

    ``keep`` may store the checked rows, so that both outputs share one run of all checks.
    """
    checked = keep(validate(df, table, parents).select(*specs.spec(table).column_names, "__reasons"))
    accepted = checked.where(F.size("__reasons") == 0).select(*silver_columns(table))
    raw_cols = specs.spec(table).column_names
    rejected = checked.where(F.size("__reasons") > 0).select(
        F.lit(table).alias("source_table"), "id", F.col("__reasons").alias("reasons"),
        F.to_json(F.struct(*raw_cols), JSON_OPTIONS).alias("row"))
    return accepted, rejected


def dedupe(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (a list of columns compared in turn)."""
    cols = df.columns
    return (df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__r"))
            .select(*[F.col(f"__r.{c}").alias(c) for c in cols]))


def key_conflicts(records: DataFrame, columns: list[str]) -> DataFrame:
    """Non-NULL values of ``columns`` held by more than one record, compared exactly."""
    parts = [records.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
             for c in columns]
    allv = reduce(DataFrame.unionByName, parts)
    return (allv.groupBy("column_name", "value").agg(F.count("*").alias("records"))
            .where(F.col("records") > 1))
