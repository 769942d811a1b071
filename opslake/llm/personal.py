"""Personal data in texts: fixed rules, and more of the same found by bootstrapped patterns.

Fixed rules find e-mail and IP addresses, card and phone numbers. They miss what
stands too close to other digits or has an unusual form. So what they find
serves as seeds: each seed teaches the form and the neighbouring words in which
data of its kind appears. A pattern is trusted by the share of known data among
all that it matches, and what trusted patterns match counts, in proportion, as
known in the next round. In the end, matches of trusted patterns join those of
the rules.

All of it is DataFrame operations. Texts are read twice and never stored.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.corpus import stored

KINDS = ("email", "ip", "card", "phone")

#: Possessive forms, so that long texts neither exhaust the stack nor are searched twice. A mail
#: address starts where its run of letters does, or where the last address ended.
LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
RULES = {
    "email": LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: What could be an address or a number, in looser forms than the rules have.
LOOSE_MAIL = LOCAL + r"\x20?+(?:@|[\[(]at[\])])\x20?+[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)*+"
LOOSE_NUMBER = r"[+(]?+[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+"

#: Different seeds that a pattern needs, share of known data from which it is trusted, and rounds.
LEAST_SEEDS, TRUSTED, ROUNDS = 5, 0.8, 3
#: Number forms looked for in the second reading: the most frequent ones of the seeds.
FORMS = 300

SPAN = "array<struct<start:int,stop:int,value:string,left:string,right:string>>"
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def find_all(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places in code points and what stands between them and the next ones."""

    def place(values: Column, gaps: Column) -> Column:
        def starts(lengths: Column, blocks: Column) -> Column:
            def match(value: Column, i: Column) -> Column:
                block = F.floor(i / BLOCK).cast("int")
                before = _total(F.slice(blocks, 1, block)) + _total(F.slice(lengths, block * BLOCK + 1, i % BLOCK))
                start = before + F.length(gaps[i])
                return F.struct(
                    start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value"), gaps[i].alias("left"), gaps[i + 1].alias("right")
                )

            return F.transform(values, match)

        def sums(lengths: Column) -> Column:
            last = F.floor((F.size(lengths) - 1) / BLOCK).cast("int")
            blocks = F.transform(F.sequence(F.lit(0), last), lambda b: _total(F.slice(lengths, b * BLOCK + 1, BLOCK)))
            return _let(blocks, lambda made: starts(lengths, made))

        return _let(F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)), sums)

    return _let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda values: F.when(F.size(values) == 0, F.array().cast(SPAN)).otherwise(_let(F.split(text, pattern, -1), lambda gaps: place(values, gaps))),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if the digits' check sum, every second one doubled from the right, ends on 0."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return _total(F.transform(digits, lambda d: F.when(d > 9, d - 9).otherwise(d))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's rule is such data."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _possible(kind: str, value: Column) -> Column:
    """Whether a value in any form could be data of a kind; a card number without its check sum is none."""
    if kind == "email":
        return value.rlike(r"@|[\[(]at[\])]")
    if kind == "phone":
        return ~value.rlike("[A-Za-z@]") & F.length(_digits(value)).between(7, 15)
    return value.rlike(f"^(?:{RULES[kind]})$") & _valid(kind, value)


def _known_kind(value: Column) -> Column:
    """The kind whose rule a whole value fits; null if there is none."""
    return F.coalesce(*(F.when(value.rlike(f"^(?:{RULES[kind]})$") & _valid(kind, value), F.lit(kind)) for kind in KINDS))


def _ruled(text: Column, kind: str) -> Column:
    valid = F.filter(find_all(text, RULES[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop"), m["value"].alias("value")))


def rule_spans(text: Column) -> Column:
    """What the fixed rules find: kind, start, stop and value, by kind in the order of ``KINDS`` and then by start."""
    return F.concat(*(_ruled(text, kind) for kind in KINDS))


def _form(value: Column) -> Column:
    """A number with every digit as 9; an address with every run of letters and digits as a."""
    return F.when(value.rlike("[A-Za-z@]"), F.regexp_replace(value, "[A-Za-z0-9]+", "a")).otherwise(F.regexp_replace(value, "[0-9]", "9"))


def _number_pattern(seeds: DataFrame) -> str:
    """One expression for the most frequent number forms of the seeds, the longest first, and then for any number."""
    forms = seeds.where("kind != 'email'").select("value", _form(F.col("value")).alias("form")).groupBy("form").agg(F.count_distinct("value").alias("n"))
    known = forms.where(F.col("n") >= LEAST_SEEDS).orderBy(F.desc("n"), "form").limit(FORMS).collect()
    parts = [re.escape(r.form).replace("9", "[0-9]") for r in sorted(known, key=lambda r: (-len(r.form), r.form))]
    return r"(?<![A-Za-z0-9])(?=[+(0-9])(?:" + "|".join([*parts, LOOSE_NUMBER]) + r")(?![A-Za-z0-9])"


def _mentions(texts: DataFrame, pattern: str) -> DataFrame:
    """Everything that could be personal data, once per text and place, with the patterns that match it."""
    text = F.col("content")
    rows = texts.select("digest", F.explode(F.concat(find_all(text, LOOSE_MAIL), find_all(text, pattern))).alias("m")).select("digest", "m.*")
    left, right = F.lower(F.substring("left", -80, 80)), F.lower(F.substring("right", 1, 40))
    before, after = F.regexp_extract(left, r"(\S+)\s*$", 1), F.regexp_extract(right, r"^\s*(\S+)", 1)
    two = F.regexp_extract(left, r"(\S+\s+\S+)\s*$", 1)
    patterns = F.array(
        F.concat(F.lit("form "), _form(F.col("value"))),
        F.when(two != "", F.concat(F.lit("after "), two)),
        F.when((before != "") & (after != ""), F.concat(F.lit("between "), before, F.lit(" and "), after)),
    )
    return rows.select("digest", "start", "stop", "value", _known_kind(F.col("value")).alias("known"), F.array_compact(patterns).alias("patterns")).distinct()


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``trust`` of the patterns that mostly match data of one kind."""
    value = F.col("value")
    could_be = F.array_compact(F.array(*(F.when(_possible(kind, value), F.lit(kind)) for kind in KINDS)))
    edges = mentions.select("value", "known", F.explode("patterns").alias("pattern")).distinct()
    edges = stored(edges.select("pattern", "value", "known", F.explode(could_be).alias("kind")), "pattern-values")
    scored = edges.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("known") == F.col("kind")).alias("seeds"))
    scored = scored.where(F.col("seeds") >= LEAST_SEEDS)
    patterns = stored(scored.withColumn("trust", F.col("seeds") / (F.col("n") + 1)), "patterns")
    unknown = edges.where(F.col("known").isNull()).join(patterns.select("pattern", "kind"), ["pattern", "kind"])
    unknown = stored(unknown.select("pattern", "kind", "value"), "unknown-values")
    for _ in range(ROUNDS if not unknown.isEmpty() else 0):
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        values = unknown.join(patterns.select("pattern", "kind", "trust"), ["pattern", "kind"]).groupBy("value", "kind").agg((1 - doubt).alias("belief"))
        gained = unknown.join(values, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("belief").alias("gained"))
        trust = (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)
        patterns = stored(patterns.drop("trust").join(gained, ["pattern", "kind"], "left").withColumn("trust", trust).drop("gained"), "patterns")
    return patterns.where(F.col("trust") >= TRUSTED).select("pattern", "kind", "trust")


def _discovered(mentions: DataFrame, patterns: DataFrame, ruled: DataFrame) -> DataFrame:
    """Mentions that a trusted pattern matches and that touch nothing the rules found, as ``more`` per text."""
    places = mentions.join(ruled.select("digest", "start", "stop"), ["digest", "start", "stop"], "left_anti")
    matched = places.select("*", F.explode("patterns").alias("pattern")).join(patterns, "pattern")
    possible = reduce(lambda found, kind: found.when(F.col("kind") == kind, _possible(kind, F.col("value"))), KINDS, F)
    fits = F.coalesce(F.col("known") == F.col("kind"), possible)
    best = matched.where(fits).groupBy("digest", "start", "stop").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    touched = ruled.join(best.select("digest").distinct(), "digest", "left_semi").select("digest", "start", "stop", F.lit(None).cast("string").alias("kind"))
    by_start, by_stop = (Window.partitionBy("digest").orderBy(*order) for order in (("start", "stop"), (F.desc("start"), F.desc("stop"))))
    rule = F.col("kind").isNull()
    reached = F.max(F.when(rule, F.col("stop"))).over(by_start)
    coming = F.min(F.when(rule, F.col("start"))).over(by_stop)
    alone = best.select("digest", "start", "stop", "kind").unionByName(touched).withColumns({"reached": reached, "coming": coming})
    alone = alone.where(~rule & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("coming") >= F.col("stop"), F.lit(True)))
    return alone.groupBy("digest").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("more"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document: ``ruled`` by the fixed rules, and ``found`` by rules and patterns together.

    Both are arrays of (kind, start, stop) in code points, ``stop`` exclusive,
    ordered by kind as in ``KINDS`` and then by start. What patterns add never
    overlaps what the rules found. Returns one row per row of ``docs``, also
    for repeated rows and null ids; a null text counts as empty and has no
    personal data. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("content")).withColumn("digest", F.unhex(F.md5(F.col("content").cast("binary"))))
    rows = stored(texts.select("doc_id", "digest", rule_spans(F.col("content")).alias("ruled")), "ruled-data")
    ruled = stored(rows.select("digest", F.explode("ruled").alias("m")).select("digest", "m.*").distinct(), "seeds")
    mentions = stored(_mentions(texts, _number_pattern(ruled)), "mentions")
    more = stored(_discovered(mentions, trusted_patterns(mentions), ruled), "discovered")
    places = F.transform("ruled", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    kinds = F.array(*map(F.lit, KINDS))
    ranked = F.transform(F.concat(places, F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,stop:int>>"))), lambda m: F.struct(F.array_position(kinds, m["kind"]).alias("rank"), m["start"].alias("start"), m["stop"].alias("stop"), m["kind"].alias("kind")))
    found = F.transform(F.sort_array(ranked), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    return rows.join(more, "digest", "left").select("doc_id", places.alias("ruled"), found.alias("found"))


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda m: m["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["stop"])), ",")
