"""Mamdani (min-max) rule-based classification of whole tables.

Terms and rule bases are small configuration tables.  They are read to the
driver once (their size is checked) and compiled into Column expressions, so
scoring a table is a single projection: no shuffle, no Python per row.

Pipeline per row: clip each input to its universe and take its degree in each
triangular term; a rule's strength is the min of its clause degrees (``and``)
or the max (``or``); the strength of each output (``yes`` / ``no``) is the max
over its rules; the score is the centroid of the clipped output set, and the
class is 1 when the score reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuzzframe.functions.centroid import centroid_score
from fuzzframe.functions.columns import strict_greatest, strict_least
from fuzzframe.functions.membership import clipped_triangle

CONFIG_ROW_LIMIT = 100_000
OUTPUTS = ("yes", "no")


@dataclass(frozen=True)
class Term:
    """A triangular term ``(a, b, c)`` of a variable with inclusive universe ``[lo, hi]``."""

    variable: str
    term: str
    lo: float
    hi: float
    a: float
    b: float
    c: float


@dataclass(frozen=True)
class Rule:
    """Clauses ``(variable, term)`` joined by ``and`` or ``or``, supporting one output."""

    rule_no: int
    output: str
    connective: str
    clauses: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class RuleBase:
    name: str
    term_set: str
    rules: tuple[Rule, ...]

    @property
    def variables(self) -> list[str]:
        seen: list[str] = []
        for r in self.rules:
            for v, _ in r.clauses:
                if v not in seen:
                    seen.append(v)
        return seen


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(CONFIG_ROW_LIMIT + 1).collect()
    if len(rows) > CONFIG_ROW_LIMIT:
        raise ValueError(f"{what} has more than {CONFIG_ROW_LIMIT} rows; it is meant to be configuration")
    return rows


def load_terms(fuzzy_terms: DataFrame, term_set: str) -> list[Term]:
    """The triangular terms of one term set, read from a ``fuzzy_terms`` table."""
    rows = _bounded_collect(fuzzy_terms.where(F.col("term_set") == term_set).dropDuplicates(
        ["term_set", "variable", "term"]), "fuzzy_terms")
    terms = [Term(r["variable"], r["term"], float(r["universe_lo"]), float(r["universe_hi"]),
                  float(r["a"]), float(r["b"]), float(r["c"])) for r in rows]
    return sorted(terms, key=lambda t: (t.variable, t.term))


def load_rule_bases(fuzzy_rules: DataFrame, term_set: str | None = None,
                    names: Sequence[str] | None = None) -> dict[str, RuleBase]:
    """Rule bases from a ``fuzzy_rules`` table (one row per clause), by name."""
    df = fuzzy_rules
    if term_set is not None:
        df = df.where(F.col("term_set") == term_set)
    if names is not None:
        df = df.where(F.col("rule_base").isin(list(names)))
    rows = _bounded_collect(df.dropDuplicates(["rule_base", "rule_no", "clause_no"]), "fuzzy_rules")
    grouped: dict[str, dict[int, list]] = {}
    meta: dict[str, str] = {}
    for r in rows:
        grouped.setdefault(r["rule_base"], {}).setdefault(r["rule_no"], []).append(r)
        meta[r["rule_base"]] = r["term_set"]
    bases = {}
    for name in sorted(grouped):
        rules = []
        for no in sorted(grouped[name]):
            clauses = sorted(grouped[name][no], key=lambda r: r["clause_no"])
            rules.append(Rule(no, clauses[0]["output"], clauses[0]["connective"],
                              tuple((c["variable"], c["term"]) for c in clauses)))
        bases[name] = RuleBase(name, meta[name], tuple(rules))
    return bases


def degree_name(variable: str, term: str) -> str:
    return f"deg__{variable}__{term}"


def strength_name(base: str, rule_no: int) -> str:
    return f"str__{base}__{rule_no}"


def with_degrees(df: DataFrame, terms: Iterable[Term]) -> DataFrame:
    """Add one degree column per term: the clipped input's triangular degree."""
    return df.withColumns({degree_name(t.variable, t.term):
                           clipped_triangle(F.col(t.variable).cast("double"), t.lo, t.hi, t.a, t.b, t.c)
                           for t in terms})


def rule_strength(rule: Rule) -> Column:
    """min (and) or max (or) of the rule's clause degrees; NULL when a degree is NULL."""
    degs = [F.col(degree_name(v, t)) for v, t in rule.clauses]
    if rule.connective == "and":
        return strict_least(degs)
    if rule.connective == "or":
        return strict_greatest(degs)
    raise ValueError(f"unknown connective {rule.connective!r}")


def with_rule_strengths(df: DataFrame, bases: Iterable[RuleBase]) -> DataFrame:
    """Add one strength column per rule of each rule base (degree columns must exist)."""
    return df.withColumns({strength_name(b.name, r.rule_no): rule_strength(r)
                           for b in bases for r in b.rules})


def output_strength(base: RuleBase, output: str) -> Column:
    """Max strength over the rules supporting ``output``; 0 when there are none."""
    cols = [F.col(strength_name(base.name, r.rule_no)) for r in base.rules if r.output == output]
    return strict_greatest(cols) if cols else F.lit(0.0)


def with_consequents(df: DataFrame, bases: Iterable[RuleBase]) -> DataFrame:
    """Add ``yes__<base>`` and ``no__<base>`` output strengths (rule strength columns must exist)."""
    exprs = {}
    for b in bases:
        for out in OUTPUTS:
            exprs[f"{out}__{b.name}"] = output_strength(b, out)
    return df.withColumns(exprs)


def with_scores(df: DataFrame, bases: Iterable[RuleBase], threshold: float = 0.5,
                decimals: int = 9) -> DataFrame:
    """Add ``score__``, ``predicted__`` and ``fired__`` per rule base (output strengths must exist)."""
    exprs = {}
    for b in bases:
        n, y = F.col(f"no__{b.name}"), F.col(f"yes__{b.name}")
        exprs[f"score__{b.name}"] = centroid_score(n, y, decimals)
    df = df.withColumns(exprs)
    exprs = {}
    for b in bases:
        s = F.col(f"score__{b.name}")
        n, y = F.col(f"no__{b.name}"), F.col(f"yes__{b.name}")
        exprs[f"predicted__{b.name}"] = (s >= F.lit(threshold)).cast("int")
        exprs[f"fired__{b.name}"] = (n > 0) | (y > 0)
    return df.withColumns(exprs)


def score_table(df: DataFrame, terms: Sequence[Term], bases: Sequence[RuleBase],
                threshold: float = 0.5, decimals: int = 9) -> DataFrame:
    """Degrees, rule strengths, output strengths and scores for every rule base, in stages.

    Each stage is a separate projection over named columns, so no expression
    copies the subtree of another.
    """
    staged = with_degrees(df, terms)
    staged = with_rule_strengths(staged, bases)
    staged = with_consequents(staged, bases)
    return with_scores(staged, bases, threshold, decimals)


def degrees_long(df: DataFrame, keys: Sequence[str], terms: Sequence[Term]) -> DataFrame:
    """One row per key and term: ``(*keys, variable, term, degree)``."""
    structs = [F.struct(F.lit(t.variable).alias("variable"), F.lit(t.term).alias("term"),
                        F.col(degree_name(t.variable, t.term)).alias("degree")) for t in terms]
    return df.select(*keys, F.inline(F.array(*structs)))


def strengths_long(df: DataFrame, keys: Sequence[str], bases: Sequence[RuleBase]) -> DataFrame:
    """One row per key and rule: ``(*keys, rule_base, rule_no, output, strength)``."""
    structs = [F.struct(F.lit(b.name).alias("rule_base"), F.lit(r.rule_no).alias("rule_no"),
                        F.lit(r.output).alias("output"),
                        F.col(strength_name(b.name, r.rule_no)).alias("strength"))
               for b in bases for r in b.rules]
    return df.select(*keys, F.inline(F.array(*structs)))


def scores_long(df: DataFrame, keys: Sequence[str], bases: Sequence[RuleBase]) -> DataFrame:
    """One row per key and rule base with output strengths, score, class and the fired flag."""
    structs = [F.struct(F.lit(b.name).alias("rule_base"),
                        F.col(f"yes__{b.name}").alias("yes_strength"),
                        F.col(f"no__{b.name}").alias("no_strength"),
                        F.col(f"score__{b.name}").alias("score"),
                        F.col(f"predicted__{b.name}").alias("predicted"),
                        F.col(f"fired__{b.name}").alias("fired")) for b in bases]
    return df.select(*keys, F.inline(F.array(*structs)))


def rule_contributions(df: DataFrame, bases: Sequence[RuleBase], label: str, decimals: int = 9) -> DataFrame:
    """One row per rule: rows where it fires, where none of its rule base is stronger, and where it is then right.

    Rule strength columns must exist.  Tied rules all decide, so a rule stated twice gets equal
    figures under both numbers.  ``right_share`` is null for a rule that never decides.
    """
    strength = {(b.name, r.rule_no): F.round(strength_name(b.name, r.rule_no), decimals) for b in bases for r in b.rules}
    best = {b.name: strict_greatest([strength[b.name, r.rule_no] for r in b.rules]) for b in bases}
    named = df.select(label, *[s.alias(strength_name(*k)) for k, s in strength.items()], *[s.alias(f"best__{b}") for b, s in best.items()])
    cells = [F.struct(F.lit(b.name).alias("rule_base"), F.lit(r.rule_no).alias("rule_no"), F.lit(r.output).alias("output"),
                      F.col(strength_name(b.name, r.rule_no)).alias("strength"), F.col(f"best__{b.name}").alias("best"))
             for b in bases for r in b.rules]
    fires = F.col("strength") > 0
    decides = fires & (F.col("strength") == F.col("best"))
    right = decides & (F.col(label) == (F.col("output") == "yes").cast("int"))
    counts = named.select(label, F.inline(F.array(*cells))).groupBy("rule_base", "rule_no", "output").agg(
        F.count_if(fires).alias("n_fired"), F.count_if(decides).alias("n_decisive"), F.count_if(right).alias("n_right"))
    return counts.withColumn("right_share", F.try_divide("n_right", "n_decisive"))


def membership_curves(fuzzy_terms: DataFrame) -> DataFrame:
    """Degree of every term at each integer point of its universe, straight from the terms table.

    Each term row is expanded with ``sequence`` over its own universe, so the
    work is spread over the terms table like any other generate.
    """
    from fuzzframe.functions.membership import triangle
    x = F.col("x")
    points = fuzzy_terms.select(
        "term_set", "variable", "term", "a", "b", "c",
        F.explode(F.sequence(F.ceil("universe_lo").cast("bigint"),
                             F.floor("universe_hi").cast("bigint"))).alias("x"))
    points = points.withColumn("x", F.col("x").cast("double"))
    return points.select("term_set", "variable", "term", "x",
                         triangle(x, F.col("a"), F.col("b"), F.col("c")).alias("degree"))
