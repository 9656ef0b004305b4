"""Mamdani rule-base jobs at entity and observation grain, with their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.operators import mamdani, metrics
from fuzzframe.operators.sampling import balanced_sample
from fuzzframe.operators.manifest import class_manifest
from fuzzframe.operators.cleaning import drop_null_rows, fit_medians, impute
from fuzzframe.plans.workspace import ENTITY_CTE, LATEST_CTE, Workspace, prepared_cte
from fuzzframe.schema import CLASSES, LABEL, OUTCOMES, REQUIRED_OUTCOMES
from fuzzframe.session import materialize

ENTITY_SET = "entity"
OBS_SET = "obs"
FLAGSHIP_BASE = "entity_2"
OBS_BASE = "obs_1"


def _config(ws: Workspace, term_set: str, names=None):
    terms = mamdani.load_terms(ws.table("fuzzy_terms"), term_set)
    bases = mamdani.load_rule_bases(ws.table("fuzzy_rules"), term_set, names)
    return terms, list(bases.values())


def _inputs(terms) -> list[str]:
    return sorted({t.variable for t in terms})


def scored_entities(ws: Workspace, names=None) -> tuple[DataFrame, list, list]:
    """Prepared entities with degrees, strengths, outputs and scores of the chosen rule bases."""
    terms, bases = _config(ws, ENTITY_SET, names)
    prepared = ws.prepared_entities(_inputs(terms))
    return mamdani.score_table(prepared, terms, bases), terms, bases


def scored_observations(ws: Workspace, names=None, keys=()) -> tuple[DataFrame, list, list]:
    """Prepared observations, with their ``keys``, scored by the chosen observation rule bases."""
    terms, bases = _config(ws, OBS_SET, names)
    prepared = ws.prepared_observations(_inputs(terms), keys=keys)
    return mamdani.score_table(prepared, terms, bases), terms, bases


def membership_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree of every hand-set term at each integer point of its universe."""
    return mamdani.membership_curves(Workspace(spark, base_dir).table("fuzzy_terms"))


def triangular_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each prepared entity's degree in every entity term."""
    ws = Workspace(spark, base_dir)
    terms = mamdani.load_terms(ws.table("fuzzy_terms"), ENTITY_SET)
    prepared = ws.prepared_entities(_inputs(terms))
    return mamdani.degrees_long(mamdani.with_degrees(prepared, terms), ["file_path"], terms)


def rule_strengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firing strength of every rule of every entity rule base per prepared entity."""
    scored, terms, bases = scored_entities(Workspace(spark, base_dir))
    return mamdani.strengths_long(scored, ["file_path"], bases)


def consequent_strengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yes and no output strengths per prepared entity and entity rule base."""
    scored, terms, bases = scored_entities(Workspace(spark, base_dir))
    return mamdani.scores_long(scored, ["file_path"], bases).select(
        "file_path", "rule_base", "yes_strength", "no_strength")


def _flagship_scores(ws: Workspace) -> DataFrame:
    scored, terms, bases = scored_entities(ws, [FLAGSHIP_BASE])
    return mamdani.scores_long(scored, ["file_path", LABEL], bases).select(
        "file_path", F.col(LABEL).cast("int").alias(LABEL), "yes_strength", "no_strength", "score",
        "predicted", "fired")


def mamdani_entity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid score, class and fired flag of every prepared entity under rule base entity_2."""
    return _flagship_scores(Workspace(spark, base_dir))


def mamdani_observation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid score, class and fired flag of every prepared observation under rule base obs_1."""
    scored, terms, bases = scored_observations(Workspace(spark, base_dir), [OBS_BASE])
    return mamdani.scores_long(scored, ["obs_id", LABEL], bases).select(
        "obs_id", F.col(LABEL).cast("int").alias(LABEL), "yes_strength", "no_strength", "score",
        "predicted", "fired")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the entity_2 classification."""
    return metrics.confusion_counts(_flagship_scores(Workspace(spark, base_dir))).select("tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates, accuracy, precision and F1 of the entity_2 classification."""
    return metrics.binary_metrics(metrics.confusion_counts(_flagship_scores(Workspace(spark, base_dir))))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the entity_2 scores."""
    return metrics.roc_curve(_flagship_scores(Workspace(spark, base_dir)))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of the entity_2 scores."""
    return metrics.roc_auc(_flagship_scores(Workspace(spark, base_dir)))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the entity_2 classification."""
    return metrics.classification_report(_flagship_scores(Workspace(spark, base_dir)))


def _compare(scored: DataFrame, keys, bases) -> DataFrame:
    long = mamdani.scores_long(scored, keys, bases)
    return metrics.compare_classifiers(long, "rule_base")


def entity_rule_base_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the four entity rule bases side by side, from one scoring pass."""
    scored, terms, bases = scored_entities(Workspace(spark, base_dir))
    return _compare(scored, ["file_path", LABEL], bases)


def observation_rule_base_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the four observation rule bases side by side, from one scoring pass."""
    scored, terms, bases = scored_observations(Workspace(spark, base_dir))
    return _compare(scored, ["obs_id", LABEL], bases)


def rule_contribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every rule of the entity and observation rule bases: how often it fires, decides, and is then right."""
    ws = Workspace(spark, base_dir)
    entities, _, entity_bases = scored_entities(ws)
    observations, _, obs_bases = scored_observations(ws)
    return mamdani.rule_contributions(entities, entity_bases, LABEL).unionByName(
        mamdani.rule_contributions(observations, obs_bases, LABEL))


def rule_base_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of every entity and observation rule base at each score threshold from 0 to 1 in steps of 0.01."""
    ws = Workspace(spark, base_dir)
    entities, _, entity_bases = scored_entities(ws)
    observations, _, obs_bases = scored_observations(ws)
    scores = mamdani.scores_long(entities, [LABEL], entity_bases).unionByName(mamdani.scores_long(observations, [LABEL], obs_bases))
    return metrics.threshold_sweep(scores, "rule_base", [b.name for b in entity_bases + obs_bases], LABEL)


def balanced_sample_rule_experiment(spark: SparkSession, base_dir: str, k: int = 225, seed: int = 42) -> DataFrame:
    """Sample k files per class, score their entity means with entity_2 and report the metrics.

    The sample is taken from the manifest, and only its files are averaged;
    medians are fitted on the sampled, outcome-complete entities.
    """
    ws = Workspace(spark, base_dir)
    terms, bases = _config(ws, ENTITY_SET, [FLAGSHIP_BASE])
    sample = materialize(balanced_sample(class_manifest(ws.table("patient_files")), "class_name", k, seed, classes=CLASSES), "sampled_files")
    kept = drop_null_rows(ws.entities_of(sample, [*OUTCOMES, *_inputs(terms)]), REQUIRED_OUTCOMES)
    prepared = impute(kept, fit_medians(kept, _inputs(terms)))
    scored = mamdani.score_table(prepared, terms, bases)
    return _compare(scored, ["file_path", LABEL], bases)


# Reference SQL (DuckDB dialect) stating what each job returns.  It evaluates
# the rules in long form (degree rows joined to clause rows), independently of
# the compiled Column expressions used by the jobs.

def _scored_sql(term_set: str, source: str, key: str, inputs: list[str]) -> str:
    unpivot = " UNION ALL ".join(f"SELECT {key}, '{c}' AS variable, {c} AS x FROM prepared" for c in inputs)
    return (
        f"{prepared_cte(source, 'prepared', inputs)}, "
        f"vals AS ({unpivot}), "
        f"terms AS (SELECT DISTINCT * FROM fuzzy_terms WHERE term_set = '{term_set}'), "
        "deg AS (SELECT v.*, t.term, CASE WHEN v.x IS NULL THEN NULL "
        "WHEN least(greatest(v.x, t.universe_lo), t.universe_hi) = t.b THEN 1.0 "
        "WHEN least(greatest(v.x, t.universe_lo), t.universe_hi) > t.a AND "
        "least(greatest(v.x, t.universe_lo), t.universe_hi) < t.b "
        "THEN (least(greatest(v.x, t.universe_lo), t.universe_hi) - t.a) / (t.b - t.a) "
        "WHEN least(greatest(v.x, t.universe_lo), t.universe_hi) > t.b AND "
        "least(greatest(v.x, t.universe_lo), t.universe_hi) < t.c "
        "THEN (t.c - least(greatest(v.x, t.universe_lo), t.universe_hi)) / (t.c - t.b) ELSE 0.0 END AS degree "
        "FROM vals v JOIN terms t ON v.variable = t.variable), "
        f"clauses AS (SELECT DISTINCT rule_base, rule_no, clause_no, output, connective, variable, term "
        f"FROM fuzzy_rules WHERE term_set = '{term_set}'), "
        f"rs AS (SELECT d.{key}, c.rule_base, c.rule_no, any_value(c.output) AS output, "
        "CASE WHEN count(d.degree) < count(*) THEN NULL WHEN any_value(c.connective) = 'and' THEN min(d.degree) "
        "ELSE max(d.degree) END AS strength FROM deg d JOIN clauses c ON d.variable = c.variable "
        "AND d.term = c.term GROUP BY ALL), "
        f"cons AS (SELECT {key}, rule_base, coalesce(max(strength) FILTER (WHERE output = 'yes'), 0.0) AS y, "
        "coalesce(max(strength) FILTER (WHERE output = 'no'), 0.0) AS n FROM rs GROUP BY ALL), "
        "knots AS (SELECT *, least(1 - n, y) AS k1, greatest(1 - n, y) AS k2 FROM cons), "
        "mv AS (SELECT *, greatest(least(n, 1.0), least(y, 0.0)) AS m0, greatest(least(n, 1 - k1), least(y, k1)) AS m1, "
        "greatest(least(n, 1 - k2), least(y, k2)) AS m2, greatest(least(n, 0.0), least(y, 1.0)) AS m3 FROM knots), "
        "parts AS (SELECT *, "
        "k1 * (m0 + m1) / 2 + (k2 - k1) * (m1 + m2) / 2 + (1 - k2) * (m2 + m3) / 2 AS area, "
        "k1 * (0 * (2 * m0 + m1) + k1 * (m0 + 2 * m1)) / 6 "
        "+ (k2 - k1) * (k1 * (2 * m1 + m2) + k2 * (m1 + 2 * m2)) / 6 "
        "+ (1 - k2) * (k2 * (2 * m2 + m3) + 1 * (m2 + 2 * m3)) / 6 AS moment FROM mv), "
        f"scored AS (SELECT p.{key}, p.rule_base, p.y AS yes_strength, p.n AS no_strength, "
        "round(CASE WHEN p.n <= 0 AND p.y <= 0 THEN 0.0 ELSE p.moment / p.area END, 9) AS score, "
        "(p.n > 0 OR p.y > 0) AS fired FROM parts p)")


_ENTITY_INPUTS = ["bicarbonate", "bp_systolic", "heart_rate", "po2", "resp"]
_OBS_INPUTS = ["bicarbonate", "bp_systolic", "heart_rate", "resp"]
_ENTITY_SCORED = f"WITH {ENTITY_CTE}, " + _scored_sql("entity", "outcome_entities", "file_path", _ENTITY_INPUTS)
_OBS_SCORED = (f"WITH {LATEST_CTE}, obs_rows AS (SELECT * FROM latest WHERE sirs IS NOT NULL AND qsofa IS NOT NULL "
               f"AND {LABEL} IS NOT NULL), " + _scored_sql("obs", "obs_rows", "obs_id", _OBS_INPUTS))

TRIANGULAR_DEGREES_SQL = _ENTITY_SCORED + " SELECT file_path, variable, term, degree FROM deg"

RULE_STRENGTHS_SQL = _ENTITY_SCORED + " SELECT file_path, rule_base, rule_no, output, strength FROM rs"

CONSEQUENT_STRENGTHS_SQL = (_ENTITY_SCORED + " SELECT file_path, rule_base, yes_strength, no_strength FROM scored")

_FLAG = (", flag AS (SELECT s.file_path, CAST(e.{label} AS INTEGER) AS {label}, s.yes_strength, s.no_strength, "
         "s.score, CAST(s.score >= 0.5 AS INTEGER) AS predicted, s.fired FROM scored s JOIN prepared e "
         "ON s.file_path = e.file_path WHERE s.rule_base = 'entity_2')").format(label=LABEL)

MAMDANI_ENTITY_SCORES_SQL = _ENTITY_SCORED + _FLAG + " SELECT * FROM flag"

MAMDANI_OBSERVATION_SCORES_SQL = (
    _OBS_SCORED + f" SELECT s.obs_id, CAST(o.{LABEL} AS INTEGER) AS {LABEL}, s.yes_strength, s.no_strength, s.score, "
    "CAST(s.score >= 0.5 AS INTEGER) AS predicted, s.fired FROM scored s JOIN prepared o ON s.obs_id = o.obs_id "
    "WHERE s.rule_base = 'obs_1'")

_CONF = (f"conf AS (SELECT CAST(count(*) FILTER (WHERE {LABEL} = 0 AND predicted = 0) AS BIGINT) AS tn, "
         f"CAST(count(*) FILTER (WHERE {LABEL} = 0 AND predicted = 1) AS BIGINT) AS fp, "
         f"CAST(count(*) FILTER (WHERE {LABEL} = 1 AND predicted = 0) AS BIGINT) AS fn, "
         f"CAST(count(*) FILTER (WHERE {LABEL} = 1 AND predicted = 1) AS BIGINT) AS tp FROM flag)")

CONFUSION_MATRIX_SQL = _ENTITY_SCORED + _FLAG + f", {_CONF} SELECT * FROM conf"


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) / ({den}) END"


BINARY_METRICS_SQL = (
    _ENTITY_SCORED + _FLAG + f", {_CONF} SELECT "
    + ", ".join([
        f"{_rate('tp', 'tp + fn')} AS tpr", f"{_rate('fp', 'fp + tn')} AS fpr", f"{_rate('tn', 'tn + fp')} AS tnr",
        f"{_rate('fn', 'fn + tp')} AS fnr", f"{_rate('tp + tn', 'tp + tn + fp + fn')} AS accuracy",
        f"{_rate('tp', 'tp + fp')} AS precision", f"{_rate('2 * tp', '2 * tp + fp + fn')} AS f1"])
    + " FROM conf")

_ROC = (f", pts AS (SELECT score, count(*) FILTER (WHERE {LABEL} = 1) AS pos, "
        f"count(*) FILTER (WHERE {LABEL} = 0) AS neg FROM flag GROUP BY score), "
        "tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM pts), "
        "cum AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp, "
        "sum(neg) OVER (ORDER BY score DESC) AS cn, row_number() OVER (ORDER BY score DESC) AS rn FROM pts)")

ROC_CURVE_SQL = (
    _ENTITY_SCORED + _FLAG + _ROC
    + " SELECT 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr "
    "UNION ALL SELECT CAST(rn AS INTEGER), score, CASE WHEN N = 0 THEN 0.0 ELSE cn / N END, "
    "CASE WHEN P = 0 THEN 0.0 ELSE cp / P END FROM cum, tot")

ROC_AUC_SQL = (
    _ENTITY_SCORED + _FLAG + _ROC
    + " SELECT CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL ELSE "
    "sum(neg * (cp - pos + pos / 2.0)) / (max(P) * max(N)) END AS auc FROM cum, tot")

CLASSIFICATION_REPORT_SQL = (
    _ENTITY_SCORED + _FLAG + f", {_CONF}, "
    f"c AS (SELECT {_rate('tn', 'tn + fn')} AS p0, {_rate('tn', 'tn + fp')} AS r0, "
    f"{_rate('2 * tn', '2 * tn + fn + fp')} AS f0, tn + fp AS s0, {_rate('tp', 'tp + fp')} AS p1, "
    f"{_rate('tp', 'tp + fn')} AS r1, {_rate('2 * tp', '2 * tp + fp + fn')} AS f1, tp + fn AS s1, "
    f"{_rate('tp + tn', 'tp + tn + fp + fn')} AS acc FROM conf) "
    "SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM c "
    "UNION ALL SELECT '1', p1, r1, f1, s1 FROM c "
    "UNION ALL SELECT 'accuracy', acc, acc, acc, s0 + s1 FROM c "
    "UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM c "
    "UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), "
    "(f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM c")


def _comparison_sql(scored_sql: str, key: str) -> str:
    return (
        scored_sql
        + f", lab AS (SELECT s.*, CAST(p.{LABEL} AS INTEGER) AS {LABEL}, CAST(s.score >= 0.5 AS INTEGER) AS predicted "
        f"FROM scored s JOIN prepared p ON s.{key} = p.{key}), "
        f"conf AS (SELECT rule_base, count(*) AS n_rows, count(*) FILTER (WHERE {LABEL} = 0 AND predicted = 0) AS tn, "
        f"count(*) FILTER (WHERE {LABEL} = 0 AND predicted = 1) AS fp, "
        f"count(*) FILTER (WHERE {LABEL} = 1 AND predicted = 0) AS fn, "
        f"count(*) FILTER (WHERE {LABEL} = 1 AND predicted = 1) AS tp, "
        "count(*) FILTER (WHERE NOT fired) AS nf FROM lab GROUP BY 1), "
        f"pts AS (SELECT rule_base, score, count(*) FILTER (WHERE {LABEL} = 1) AS pos, "
        f"count(*) FILTER (WHERE {LABEL} = 0) AS neg FROM lab GROUP BY 1, 2), "
        "cum AS (SELECT *, sum(pos) OVER (PARTITION BY rule_base ORDER BY score DESC) AS cp FROM pts), "
        "auc AS (SELECT rule_base, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE "
        "sum(neg * (cp - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM cum GROUP BY 1) "
        "SELECT c.rule_base, CAST(n_rows AS BIGINT) AS n_rows, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, "
        "CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp, "
        + ", ".join([
            f"{_rate('tp', 'tp + fn')} AS tpr", f"{_rate('fp', 'fp + tn')} AS fpr",
            f"{_rate('tn', 'tn + fp')} AS tnr", f"{_rate('fn', 'fn + tp')} AS fnr",
            f"{_rate('tp + tn', 'tp + tn + fp + fn')} AS accuracy", f"{_rate('tp', 'tp + fp')} AS precision",
            f"{_rate('2 * tp', '2 * tp + fp + fn')} AS f1"])
        + ", a.auc, CAST(nf AS BIGINT) AS no_rule_fired FROM conf c JOIN auc a ON c.rule_base = a.rule_base")


ENTITY_RULE_BASE_COMPARISON_SQL = _comparison_sql(_ENTITY_SCORED, "file_path")
OBSERVATION_RULE_BASE_COMPARISON_SQL = _comparison_sql(_OBS_SCORED, "obs_id")


OBSERVATIONS_SCORED_SQL = _OBS_SCORED


def _both_sql(entity: str, observation: str) -> str:
    """Two queries over the entity and the observation scores, each with its own intermediate tables."""
    return f"SELECT * FROM ({_ENTITY_SCORED} {entity}) UNION ALL SELECT * FROM ({_OBS_SCORED} {observation})"


def _contribution_sql(key: str) -> str:
    return (f", f AS (SELECT {key}, rule_base, rule_no, output, round(strength, 9) AS s, "
            f"max(round(strength, 9)) OVER (PARTITION BY {key}, rule_base) AS best FROM rs), "
            f"r AS (SELECT f.rule_base, CAST(f.rule_no AS INTEGER) AS rule_no, f.output, count(*) FILTER (WHERE s > 0) AS n_fired, "
            f"count(*) FILTER (WHERE s > 0 AND s = best) AS n_decisive, count(*) FILTER (WHERE s > 0 AND s = best AND "
            f"p.{LABEL} = CASE output WHEN 'yes' THEN 1 ELSE 0 END) AS n_right FROM f JOIN prepared p ON f.{key} = p.{key} GROUP BY ALL) "
            "SELECT *, CASE WHEN n_decisive > 0 THEN n_right / n_decisive END AS right_share FROM r")


RULE_CONTRIBUTION_REPORT_SQL = _both_sql(_contribution_sql("file_path"), _contribution_sql("obs_id"))


def _sweep_sql(key: str) -> str:
    count = ", ".join(f"count(*) FILTER (WHERE p.{LABEL} = {y} AND CAST(s.score AS DECIMAL(12, 9)) {sign} CAST(k.step AS DECIMAL(12, 9)) / 100) AS {name}"
                      for name, y, sign in (("tn", 0, "<"), ("fp", 0, ">="), ("fn", 1, "<"), ("tp", 1, ">=")))
    return (f", c AS (SELECT s.rule_base, CAST(k.step AS INTEGER) AS step, k.step / 100 AS threshold, {count} "
            f"FROM scored s JOIN prepared p ON s.{key} = p.{key}, range(101) k(step) GROUP BY ALL) SELECT *, "
            + ", ".join([f"{_rate('tp', 'tp + fn')} AS tpr", f"{_rate('fp', 'fp + tn')} AS fpr", f"{_rate('tn', 'tn + fp')} AS tnr",
                         f"{_rate('fn', 'fn + tp')} AS fnr", f"{_rate('tp + tn', 'tp + tn + fp + fn')} AS accuracy",
                         f"{_rate('tp', 'tp + fp')} AS precision", f"{_rate('2 * tp', '2 * tp + fp + fn')} AS f1"]) + " FROM c")


RULE_BASE_THRESHOLD_SWEEP_SQL = _both_sql(_sweep_sql("file_path"), _sweep_sql("obs_id"))
