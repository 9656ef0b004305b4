"""Column roles of the ICU observation tables.

An observation row holds vital signs, laboratory values, two side outcome
scores and the sepsis label.  Entity tables (one row per patient file) carry the
same measures as means.
"""

from __future__ import annotations

# Vital signs, in table order.
VITALS = ["heart_rate", "bp_systolic", "bp_diastolic", "map", "resp", "temp", "spo2", "fio2"]

# Laboratory values, in table order.
LABS = [
    "wbc", "bun", "bilirubin", "creatinine", "lactate", "platelets", "ph", "pco2",
    "po2", "bicarbonate", "hemoglobin", "hematocrit", "potassium", "chloride",
]

# Other model inputs.
OTHER_INPUTS = ["gcs", "age"]

# Side outcome scores: kept through cleaning, never used as model inputs.
OUTCOMES = ["sirs", "qsofa"]

LABEL = "sepsis_icd"

# Every measure column except the label, in table order.
MEASURES = VITALS + LABS + OTHER_INPUTS + OUTCOMES

# Every numeric column of an observation row, label last.
NUMERIC_COLUMNS = MEASURES + [LABEL]

# Key and bookkeeping columns of chart_rows.
OBSERVATION_KEYS = ["obs_id", "patient_id", "file_path", "row_no", "chart_time", "loaded_at"]

# Class folder names.
CLASSES = ["no_sepsis", "sepsis"]

# Rows without any of these are dropped before rule scoring.
REQUIRED_OUTCOMES = ["sirs", "qsofa", LABEL]

# Inputs of the hand-set entity rule bases.
ENTITY_RULE_INPUTS = ["heart_rate", "resp", "bicarbonate", "bp_systolic", "po2"]

# Inputs of the range-partition (fuzzy feature) workflow, bound by name.
RANGE_FEATURE_INPUTS = ["resp", "heart_rate", "ph", "bp_systolic", "bicarbonate"]

# Inputs of the Sugeno entity model, bound by name.
SUGENO_ENTITY_INPUTS = ["heart_rate", "bp_systolic", "resp", "ph", "bicarbonate"]

# Inputs of the Sugeno observation model (blood urea instead of pH).
SUGENO_OBS_INPUTS = ["heart_rate", "bp_systolic", "resp", "bun", "bicarbonate"]
