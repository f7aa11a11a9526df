"""Code sets and thresholds of the diabetes phenotype rules and the study feature lists.

These values define the rules, so they are stated here once, in plain text.
"""

from __future__ import annotations

# Type 1 diabetes medicines, lower-case, matched exactly.
TYPE1_DRUGS = [
    "lantus", "insulin glargine", "insulin aspart", "insulin detemir", "insulin lente",
    "insulin nph", "insulin reg", "insulin,ultralente",
]

# Type 2 diabetes medicines, lower-case, matched exactly ('glucatrol ' keeps its trailing blank).
TYPE2_DRUGS = [
    "chlorpropamide", "diabinese", "diabanase", "diabinase", "glipizide", "glucotrol", "glucotrol xl",
    "glucatrol ", "glyburide", "micronase", "glynase", "diabetamide", "diabeta", "glimepiride", "amaryl",
    "repaglinide", "prandin", "nateglinide", "metformin", "rosiglitazone", "pioglitazone", "acarbose",
    "miglitol", "sitagliptin", "exenatide", "tolazamide", "acetohexamide", "troglitazone", "tolbutamide",
    "avandia", "actos",
]

# Type 2 diabetes diagnosis codes: 250.00, 250.02, and 250.x and 250.x2 for x = 2..9.
TYPE2_DX = ["250.00", "250.02"] + [c for x in range(2, 10) for c in (f"250.{x}", f"250.{x}2")]

# Type 1 diabetes diagnosis codes: 250.x1 and 250.x3 for x = 0..9.
TYPE1_DX = [c for x in range(10) for c in (f"250.{x}1", f"250.{x}3")]

# Diabetes-related diagnosis codes that rule out a control (besides any code containing '250.').
DIABETES_RELATED_DX = [
    "790.21", "790.22", "790.2", "790.29", "648.81", "648.82", "648.83", "648.84", "648", "648.01",
    "648.02", "648.03", "648.04", "791.5", "277.7", "V77.1", "256.4",
]

# Abnormal lab rules: exact test names and the threshold at or above which a result is abnormal.
HBA1C_NAMES = ["hba1c", "hemoglobin a1c"]
HBA1C_THRESHOLD = 6.0
GLUCOSE_NAMES = [
    "Fasting glucose", "Fasting blood glucose", "fasting plasma glucose", "Glucose", "glucose",
    "Glucose, serum",
]
GLUCOSE_THRESHOLD = 110.0

# Exam features kept for description and rules, in the order reported.
CHOSEN_STUDY_FEATURES = [
    "NHY", "NP3FTAPL", "NP3GAIT", "NP3PRSPL", "NP3RIGLL", "NP3RTARU", "NP3RTCON", "NP3SPCH", "PN3RIGRL",
]

# Features of the vote rule and of the sum rule.
VOTE_RULE_FEATURES = ["nhy", "np3rigll", "np3prspl"]
SUM_RULE_FEATURES = [f.lower() for f in CHOSEN_STUDY_FEATURES]
