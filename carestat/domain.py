"""Hospital rules used by the cleaning, risk and model jobs.

These values define the results; they are stated once here and passed to the
generic operators.
"""

# Right-closed age bands (lower bound exclusive, upper bound inclusive) and
# their labels. Ages of 0, above 120 or null get no band.
AGE_BANDS = [
    (0, 12, "Child"),
    (12, 19, "Teen"),
    (19, 35, "Young Adult"),
    (35, 50, "Adult"),
    (50, 65, "Middle Age"),
    (65, 120, "Senior"),
]

# Diagnoses that raise the latent readmission risk.
HIGH_RISK_DIAGNOSES = [
    "Heart Failure",
    "Chronic Kidney Disease",
    "COPD",
    "Lung Cancer",
    "Leukemia",
    "Lymphoma",
    "Breast Cancer",
    "Stroke",
    "Dialysis",
]

# Log-odds terms of the latent readmission risk.
RISK_INTERCEPT = -3.6
RISK_PER_YEAR_OF_AGE = 0.022
RISK_PER_DAY_OF_STAY = 0.08
RISK_HIGH_RISK_DIAGNOSIS = 1.1
RISK_EMERGENCY_ADMISSION = 0.7
RISK_LEFT_AGAINST_ADVICE = 1.3
RISK_TRANSFERRED = 0.5
RISK_DEFAULT_AGE = 45

# Stands for all unidentified patients; about a tenth of all admissions point to it.
PLACEHOLDER_PATIENT = 1

# Salts of the reproducible hash draws.
LABEL_SALT = "readmit"
DUPLICATE_SALT = "dup"
NULL_BILL_SALT = "null_bill"
BAD_AGE_SALT = "bad_age"

# Readmission model features, in model order; the last three are text
# features replaced by integer codes.
FEATURES = [
    "age",
    "length_of_stay",
    "billing_amount",
    "department_id",
    "admission_month",
    "is_emergency",
    "gender",
    "insurance_type",
    "discharge_status",
]
TEXT_FEATURES = ["gender", "insurance_type", "discharge_status"]
LABEL = "readmitted_within_30_days"

# Names of the three candidate models as reported in the comparison.
LOGISTIC_REGRESSION = "Logistic Regression"
DECISION_TREE = "Decision Tree"
RANDOM_FOREST = "Random Forest"
MODELS = [LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST]

# Metric names of the model comparison, in column order.
METRIC_NAMES = ["Accuracy", "Precision", "Recall", "F1-Score", "ROC-AUC"]

# Class names of the classification report.
CLASS_NAMES = {0: "Not Readmitted", 1: "Readmitted"}

# Risk bands of a scored case.
HIGH_RISK_BAND = "High Risk"
LOWER_RISK_BAND = "Lower Risk"
RISK_THRESHOLD = 0.5

# Valid ranges of a case submitted for scoring.
CASE_AGE_RANGE = (0, 100)
CASE_STAY_RANGE = (1, 30)
CASE_MONTH_RANGE = (1, 12)
