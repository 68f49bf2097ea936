"""Fixed vocabularies of the loan-risk domain.

These values are part of the output of the reports (labels must
match character for character), so they live in one place.
"""

from __future__ import annotations

# Tape layout: (0-based field position in the '|'-split record, column name, type).
# Field 0 is always empty; a well-formed record has 109 fields.
TAPE_FIELDS: list[tuple[int, str, str]] = [
    (1, "loan_id", "string"),
    (2, "monthly_reporting_period", "string"),
    (3, "channel", "string"),
    (4, "seller_name", "string"),
    (5, "servicer_name", "string"),
    (7, "current_interest_rate", "double"),
    (8, "original_interest_rate", "double"),
    (9, "original_upb", "double"),
    (11, "current_actual_upb", "double"),
    (12, "original_loan_term", "int"),
    (13, "origination_date", "string"),
    (14, "first_payment_date", "string"),
    (15, "loan_age", "int"),
    (17, "remaining_months_to_maturity", "int"),
    (18, "maturity_date", "string"),
    (19, "original_ltv", "double"),
    (20, "original_cltv", "double"),
    (21, "number_of_borrowers", "int"),
    (22, "dti", "double"),
    (23, "borrower_credit_score", "int"),
    (25, "first_time_homebuyer_flag", "string"),
    (26, "loan_purpose", "string"),
    (27, "property_type", "string"),
    (29, "occupancy_status", "string"),
    (30, "property_state", "string"),
    (39, "current_loan_delinquency", "int"),
]
TAPE_FIELD_COUNT = 109          # fields of a well-formed record, field 0 included
TAPE_DECLARED_WIDTH = 108       # columns once the empty field 0 is dropped

TYPED_COLUMNS = [name for _, name, _ in TAPE_FIELDS]

# Columns derived from the typed fields, in panel order.
DERIVED_COLUMNS = [
    "is_seriously_delinquent", "reporting_date", "reporting_month",
    "credit_score_band", "ltv_band", "dti_band", "loan_age_band", "upb_band", "risk_state",
]
PANEL_COLUMNS = TYPED_COLUMNS + DERIVED_COLUMNS

# Delinquency states, in matrix order.
RISK_STATES = ["Current", "30 DPD", "60 DPD", "90+ DPD", "Missing"]
DELINQUENT_STATES = ["30 DPD", "60 DPD", "90+ DPD"]  # from mild to severe
DEFAULT_STATE = "90+ DPD"

# Credit-score band labels (reports use all six, 'Missing' included).
SCORE_BANDS = ["Poor", "Fair", "Good", "Very Good", "Excellent", "Missing"]

# Macro series id -> monthly indicator column, in base-table order.
MACRO_SERIES = {
    "CSUSHPISA": "house_price_index",
    "MORTGAGE30US": "mortgage_rate_30yr",
    "UNRATE": "unemployment_rate",
    "CPIAUCSL": "cpi",
    "FEDFUNDS": "fed_funds_rate",
}
MACRO_COLUMNS = list(MACRO_SERIES.values())
DEFAULT_MACRO_YEAR = "2025"

# Model inputs, in feature-vector order.
NUMERIC_FEATURES = [
    "current_interest_rate", "original_interest_rate", "original_upb", "current_actual_upb",
    "original_loan_term", "loan_age", "remaining_months_to_maturity", "original_ltv",
    "original_cltv", "number_of_borrowers", "dti", "borrower_credit_score",
    "house_price_index", "mortgage_rate_30yr", "unemployment_rate", "cpi", "fed_funds_rate",
]
INTEGER_FEATURES = [
    "original_loan_term", "loan_age", "remaining_months_to_maturity",
    "number_of_borrowers", "borrower_credit_score",
]
CATEGORICAL_FEATURES = [
    "channel", "first_time_homebuyer_flag", "loan_purpose", "property_type",
    "occupancy_status", "property_state", "credit_score_band", "ltv_band", "dti_band",
    "loan_age_band", "upb_band",
]
LABEL = "is_seriously_delinquent"
# Placeholder category codes that are mapped to 'Missing' before modelling.
PLACEHOLDER_CODES = ["NA", "N/A", "Unknown", ""]

# Origination event fields: id, event time, the 11 categoricals, 12 loan numerics.
EVENT_FIELDS: list[tuple[str, str]] = (
    [("loan_id", "string"), ("event_time", "string")]
    + [(c, "string") for c in CATEGORICAL_FEATURES]
    + [
        ("current_interest_rate", "double"), ("original_interest_rate", "double"),
        ("original_upb", "double"), ("current_actual_upb", "double"),
        ("original_loan_term", "int"), ("loan_age", "int"),
        ("remaining_months_to_maturity", "int"), ("original_ltv", "double"),
        ("original_cltv", "double"), ("number_of_borrowers", "int"), ("dti", "double"),
        ("borrower_credit_score", "int"),
    ]
)
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

LGD_METHOD = "Simple LTV-based LGD proxy; UPB is used as EAD"
STRESS_LGD_ADD_ON = 0.10
MAX_STRESS_LGD = 0.75
