"""Names, types and business constants of the loan record.

Everything that defines the meaning of a column lives here, so that cleaning,
scoring, reporting and serving agree on one vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 18 fields of a landing CSV line, under their raw headers, in file order.
RAW_FIELDS = (
    "LoanID", "Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed",
    "NumCreditLines", "InterestRate", "LoanTerm", "DTIRatio", "Education",
    "EmploymentType", "MaritalStatus", "HasMortgage", "HasDependents",
    "LoanPurpose", "HasCoSigner", "Default",
)

# Columns that travel with every landed line: event time, file and line number.
LINEAGE_FIELDS = ("submitted_at", "source_file", "line_no")

# Raw numeric headers and the type each one is parsed to, in header order.
RAW_NUMERIC_TYPES = {
    "Age": "int",
    "Income": "double",
    "LoanAmount": "double",
    "CreditScore": "int",
    "MonthsEmployed": "int",
    "NumCreditLines": "int",
    "InterestRate": "double",
    "LoanTerm": "int",
    "DTIRatio": "double",
    "Default": "int",
}
RAW_NUMERIC_FIELDS = tuple(f for f in RAW_FIELDS if f in RAW_NUMERIC_TYPES)

# The seven categorical headers, in header order.
RAW_CATEGORY_FIELDS = (
    "Education", "EmploymentType", "MaritalStatus", "HasMortgage",
    "HasDependents", "LoanPurpose", "HasCoSigner",
)

# Raw header -> canonical snake_case name used from silver onwards.
CANONICAL_NAMES = {
    "LoanID": "loan_id",
    "Age": "age",
    "Income": "income",
    "LoanAmount": "loan_amount",
    "CreditScore": "credit_score",
    "MonthsEmployed": "months_employed",
    "NumCreditLines": "num_credit_lines",
    "InterestRate": "interest_rate",
    "LoanTerm": "loan_term",
    "DTIRatio": "dti_ratio",
    "Education": "education",
    "EmploymentType": "employment_type",
    "MaritalStatus": "marital_status",
    "HasMortgage": "has_mortgage",
    "HasDependents": "has_dependents",
    "LoanPurpose": "loan_purpose",
    "HasCoSigner": "has_cosigner",
    "Default": "default_flag",
}

LOAN_FIELDS = tuple(CANONICAL_NAMES[f] for f in RAW_FIELDS)
NUMERIC_FIELDS = tuple(CANONICAL_NAMES[f] for f in RAW_NUMERIC_FIELDS)
CATEGORY_FIELDS = tuple(CANONICAL_NAMES[f] for f in RAW_CATEGORY_FIELDS)

BRONZE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in RAW_FIELDS]
    + [
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)

SILVER_COLUMNS = (
    ("loan_id", "string"), ("age", "int"), ("income", "double"),
    ("loan_amount", "double"), ("credit_score", "int"), ("months_employed", "int"),
    ("num_credit_lines", "int"), ("interest_rate", "double"), ("loan_term", "int"),
    ("dti_ratio", "double"), ("education", "string"), ("employment_type", "string"),
    ("marital_status", "string"), ("has_mortgage", "string"),
    ("has_dependents", "string"), ("loan_purpose", "string"),
    ("has_cosigner", "string"), ("default_flag", "int"),
    ("submitted_at", "timestamp"), ("source_file", "string"), ("line_no", "bigint"),
    ("processed_timestamp", "timestamp"),
)
SILVER_FIELDS = tuple(name for name, _ in SILVER_COLUMNS)


@dataclass(frozen=True)
class Rule:
    """A value rule a clean loan must pass; bounds are inclusive."""

    column: str
    low: float | None = None
    high: float | None = None
    strictly_above: float | None = None
    allowed: tuple | None = None


# The eight value rules of a clean loan, in checking order.
VALUE_RULES = (
    Rule("age", low=18, high=100),
    Rule("income", strictly_above=0),
    Rule("loan_amount", strictly_above=0),
    Rule("credit_score", low=300, high=850),
    Rule("months_employed", low=0),
    Rule("interest_rate", low=0, high=100),
    Rule("dti_ratio", low=0, high=5),
    Rule("default_flag", allowed=(0, 1)),
)


@dataclass(frozen=True)
class Factor:
    """One weighted term of the risk score."""

    column: str
    weight: float
    higher_is_riskier: bool


# Scoring terms, in the order they are added (floating-point sums depend on it).
SCORE_FACTORS = (
    Factor("credit_score", 30.0, False),
    Factor("income", 20.0, False),
    Factor("loan_amount", 15.0, True),
    Factor("dti_ratio", 20.0, True),
    Factor("interest_rate", 10.0, True),
    Factor("months_employed", 5.0, False),
)
FEATURES = tuple(f.column for f in SCORE_FACTORS)

# Guard against a zero range when a feature is constant over the batch.
MIN_RANGE = 1e-9

LOW_RISK, MEDIUM_RISK, HIGH_RISK = "Low Risk", "Medium Risk", "High Risk"

# Risk bands: (label, band order, inclusive upper score bound; None = no bound).
RISK_BANDS = ((LOW_RISK, 1, 40.0), (MEDIUM_RISK, 2, 70.0), (HIGH_RISK, 3, None))
RISK_LABELS = tuple(b[0] for b in RISK_BANDS)

# Credit score bands: (label, order, exclusive upper credit score; None = no bound).
CREDIT_BANDS = (
    ("300-499", 1, 500), ("500-599", 2, 600), ("600-699", 3, 700),
    ("700-799", 4, 800), ("800-850", 5, None),
)

# Interest-rate bands in percent: (label, order, exclusive upper rate; None = no bound).
INTEREST_BANDS = (
    ("0-5", 1, 5), ("5-10", 2, 10), ("10-15", 3, 15), ("15-20", 4, 20), ("20+", 5, None),
)

# Age groups: (label, order, inclusive upper age; None = no bound).
AGE_GROUPS = (
    ("18-25", 1, 25), ("26-35", 2, 35), ("36-45", 3, 45),
    ("46-55", 4, 55), ("56-65", 5, 65), ("66+", 6, None),
)

# The seven gold tables, as registered in the catalog.
GOLD_TABLES = (
    "customer_risk_score", "kpi_summary", "loan_default_summary", "loan_purpose_risk",
    "employment_risk_summary", "credit_score_risk_summary", "financial_risk_summary",
)
