"""Independent SQL statements of what the queries return, for DuckDB.

They restate each query's definition in plain SQL over the same tables (as
views named after them) and serve as test oracles: a second implementation
on another engine, written from the definitions rather than from the Spark
code.  Each constant is named for what it computes.
"""

from __future__ import annotations

from riskbook.schema import RAW_NUMERIC_TYPES

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _dbl(col: str) -> str:
    t = f"trim(\"{col}\", ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _int(col: str) -> str:
    return f"TRY_CAST(trunc({_dbl(col)}) AS INTEGER)"


def _parse(col: str) -> str:
    return _int(col) if RAW_NUMERIC_TYPES[col] == "int" else _dbl(col)


def _rate(d: str, n: str) -> str:
    """round(100 x d / n, 2) half up, exactly, for non-negative counts."""
    return f"(CASE WHEN ({n}) > 0 THEN ((({d}) * 20000 + ({n})) // (2 * ({n}))) / 100.0 END)"


def _avg(x: str, places: int = 2) -> str:
    return f"CAST(round(CAST(avg(CAST({x} AS DECIMAL(28,10))) AS DECIMAL(28,9)), {places}) AS DOUBLE)"


RULES_SQL = (
    "age BETWEEN 18 AND 100 AND income > 0 AND loan_amount > 0 AND credit_score BETWEEN 300 AND 850 "
    "AND months_employed >= 0 AND interest_rate BETWEEN 0 AND 100 AND dti_ratio BETWEEN 0 AND 5 "
    "AND default_flag IN (0, 1)"
)

# Bronze to the scored portfolio, as common table expressions.
SCORED_LOANS_CTES = f"""
WITH parsed AS (
  SELECT LoanID AS loan_id,
    {_parse('Age')} AS age, {_parse('Income')} AS income, {_parse('LoanAmount')} AS loan_amount,
    {_parse('CreditScore')} AS credit_score, {_parse('MonthsEmployed')} AS months_employed,
    {_parse('NumCreditLines')} AS num_credit_lines, {_parse('InterestRate')} AS interest_rate,
    {_parse('LoanTerm')} AS loan_term, {_parse('DTIRatio')} AS dti_ratio,
    trim(Education, ' ') AS education, trim(EmploymentType, ' ') AS employment_type,
    trim(MaritalStatus, ' ') AS marital_status, trim(HasMortgage, ' ') AS has_mortgage,
    trim(HasDependents, ' ') AS has_dependents, trim(LoanPurpose, ' ') AS loan_purpose,
    trim(HasCoSigner, ' ') AS has_cosigner, {_parse('Default')} AS default_flag,
    submitted_at, source_file, line_no
  FROM loan_applications
),
complete AS (
  SELECT * FROM parsed
  WHERE age IS NOT NULL AND income IS NOT NULL AND loan_amount IS NOT NULL AND credit_score IS NOT NULL
    AND months_employed IS NOT NULL AND num_credit_lines IS NOT NULL AND interest_rate IS NOT NULL
    AND loan_term IS NOT NULL AND dti_ratio IS NOT NULL AND default_flag IS NOT NULL
),
deduplicated AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY submitted_at DESC, source_file DESC, line_no DESC) = 1
),
silver AS (SELECT * FROM deduplicated WHERE {RULES_SQL}),
bounds AS (
  SELECT min(credit_score) AS cs_lo, max(credit_score) AS cs_hi, min(income) AS inc_lo, max(income) AS inc_hi,
         min(loan_amount) AS la_lo, max(loan_amount) AS la_hi, min(dti_ratio) AS dti_lo, max(dti_ratio) AS dti_hi,
         min(interest_rate) AS ir_lo, max(interest_rate) AS ir_hi, min(months_employed) AS me_lo,
         max(months_employed) AS me_hi
  FROM silver
),
raw_scored AS (
  SELECT silver.*,
    (1 - (credit_score::DOUBLE - cs_lo) / greatest(cs_hi::DOUBLE - cs_lo, 1e-9)) * 30
    + (1 - (income - inc_lo) / greatest(inc_hi - inc_lo, 1e-9)) * 20
    + (loan_amount - la_lo) / greatest(la_hi - la_lo, 1e-9) * 15
    + (dti_ratio - dti_lo) / greatest(dti_hi - dti_lo, 1e-9) * 20
    + (interest_rate - ir_lo) / greatest(ir_hi - ir_lo, 1e-9) * 10
    + (1 - (months_employed::DOUBLE - me_lo) / greatest(me_hi::DOUBLE - me_lo, 1e-9)) * 5 AS raw_score
  FROM silver CROSS JOIN bounds
),
scored AS (
  SELECT * EXCLUDE (raw_score), round(raw_score, 2) AS risk_score,
    CASE WHEN round(raw_score, 2) <= 40 THEN 'Low Risk' WHEN round(raw_score, 2) <= 70 THEN 'Medium Risk'
         ELSE 'High Risk' END AS risk_category
  FROM raw_scored
)
"""

KPI_SUMMARY_SQL = SCORED_LOANS_CTES + f"""
SELECT count(loan_id) AS total_customers, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct,
  {_avg('loan_amount')} AS avg_loan_amount, {_avg('credit_score')} AS avg_credit_score,
  {_avg('interest_rate')} AS avg_interest_rate, {_avg('risk_score')} AS avg_risk_score,
  CAST(sum(CASE WHEN risk_category = 'High Risk' THEN 1 ELSE 0 END) AS BIGINT) AS high_risk_count,
  CAST(sum(CASE WHEN risk_category = 'Medium Risk' THEN 1 ELSE 0 END) AS BIGINT) AS medium_risk_count,
  CAST(sum(CASE WHEN risk_category = 'Low Risk' THEN 1 ELSE 0 END) AS BIGINT) AS low_risk_count
FROM scored
"""

LOAN_DEFAULT_SUMMARY_SQL = SCORED_LOANS_CTES + f"""
SELECT loan_purpose, count(loan_id) AS total_loans, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct,
  {_avg('loan_amount')} AS avg_loan_amount, {_avg('interest_rate')} AS avg_interest_rate
FROM scored GROUP BY loan_purpose
"""

LOAN_PURPOSE_RISK_SQL = SCORED_LOANS_CTES + f"""
SELECT loan_purpose, risk_category, count(loan_id) AS customer_count, {_avg('risk_score')} AS avg_risk_score,
  CAST(sum(default_flag) AS BIGINT) AS defaults
FROM scored GROUP BY loan_purpose, risk_category
"""

EMPLOYMENT_RISK_SUMMARY_SQL = SCORED_LOANS_CTES + f"""
SELECT employment_type, count(loan_id) AS total_customers, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct,
  {_avg('risk_score')} AS avg_risk_score, {_avg('income')} AS avg_income
FROM scored GROUP BY employment_type
"""

_CREDIT_BAND = ("CASE WHEN credit_score < 500 THEN '300-499' WHEN credit_score < 600 THEN '500-599' "
                "WHEN credit_score < 700 THEN '600-699' WHEN credit_score < 800 THEN '700-799' ELSE '800-850' END")

CREDIT_SCORE_RISK_SUMMARY_SQL = SCORED_LOANS_CTES + f"""
SELECT {_CREDIT_BAND} AS credit_score_range, risk_category, count(loan_id) AS customer_count,
  CAST(sum(default_flag) AS BIGINT) AS total_defaults, {_avg('risk_score')} AS avg_risk_score
FROM scored GROUP BY 1, 2
"""

FINANCIAL_RISK_SUMMARY_SQL = SCORED_LOANS_CTES + f"""
SELECT risk_category, {_avg('loan_amount')} AS avg_loan_amount, {_avg('interest_rate')} AS avg_interest_rate,
  {_avg('dti_ratio', 4)} AS avg_dti_ratio, {_avg('income')} AS avg_income, count(loan_id) AS customer_count,
  CAST(sum(default_flag) AS BIGINT) AS total_defaults, {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct
FROM scored GROUP BY risk_category
"""

KPI_CARDS_SQL = SCORED_LOANS_CTES + f"""
, k AS (
  SELECT count(loan_id) AS n, sum(default_flag) AS d, {_avg('loan_amount')} AS amt, {_avg('credit_score')} AS cs,
    {_avg('interest_rate')} AS ir, sum(CASE WHEN risk_category = 'High Risk' THEN 1 ELSE 0 END) AS hi,
    {_avg('risk_score')} AS rs, {_avg('dti_ratio', 4)} AS dti
  FROM scored
)
SELECT metric, card_order, value FROM (
  SELECT 'total_customers' AS metric, 1 AS card_order, n::DOUBLE AS value FROM k
  UNION ALL SELECT 'total_defaults', 2, d::DOUBLE FROM k
  UNION ALL SELECT 'default_rate_pct', 3, {_rate('d', 'n')} FROM k
  UNION ALL SELECT 'avg_loan_amount', 4, amt FROM k
  UNION ALL SELECT 'avg_credit_score', 5, cs FROM k
  UNION ALL SELECT 'avg_interest_rate', 6, ir FROM k
  UNION ALL SELECT 'high_risk_count', 7, hi::DOUBLE FROM k
  UNION ALL SELECT 'avg_risk_score', 8, rs FROM k
  UNION ALL SELECT 'avg_dti_ratio', 9, dti FROM k
)
"""

RISK_DISTRIBUTION_SQL = SCORED_LOANS_CTES + f"""
SELECT risk_category,
  CASE risk_category WHEN 'Low Risk' THEN 1 WHEN 'Medium Risk' THEN 2 WHEN 'High Risk' THEN 3 END AS band_order,
  count(*) AS loans, {_rate('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM scored GROUP BY risk_category
"""

DEFAULT_OVERVIEW_SQL = SCORED_LOANS_CTES + f"""
SELECT default_flag, CASE default_flag WHEN 0 THEN 'Performing' WHEN 1 THEN 'Defaulted' END AS status,
  count(*) AS loans, {_rate('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM scored GROUP BY default_flag
"""

LOAN_AMOUNT_BOX_SQL = SCORED_LOANS_CTES + """
, q AS (
  SELECT default_flag, count(*) AS loans, min(loan_amount) AS min_amount,
    quantile_cont(loan_amount, 0.25) AS q1, quantile_cont(loan_amount, 0.5) AS median,
    quantile_cont(loan_amount, 0.75) AS q3, max(loan_amount) AS max_amount
  FROM scored GROUP BY default_flag
)
SELECT q.default_flag, loans, min_amount, q1, median, q3, max_amount,
  min(CASE WHEN s.loan_amount >= q1 - 1.5 * (q3 - q1) THEN s.loan_amount END) AS lower_whisker,
  max(CASE WHEN s.loan_amount <= q3 + 1.5 * (q3 - q1) THEN s.loan_amount END) AS upper_whisker,
  CAST(sum(CASE WHEN s.loan_amount < q1 - 1.5 * (q3 - q1) OR s.loan_amount > q3 + 1.5 * (q3 - q1)
           THEN 1 ELSE 0 END) AS BIGINT) AS outliers
FROM q JOIN scored s ON s.default_flag = q.default_flag
GROUP BY q.default_flag, loans, min_amount, q1, median, q3, max_amount
"""

DEFAULT_BY_INTEREST_BAND_SQL = SCORED_LOANS_CTES + f"""
, banded AS (
  SELECT CASE WHEN interest_rate < 5 THEN '0-5' WHEN interest_rate < 10 THEN '5-10'
              WHEN interest_rate < 15 THEN '10-15' WHEN interest_rate < 20 THEN '15-20' ELSE '20+' END AS interest_band,
         CASE WHEN interest_rate < 5 THEN 1 WHEN interest_rate < 10 THEN 2 WHEN interest_rate < 15 THEN 3
              WHEN interest_rate < 20 THEN 4 ELSE 5 END AS band_order, loan_id, default_flag
  FROM scored
)
SELECT interest_band, band_order, count(loan_id) AS total_loans, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct
FROM banded GROUP BY interest_band, band_order
"""

TOP_RISK_LOANS_SQL = SCORED_LOANS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, loan_id ASC NULLS LAST) AS INTEGER) AS position,
  loan_id, risk_score, risk_category, credit_score, income, loan_amount, dti_ratio, interest_rate, loan_purpose
FROM scored ORDER BY risk_score DESC, loan_id ASC NULLS LAST LIMIT 10
"""


def _matrix_sql(label_sql: str, order_sql: str, labels: list[tuple[str, int]], name: str, order_name: str) -> str:
    values = ", ".join(f"('{label}', {order})" for label, order in labels)
    return SCORED_LOANS_CTES + f"""
, counts AS (
  SELECT {label_sql} AS {name},
    sum(CASE WHEN risk_category = 'Low Risk' THEN 1 ELSE 0 END) AS low_risk,
    sum(CASE WHEN risk_category = 'Medium Risk' THEN 1 ELSE 0 END) AS medium_risk,
    sum(CASE WHEN risk_category = 'High Risk' THEN 1 ELSE 0 END) AS high_risk
  FROM scored GROUP BY 1
)
SELECT f.{name}, f.{order_name}, CAST(coalesce(low_risk, 0) AS BIGINT) AS low_risk,
  CAST(coalesce(medium_risk, 0) AS BIGINT) AS medium_risk, CAST(coalesce(high_risk, 0) AS BIGINT) AS high_risk,
  CAST(coalesce(low_risk, 0) + coalesce(medium_risk, 0) + coalesce(high_risk, 0) AS BIGINT) AS total
FROM (VALUES {values}) AS f({name}, {order_name}) LEFT JOIN counts USING ({name})
"""


AGE_RISK_MATRIX_SQL = _matrix_sql(
    "CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' "
    "WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65' ELSE '66+' END", "",
    [("18-25", 1), ("26-35", 2), ("36-45", 3), ("46-55", 4), ("56-65", 5), ("66+", 6)], "age_group", "group_order",
)

CREDIT_RISK_MATRIX_SQL = _matrix_sql(
    _CREDIT_BAND, "", [("300-499", 1), ("500-599", 2), ("600-699", 3), ("700-799", 4), ("800-850", 5)],
    "credit_score_range", "band_order",
)

DEFAULT_BY_EDUCATION_SQL = SCORED_LOANS_CTES + f"""
SELECT education, count(loan_id) AS total_loans, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct
FROM scored GROUP BY education
"""

DEFAULT_BY_MARITAL_STATUS_SQL = SCORED_LOANS_CTES + f"""
SELECT marital_status, count(loan_id) AS total_loans, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct,
  {_rate('sum(default_flag)', 'sum(sum(default_flag)) OVER ()')} AS default_share_pct
FROM scored GROUP BY marital_status
"""

MORTGAGE_COSIGNER_IMPACT_SQL = SCORED_LOANS_CTES + f"""
SELECT 'mortgage' AS grouping, has_mortgage, NULL::VARCHAR AS has_cosigner, count(loan_id) AS total_loans,
  CAST(sum(default_flag) AS BIGINT) AS total_defaults, {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct
FROM scored GROUP BY has_mortgage
UNION ALL
SELECT 'cosigner', NULL::VARCHAR, has_cosigner, count(loan_id), CAST(sum(default_flag) AS BIGINT),
  {_rate('sum(default_flag)', 'count(loan_id)')}
FROM scored GROUP BY has_cosigner
UNION ALL
SELECT 'both', has_mortgage, has_cosigner, count(loan_id), CAST(sum(default_flag) AS BIGINT),
  {_rate('sum(default_flag)', 'count(loan_id)')}
FROM scored GROUP BY has_mortgage, has_cosigner
"""

SCORE_STATISTICS_SQL = SCORED_LOANS_CTES + """
SELECT count(*) AS loans, avg(risk_score) AS mean_score, stddev_samp(risk_score) AS stddev_score,
  min(risk_score) AS min_score, max(risk_score) AS max_score
FROM scored
"""

HIGH_VS_LOW_RISK_SQL = SCORED_LOANS_CTES + f"""
, fin AS (
  SELECT risk_category, {_avg('loan_amount')} AS avg_loan_amount, {_avg('interest_rate')} AS avg_interest_rate,
    {_avg('income')} AS avg_income
  FROM scored GROUP BY risk_category
),
hl AS (
  SELECT max(CASE WHEN risk_category = 'High Risk' THEN avg_loan_amount END) AS h1,
         max(CASE WHEN risk_category = 'Low Risk' THEN avg_loan_amount END) AS l1,
         max(CASE WHEN risk_category = 'High Risk' THEN avg_interest_rate END) AS h2,
         max(CASE WHEN risk_category = 'Low Risk' THEN avg_interest_rate END) AS l2,
         max(CASE WHEN risk_category = 'High Risk' THEN avg_income END) AS h3,
         max(CASE WHEN risk_category = 'Low Risk' THEN avg_income END) AS l3
  FROM fin
),
m AS (
  SELECT 'avg_loan_amount' AS metric, h1 AS high_value, l1 AS low_value FROM hl
  UNION ALL SELECT 'avg_interest_rate', h2, l2 FROM hl
  UNION ALL SELECT 'avg_income', h3, l3 FROM hl
)
SELECT metric, high_value, low_value,
  CASE WHEN low_value <> 0 THEN round((high_value / low_value - 1) * 100, 2) END AS pct_difference
FROM m
"""

PURPOSE_DEFAULT_RANKING_SQL = SCORED_LOANS_CTES + f"""
, s AS (
  SELECT loan_purpose, count(loan_id) AS total_loans,
    {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct
  FROM scored GROUP BY loan_purpose
)
SELECT loan_purpose, total_loans, default_rate_pct,
  CAST(rank() OVER (ORDER BY default_rate_pct DESC NULLS LAST) AS INTEGER) AS default_rank,
  (rank() OVER (ORDER BY default_rate_pct DESC NULLS LAST) = 1 AND default_rate_pct IS NOT NULL) AS is_highest,
  coalesce(default_rate_pct = min(default_rate_pct) OVER (), false) AS is_lowest
FROM s
"""

FEATURE_BOUNDS_SQL = SCORED_LOANS_CTES + """
SELECT min(credit_score) AS credit_score_min, max(credit_score) AS credit_score_max,
  min(income) AS income_min, max(income) AS income_max, min(loan_amount) AS loan_amount_min,
  max(loan_amount) AS loan_amount_max, min(dti_ratio) AS dti_ratio_min, max(dti_ratio) AS dti_ratio_max,
  min(interest_rate) AS interest_rate_min, max(interest_rate) AS interest_rate_max,
  min(months_employed) AS months_employed_min, max(months_employed) AS months_employed_max
FROM silver
"""

NORMALIZED_FEATURES_SQL = SCORED_LOANS_CTES + """
SELECT loan_id,
  (credit_score::DOUBLE - cs_lo) / greatest(cs_hi::DOUBLE - cs_lo, 1e-9) AS n_credit_score,
  (income - inc_lo) / greatest(inc_hi - inc_lo, 1e-9) AS n_income,
  (loan_amount - la_lo) / greatest(la_hi - la_lo, 1e-9) AS n_loan_amount,
  (dti_ratio - dti_lo) / greatest(dti_hi - dti_lo, 1e-9) AS n_dti_ratio,
  (interest_rate - ir_lo) / greatest(ir_hi - ir_lo, 1e-9) AS n_interest_rate,
  (months_employed::DOUBLE - me_lo) / greatest(me_hi::DOUBLE - me_lo, 1e-9) AS n_months_employed
FROM silver CROSS JOIN bounds
"""

RESCALED_SCORES_SQL = SCORED_LOANS_CTES + """
, r AS (
  SELECT loan_id, raw_score,
    CASE WHEN max(raw_score) OVER () = 0 THEN 0.0 ELSE round(100 * raw_score / max(raw_score) OVER (), 2) END
      AS risk_score
  FROM raw_scored
)
SELECT loan_id, raw_score, risk_score,
  CASE WHEN risk_score <= 40 THEN 'Low Risk' WHEN risk_score <= 70 THEN 'Medium Risk' ELSE 'High Risk' END
    AS risk_category
FROM r
"""

SCORE_WITH_CONFIGURED_FACTORS_SQL = SCORED_LOANS_CTES + """
SELECT loan_id, risk_score, risk_category FROM scored
"""

RULE_FAILURE_COUNTS_SQL = SCORED_LOANS_CTES + """
, c AS (
  SELECT count(*) AS checked,
    sum(CASE WHEN NOT (age BETWEEN 18 AND 100) THEN 1 ELSE 0 END) AS f1,
    sum(CASE WHEN NOT (income > 0) THEN 1 ELSE 0 END) AS f2,
    sum(CASE WHEN NOT (loan_amount > 0) THEN 1 ELSE 0 END) AS f3,
    sum(CASE WHEN NOT (credit_score BETWEEN 300 AND 850) THEN 1 ELSE 0 END) AS f4,
    sum(CASE WHEN NOT (months_employed >= 0) THEN 1 ELSE 0 END) AS f5,
    sum(CASE WHEN NOT (interest_rate BETWEEN 0 AND 100) THEN 1 ELSE 0 END) AS f6,
    sum(CASE WHEN NOT (dti_ratio BETWEEN 0 AND 5) THEN 1 ELSE 0 END) AS f7,
    sum(CASE WHEN NOT (default_flag IN (0, 1)) THEN 1 ELSE 0 END) AS f8
  FROM deduplicated
)
SELECT rule, rule_order, CAST(coalesce(failed, 0) AS BIGINT) AS failed, CAST(checked AS BIGINT) AS checked FROM (
  SELECT 'age' AS rule, 1 AS rule_order, f1 AS failed, checked FROM c
  UNION ALL SELECT 'income', 2, f2, checked FROM c
  UNION ALL SELECT 'loan_amount', 3, f3, checked FROM c
  UNION ALL SELECT 'credit_score', 4, f4, checked FROM c
  UNION ALL SELECT 'months_employed', 5, f5, checked FROM c
  UNION ALL SELECT 'interest_rate', 6, f6, checked FROM c
  UNION ALL SELECT 'dti_ratio', 7, f7, checked FROM c
  UNION ALL SELECT 'default_flag', 8, f8, checked FROM c
)
"""

LAYER_ROW_COUNTS_SQL = SCORED_LOANS_CTES + """
SELECT 'bronze' AS layer, count(*) AS rows FROM loan_applications
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'scored', count(*) FROM scored
"""

_RAW_FIELDS_SQL = ", ".join(
    f"('{f}', {i})" for i, f in enumerate([
        "LoanID", "Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines",
        "InterestRate", "LoanTerm", "DTIRatio", "Education", "EmploymentType", "MaritalStatus", "HasMortgage",
        "HasDependents", "LoanPurpose", "HasCoSigner", "Default"])
)


def _profile_branch(name: str) -> str:
    col = f'"{name}"'
    numeric = f"CAST(sum(CASE WHEN {_parse(name)} IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT)" \
        if name in RAW_NUMERIC_TYPES else "NULL::BIGINT"
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({col}) AS null_count, "
            f"CAST(sum(CASE WHEN {col} IS NOT NULL AND trim({col}, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) "
            f"AS blank_count, {numeric} AS numeric_count, count(DISTINCT {col}) AS distinct_count, "
            f"CAST(max(length({col})) AS INTEGER) AS max_length FROM loan_applications")


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_branch(c) for c in [
        "LoanID", "Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines",
        "InterestRate", "LoanTerm", "DTIRatio", "Education", "EmploymentType", "MaritalStatus", "HasMortgage",
        "HasDependents", "LoanPurpose", "HasCoSigner", "Default"]
)

CATEGORICAL_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, trim({c}, ' ') AS cleaned_value, count(*) AS rows "
    f"FROM loan_applications GROUP BY {c}"
    for c in ["Education", "EmploymentType", "MaritalStatus", "HasMortgage", "HasDependents", "LoanPurpose",
              "HasCoSigner"]
)

DUPLICATE_LOAN_IDS_SQL = """
SELECT LoanID AS loan_id, count(*) AS rows,
  count(DISTINCT (LoanID, Age, Income, LoanAmount, CreditScore, MonthsEmployed, NumCreditLines, InterestRate,
                  LoanTerm, DTIRatio, Education, EmploymentType, MaritalStatus, HasMortgage, HasDependents,
                  LoanPurpose, HasCoSigner, "Default")) AS distinct_rows,
  count(DISTINCT source_file) AS files, min(submitted_at) AS first_submitted_at,
  max(submitted_at) AS last_submitted_at
FROM loan_applications GROUP BY LoanID HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT CAST(regexp_extract(source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS file_date,
         CAST(submitted_at AS DATE) AS sub_date
  FROM loan_applications
)
SELECT file_date, count(*) AS rows,
  CAST(sum(CASE WHEN file_date - sub_date >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(max(file_date - sub_date) AS INTEGER) AS max_lag_days,
  {_rate('sum(CASE WHEN file_date - sub_date >= 2 THEN 1 ELSE 0 END)', 'count(*)')} AS late_pct
FROM d GROUP BY file_date
"""

_REJECT_CTES = f"""
WITH p AS (
  SELECT *, {_parse('Age')} AS p_age, {_parse('Income')} AS p_income, {_parse('LoanAmount')} AS p_loan_amount,
    {_parse('CreditScore')} AS p_credit_score, {_parse('MonthsEmployed')} AS p_months_employed,
    {_parse('NumCreditLines')} AS p_num_credit_lines, {_parse('InterestRate')} AS p_interest_rate,
    {_parse('LoanTerm')} AS p_loan_term, {_parse('DTIRatio')} AS p_dti_ratio, {_parse('Default')} AS p_default_flag
  FROM loan_applications
),
flags AS (
  SELECT *, (p_age IS NOT NULL AND p_income IS NOT NULL AND p_loan_amount IS NOT NULL AND p_credit_score IS NOT NULL
    AND p_months_employed IS NOT NULL AND p_num_credit_lines IS NOT NULL AND p_interest_rate IS NOT NULL
    AND p_loan_term IS NOT NULL AND p_dti_ratio IS NOT NULL AND p_default_flag IS NOT NULL) AS complete
  FROM p
),
ranked AS (
  SELECT *, CASE WHEN complete THEN row_number() OVER (
      PARTITION BY LoanID, complete ORDER BY submitted_at DESC, source_file DESC, line_no DESC) END AS rn
  FROM flags
)
"""

REJECTED_APPLICATIONS_SQL = _REJECT_CTES + """
SELECT LoanID, Age, Income, LoanAmount, CreditScore, MonthsEmployed, NumCreditLines, InterestRate, LoanTerm,
  DTIRatio, Education, EmploymentType, MaritalStatus, HasMortgage, HasDependents, LoanPurpose, HasCoSigner,
  "Default", submitted_at, source_file, line_no,
  CASE WHEN NOT complete THEN 'unparsable_numeric' WHEN rn > 1 THEN 'duplicate_id' ELSE 'rule_failed' END AS reason,
  CASE WHEN NOT complete THEN list_filter([
      CASE WHEN p_age IS NULL THEN 'Age' END, CASE WHEN p_income IS NULL THEN 'Income' END,
      CASE WHEN p_loan_amount IS NULL THEN 'LoanAmount' END, CASE WHEN p_credit_score IS NULL THEN 'CreditScore' END,
      CASE WHEN p_months_employed IS NULL THEN 'MonthsEmployed' END,
      CASE WHEN p_num_credit_lines IS NULL THEN 'NumCreditLines' END,
      CASE WHEN p_interest_rate IS NULL THEN 'InterestRate' END, CASE WHEN p_loan_term IS NULL THEN 'LoanTerm' END,
      CASE WHEN p_dti_ratio IS NULL THEN 'DTIRatio' END, CASE WHEN p_default_flag IS NULL THEN 'Default' END],
      lambda x: x IS NOT NULL)
    WHEN rn > 1 THEN []::VARCHAR[]
    ELSE list_filter([
      CASE WHEN NOT (p_age BETWEEN 18 AND 100) THEN 'age' END, CASE WHEN NOT (p_income > 0) THEN 'income' END,
      CASE WHEN NOT (p_loan_amount > 0) THEN 'loan_amount' END,
      CASE WHEN NOT (p_credit_score BETWEEN 300 AND 850) THEN 'credit_score' END,
      CASE WHEN NOT (p_months_employed >= 0) THEN 'months_employed' END,
      CASE WHEN NOT (p_interest_rate BETWEEN 0 AND 100) THEN 'interest_rate' END,
      CASE WHEN NOT (p_dti_ratio BETWEEN 0 AND 5) THEN 'dti_ratio' END,
      CASE WHEN NOT (p_default_flag IN (0, 1)) THEN 'default_flag' END], lambda x: x IS NOT NULL)
  END AS detail
FROM ranked
WHERE NOT complete OR rn > 1 OR NOT (p_age BETWEEN 18 AND 100 AND p_income > 0 AND p_loan_amount > 0
  AND p_credit_score BETWEEN 300 AND 850 AND p_months_employed >= 0 AND p_interest_rate BETWEEN 0 AND 100
  AND p_dti_ratio BETWEEN 0 AND 5 AND p_default_flag IN (0, 1))
"""

SCORE_HISTORY_KPI_SQL = f"""
SELECT processed_date, count(*) AS total_customers, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(*)')} AS default_rate_pct,
  {_avg('loan_amount')} AS avg_loan_amount, {_avg('credit_score')} AS avg_credit_score,
  {_avg('interest_rate')} AS avg_interest_rate, {_avg('risk_score')} AS avg_risk_score,
  CAST(sum(CASE WHEN risk_category = 'High Risk' THEN 1 ELSE 0 END) AS BIGINT) AS high_risk_count,
  CAST(sum(CASE WHEN risk_category = 'Medium Risk' THEN 1 ELSE 0 END) AS BIGINT) AS medium_risk_count,
  CAST(sum(CASE WHEN risk_category = 'Low Risk' THEN 1 ELSE 0 END) AS BIGINT) AS low_risk_count
FROM served_loan_scores GROUP BY processed_date
"""

RISK_DISTRIBUTION_BY_DATE_SQL = f"""
SELECT processed_date, risk_category,
  CASE risk_category WHEN 'Low Risk' THEN 1 WHEN 'Medium Risk' THEN 2 WHEN 'High Risk' THEN 3 END AS band_order,
  count(*) AS loans, {_rate('count(*)', 'sum(count(*)) OVER (PARTITION BY processed_date)')} AS share_pct
FROM served_loan_scores GROUP BY processed_date, risk_category
"""

KPI_HISTORY_LATEST_SQL = """
SELECT id, run_date, total_customers, total_defaults, default_rate_pct, avg_loan_amount, avg_credit_score,
  avg_interest_rate, avg_risk_score, high_risk_count, medium_risk_count, low_risk_count, created_at,
  count(*) OVER (PARTITION BY run_date) - 1 AS reruns
FROM served_kpi_summary
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY created_at DESC NULLS LAST, id DESC) = 1
"""

SERVING_ROW_COUNTS_SQL = """
SELECT 'customer_risk_score' AS table_name, processed_date AS snapshot_date, count(*) AS rows
FROM served_loan_scores GROUP BY processed_date
UNION ALL
SELECT 'kpi_summary', run_date, count(*) FROM served_kpi_summary GROUP BY run_date
"""

TABLE_ROW_COUNTS_SQL = f"""
WITH keyed AS (
  SELECT processed_date, risk_category, {_CREDIT_BAND} AS band,
    rtrim(lower(strip_accents(loan_purpose)), ' ') AS purpose,
    rtrim(lower(strip_accents(employment_type)), ' ') AS employment
  FROM served_loan_scores
)
SELECT 'customer_risk_score' AS tbl, count(*) AS rows FROM served_loan_scores
UNION ALL
SELECT 'kpi_summary', count(*) FROM served_kpi_summary
UNION ALL
SELECT 'loan_default_analytics', count(DISTINCT (processed_date, purpose)) FROM keyed WHERE length(purpose) <= 50
UNION ALL
SELECT 'loan_purpose_risk', count(DISTINCT (processed_date, purpose, risk_category)) FROM keyed WHERE length(purpose) <= 50
UNION ALL
SELECT 'employment_risk_summary', count(DISTINCT (processed_date, employment)) FROM keyed WHERE length(employment) <= 50
UNION ALL
SELECT 'credit_score_risk_summary', count(DISTINCT (processed_date, band, risk_category)) FROM keyed
UNION ALL
SELECT 'financial_risk_summary', count(DISTINCT (processed_date, risk_category)) FROM keyed
"""

SCORE_DRIFT_BY_DATE_SQL = f"""
WITH d AS (
  SELECT processed_date, count(*) AS loans, {_avg('risk_score')} AS avg_risk_score,
    {_rate("sum(CASE WHEN risk_category = 'High Risk' THEN 1 ELSE 0 END)", 'count(*)')} AS high_risk_share_pct
  FROM served_loan_scores GROUP BY processed_date
)
SELECT processed_date, loans, avg_risk_score, high_risk_share_pct,
  round(avg_risk_score - lag(avg_risk_score) OVER (ORDER BY processed_date), 2) AS avg_score_change,
  round(high_risk_share_pct - lag(high_risk_share_pct) OVER (ORDER BY processed_date), 2) AS high_share_change
FROM d
"""

DEFAULT_BY_LOAN_TERM_SQL = SCORED_LOANS_CTES + f"""
SELECT loan_term, count(loan_id) AS total_loans, CAST(sum(default_flag) AS BIGINT) AS total_defaults,
  {_rate('sum(default_flag)', 'count(loan_id)')} AS default_rate_pct
FROM scored GROUP BY loan_term
"""

APPROVAL_THRESHOLDS_SQL = SCORED_LOANS_CTES + f"""
SELECT CAST(t AS INTEGER) AS min_credit_score, count(*) FILTER (credit_score >= t) AS approved_loans,
  {_rate('count(*) FILTER (credit_score >= t)', 'count(loan_amount)')} AS approval_pct,
  CAST(coalesce(sum(CAST(loan_amount AS DECIMAL(28,10))) FILTER (credit_score >= t), 0) AS DOUBLE) AS approved_amount,
  count(*) FILTER (credit_score >= t AND default_flag = 1) AS approved_defaults,
  {_rate('count(*) FILTER (credit_score >= t AND default_flag = 1)', 'count(*) FILTER (credit_score >= t)')}
    AS default_rate_pct,
  count(*) FILTER (credit_score < t AND default_flag = 1) AS avoided_defaults,
  count(*) FILTER (credit_score < t AND default_flag = 0) AS lost_good_loans
FROM range(300, 851, 10) cut_offs(t) LEFT JOIN silver ON true GROUP BY t
"""

RISK_MIGRATION_MATRIX_SQL = f"""
WITH categories AS (SELECT unnest(['Low Risk', 'Medium Risk', 'High Risk']) AS c),
moves AS (
  SELECT lag(risk_category) OVER w AS a, risk_category AS b, risk_score - lag(risk_score) OVER w AS change
  FROM served_loan_scores WHERE risk_category IN (SELECT c FROM categories)
  WINDOW w AS (PARTITION BY loan_id ORDER BY processed_date, id)
)
SELECT f.c AS from_category, t.c AS to_category, count(a) AS moves,
  {_rate('count(a)', 'sum(count(a)) OVER (PARTITION BY f.c)')} AS share_pct, {_avg('change')} AS avg_score_change
FROM categories f CROSS JOIN categories t LEFT JOIN moves ON a = f.c AND b = t.c GROUP BY f.c, t.c
"""

_TERMS = {
    "credit_score": "(1 - (credit_score::DOUBLE - cs_lo) / greatest(cs_hi::DOUBLE - cs_lo, 1e-9)) * 30",
    "income": "(1 - (income - inc_lo) / greatest(inc_hi - inc_lo, 1e-9)) * 20",
    "loan_amount": "(loan_amount - la_lo) / greatest(la_hi - la_lo, 1e-9) * 15",
    "dti_ratio": "(dti_ratio - dti_lo) / greatest(dti_hi - dti_lo, 1e-9) * 20",
    "interest_rate": "(interest_rate - ir_lo) / greatest(ir_hi - ir_lo, 1e-9) * 10",
    "months_employed": "(1 - (months_employed::DOUBLE - me_lo) / greatest(me_hi::DOUBLE - me_lo, 1e-9)) * 5",
}

SCORE_EXPLANATIONS_SQL = SCORED_LOANS_CTES + f"""
, terms AS (
  SELECT loan_id, round(raw_score, 2) AS risk_score, round(avg(raw_score) OVER (), 4) AS base_score,
    {", ".join(f"round({t} - avg({t}) OVER (), 4) AS c_{c}" for c, t in _TERMS.items())}
  FROM raw_scored CROSS JOIN bounds
)
SELECT loan_id, risk_score,
  CASE WHEN risk_score <= 40 THEN 'Low Risk' WHEN risk_score <= 70 THEN 'Medium Risk' ELSE 'High Risk' END
    AS risk_category,
  base_score, {", ".join(f"c_{c}" for c in _TERMS)},
  CASE greatest({", ".join(f"c_{c}" for c in _TERMS)})
    {" ".join(f"WHEN c_{c} THEN '{c}'" for c in _TERMS)} END AS main_factor
FROM terms
"""

_FOLDED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CATEGORY_CORRECTIONS_SQL = f"""
WITH listed AS (
  UNPIVOT (SELECT Education, EmploymentType, MaritalStatus, HasMortgage, HasDependents, LoanPurpose, HasCoSigner
           FROM loan_applications)
  ON COLUMNS(*) INTO NAME column_name VALUE raw
),
counted AS (
  SELECT column_name, trim(raw, ' ') AS value, count(*) AS n FROM listed WHERE trim(raw, ' ') <> '' GROUP BY ALL
),
folded AS (SELECT *, {_FOLDED.format('value')} AS f FROM counted),
parts AS (
  SELECT *, (SELECT max(i) FROM range(0, 1 + least(length(a_f), length(b_f))) r(i) WHERE a_f[:i] = b_f[:i]) AS start
  FROM (SELECT a.column_name, a.value, a.n AS rows, a.f AS a_f, b.value AS suggested_value, b.n AS suggested_rows, b.f AS b_f
        FROM folded a JOIN folded b ON a.column_name = b.column_name AND abs(length(a.f) - length(b.f)) <= 1)
)
SELECT column_name, value, rows, suggested_value, suggested_rows FROM (
  SELECT * FROM parts
  WHERE a_f = b_f OR (length(a_f) = length(b_f) AND a_f[start + 2:] = b_f[start + 2:])
    OR (length(a_f) > length(b_f) AND a_f[start + 2:] = b_f[start + 1:])
    OR (length(a_f) < length(b_f) AND a_f[start + 1:] = b_f[start + 2:])
  QUALIFY row_number() OVER (PARTITION BY column_name, value ORDER BY suggested_rows DESC, suggested_value) = 1
) WHERE suggested_value <> value
"""

HIGH_RISK_ALERTS_SQL = SCORED_LOANS_CTES + f"""
, terms AS (
  SELECT loan_id, loan_amount, round(raw_score, 2) AS risk_score,
    {", ".join(f"round({t} - avg({t}) OVER (), 4) AS c_{c}" for c, t in _TERMS.items())}
  FROM raw_scored CROSS JOIN bounds
),
previous AS (
  SELECT * FROM served_loan_scores WHERE processed_date < DATE '2026-04-01'
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY processed_date DESC, id DESC) = 1
)
SELECT t.loan_id, t.loan_amount, t.risk_score, p.processed_date, p.risk_category, p.risk_score,
  round(t.risk_score - p.risk_score::DOUBLE, 2) AS score_change,
  CASE greatest({", ".join(f"c_{c}" for c in _TERMS)})
    {" ".join(f"WHEN c_{c} THEN '{c}'" for c in _TERMS)} END AS main_factor
FROM terms t LEFT JOIN previous p ON p.loan_id = t.loan_id
WHERE t.risk_score > 70 AND t.loan_id IS NOT NULL AND p.risk_category IS DISTINCT FROM 'High Risk'
"""

PORTFOLIO_TURNOVER_SQL = """
WITH loans AS (SELECT DISTINCT processed_date AS d, loan_id FROM served_loan_scores),
sizes AS (SELECT d, count(*) AS n FROM loans GROUP BY d),
shared AS (SELECT a.d AS f, b.d AS t, count(*) AS n FROM loans a JOIN loans b USING (loan_id) WHERE a.d < b.d GROUP BY ALL)
SELECT a.d AS from_date, b.d AS to_date, coalesce(s.n, 0) AS stayed, a.n - coalesce(s.n, 0) AS "left",
  b.n - coalesce(s.n, 0) AS entered
FROM sizes a JOIN sizes b ON a.d < b.d LEFT JOIN shared s ON s.f = a.d AND s.t = b.d
"""

_LANDED_ON = "TRY_CAST(nullif(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)"
_KNOWN = ("submitted_at, age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, "
          "dti_ratio, education, employment_type, marital_status, has_mortgage, has_dependents, loan_purpose, has_cosigner")

POINT_IN_TIME_FEATURES_SQL = SCORED_LOANS_CTES + f"""
, dated AS (SELECT *, {_LANDED_ON} AS landed_on FROM complete WHERE {_LANDED_ON} IS NOT NULL),
lines AS (SELECT DISTINCT LoanID, source_file, line_no, {_LANDED_ON} AS landed_on FROM loan_applications),
known AS (
  SELECT s.id AS served_id, a.* FROM served_loan_scores s JOIN dated a ON a.loan_id = s.loan_id AND a.landed_on <= s.processed_date
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY a.submitted_at DESC, a.source_file DESC, a.line_no DESC) = 1
),
present AS (
  SELECT * FROM dated
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY submitted_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT s.id, s.loan_id, s.processed_date, s.risk_score, {", ".join("k." + c.strip() for c in _KNOWN.split(","))},
  (SELECT count(*) FROM lines l WHERE l.LoanID = s.loan_id AND l.landed_on <= s.processed_date) AS applications_so_far,
  p.default_flag AS later_default
FROM served_loan_scores s
LEFT JOIN (SELECT * FROM known WHERE {RULES_SQL}) k ON k.served_id = s.id
LEFT JOIN (SELECT * FROM present WHERE {RULES_SQL}) p ON p.loan_id = s.loan_id AND p.landed_on > s.processed_date
"""
