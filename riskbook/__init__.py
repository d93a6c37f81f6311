"""Loan-portfolio risk scoring and reporting on Apache Spark.

Raw loan applications land as bronze, are cleaned into silver, scored from 0
to 100 and summarised into gold tables, dashboard datasets and dated serving
snapshots -- all as lazy DataFrame transformations.
"""

__version__ = "0.1.0"
