"""DataFrame-to-DataFrame operators: cleaning, scoring, summaries, reports,
profiling, serving and checks."""
