"""DataFrame-to-DataFrame operators: events, cohorts, observations, outcomes, patient tables, reports,
disclosure control, terminology and data-quality checks."""
