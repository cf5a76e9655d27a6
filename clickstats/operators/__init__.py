"""DataFrame operators: validation, experiment decisions, keyed state, outcomes, reports."""
