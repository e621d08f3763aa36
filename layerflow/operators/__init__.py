"""DataFrame operators: change data capture (CDC), data quality rules, audits and profiling."""
