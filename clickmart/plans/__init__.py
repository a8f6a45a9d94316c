"""Reports built from the operators: activity, audits, wire and metric queries."""
