"""DataFrame operators: bronze parsing, silver, gold and analyst reports."""
