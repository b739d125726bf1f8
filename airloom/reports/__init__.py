"""Reports for dashboards and for evaluating candidate training features and labels."""
