"""DataFrame-in, DataFrame-out operators over command logs and deadlines."""
