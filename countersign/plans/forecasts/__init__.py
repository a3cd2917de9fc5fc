"""Models fitted on the tables to predict late tasks and review durations and detect outliers."""
