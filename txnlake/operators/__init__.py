"""DataFrame operators: cleaning, validation, features, history, statistics, drift and scoring."""
