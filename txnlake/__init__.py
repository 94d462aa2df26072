"""txnlake: card-transaction ingestion, cleaning, features, scoring and drift on Spark."""

__version__ = "0.1.0"
