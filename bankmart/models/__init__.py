"""Models trained on transaction data. Training and scoring both run as Spark jobs."""
