"""ledgerlens: batch feature engineering and point-in-time feature retrieval on Spark."""
