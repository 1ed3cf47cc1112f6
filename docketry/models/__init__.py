"""Statistical models of cases, fitted with Spark ML."""
