"""Statistical models of prices and volumes, fitted and applied with Spark."""
