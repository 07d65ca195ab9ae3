"""Column expression helpers. None of them triggers a Spark job."""
