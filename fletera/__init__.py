"""Fleet warehouse on Spark: normalization, star schema, reports and analytics of a trucking extract."""
