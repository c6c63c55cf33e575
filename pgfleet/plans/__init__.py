"""Jobs of (spark, folder) returning a lazy DataFrame, one per report."""
