"""General-purpose DataFrame operators that Spark lacks, all robust to key skew."""
