"""Jobs that bind the operators to the data set's tables; each takes (spark, folder)."""
