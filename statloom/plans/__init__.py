"""Dataset jobs.  Each public job takes ``(spark, data_dir)`` plus optional parameters and
returns a lazy DataFrame; the building blocks take DataFrames so they compose and test alone."""
