"""Ready jobs taking (spark, data_dir), and the reference SQL that states their results."""
