"""Jobs over a table folder: one function per query taking
``(spark, data_dir)``, plus the archive run, the hourly cycle and the
dashboard report."""
