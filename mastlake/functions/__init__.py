"""Column expressions using only built-in Spark functions, independent of time zone and ANSI mode."""
