"""Column expressions built from Spark functions that behave the same with ANSI mode on or off."""
