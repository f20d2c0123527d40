"""Column expressions that use only Spark built-in functions and are safe under ANSI mode and in any session time zone."""
