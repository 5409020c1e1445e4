"""Column expressions. All are built from native functions and ignore the session's time zone."""
