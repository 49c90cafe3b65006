"""Column functions. All use built-in Spark expressions and behave the same with ANSI mode on or off."""
