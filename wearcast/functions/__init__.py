"""Column expressions. Wide expressions are built as SQL strings, which need one JVM call instead of many."""
