"""Column expressions. All of them are made of built-in functions and run in the JVM."""
