"""Column expressions and small DataFrame helpers shared by the operators. All of them run in the JVM."""
