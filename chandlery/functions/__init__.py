"""Column expressions for monetary values, timestamps and broker labels. All run natively in the JVM."""
