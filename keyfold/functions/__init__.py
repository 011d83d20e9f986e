"""Column expressions for Java's string and number rules."""
