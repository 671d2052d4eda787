"""Column expressions (JVM-side, codegen friendly): classification, parsing, calendar, filters, text."""
