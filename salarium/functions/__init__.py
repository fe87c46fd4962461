"""Column expressions applied across whole tables (JVM-side, codegen-friendly)."""
