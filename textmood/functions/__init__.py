"""Column expressions that run entirely in the JVM, require no shuffle and support streaming DataFrames."""
