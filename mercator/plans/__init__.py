"""Trade queries as DataFrame functions, over the typed table or raw lines."""
