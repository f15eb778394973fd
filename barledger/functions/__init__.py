"""SQL expression builders for timestamps and prices, for use in `selectExpr` and `where`."""
