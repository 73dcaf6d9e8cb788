"""Table operators of the sales star schema, each a DataFrame-to-DataFrame function."""
