"""Column-expression builders: text cleaning, validation rules, calendar helpers, ratios."""
