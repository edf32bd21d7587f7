"""Column expressions: UTC calendar fields, exact rounding, named predicates, strict cell parsers."""
