"""Column-level helpers: JSON value typing, money and time parsing, business rules."""
