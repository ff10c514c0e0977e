"""Column expressions for date arithmetic, business codes and null-aware measures."""
