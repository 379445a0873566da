"""Column expressions for standardizing exported text and classifying its shapes."""
