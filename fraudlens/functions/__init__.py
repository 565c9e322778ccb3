"""Column expressions: the JSON message codec, canonical field rules,
time parts and display formatting. Everything here returns a ``Column`` built
from Spark's built-in functions, so it runs inside whole-stage code
generation and never calls back into Python per row."""
