"""Column expressions shared by the operators; all are built-in Spark functions."""

from simkit.functions.correlation import pearson, round3
from simkit.functions.tokens import TOKEN_PATTERN, tokens

__all__ = ["pearson", "round3", "TOKEN_PATTERN", "tokens"]
