"""Order, payment and revenue analytics on Apache Spark."""

from tillbook.books import Books
from tillbook.rules import STANDARD_RULES, Rules

__all__ = ["STANDARD_RULES", "Books", "Rules"]
