"""Loss reserving on Spark: from policies, claims, payments and reserves to ultimate losses."""

from claimladder.book import Book
from claimladder.session import build_session
from claimladder.sources.warehouse import Warehouse

__all__ = ["Book", "Warehouse", "build_session"]
