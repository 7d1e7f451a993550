"""Keep prices and amounts on open sales orders in sync with the price lists, using Apache Spark."""

from pricewright.params import ANY, STANDARD_RUN, PriceRule, RepriceParams
from pricewright.plans.reprice import RunSummary, reprice, summary_of
from pricewright.session import build_session
from pricewright.sources.book import Book, SchemaMismatch, open_book
from pricewright.sources.scratch import temporary_scratch
from pricewright.sources.store import Superseded, TableStore, open_store

__all__ = [
    "ANY",
    "STANDARD_RUN",
    "Book",
    "PriceRule",
    "RepriceParams",
    "RunSummary",
    "SchemaMismatch",
    "Superseded",
    "TableStore",
    "build_session",
    "open_book",
    "open_store",
    "reprice",
    "summary_of",
    "temporary_scratch",
]
