"""Readers for the loan-origination extracts."""

from loanflow.sources.extracts import Extracts, codes, read_extract, stream_extract
from loanflow.sources.schemas import FILLED_COLUMNS, LOAN_TABLES, SCHEMAS

__all__ = ["Extracts", "codes", "read_extract", "stream_extract", "FILLED_COLUMNS", "LOAN_TABLES", "SCHEMAS"]
