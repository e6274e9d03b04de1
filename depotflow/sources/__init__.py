"""Readers for the input tables and for raw file formats."""
from depotflow.sources.tables import read_table

__all__ = [ "read_table",
           ]
