"""Sources and sinks: text dumps, CSV files, Parquet tables and the raw inputs of a load."""

from filmlake.sources.dumps import decode_dump, drop_header_row, encode_dump_lines, read_dump
from filmlake.sources.files import read_csv, write_csv, write_table
from filmlake.sources.raw import MissingInputError, RawTables

__all__ = ["MissingInputError", "RawTables", "decode_dump", "drop_header_row", "encode_dump_lines",
           "read_csv", "read_dump", "write_csv", "write_table"]
