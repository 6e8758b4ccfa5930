"""Reading and writing tables and CSV files."""
from scorecard.sources.tables import (
    append_rows,
    declare_table,
    read_input,
    read_table,
    replace_table,
    table_path,
    write_table,
)

__all__ = [
    "append_rows",
    "declare_table",
    "read_input",
    "read_table",
    "replace_table",
    "table_path",
    "write_table",
]
