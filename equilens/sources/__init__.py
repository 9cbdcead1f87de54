"""Sources and sinks: declared schemas, landed-table readers and stored tables."""

from .landed import read_landed, stream_landed, table_path
from .schemas import SCHEMAS, STATEMENT_TABLES
from .tables import TableExistsError, TableStore

__all__ = [
    "SCHEMAS",
    "STATEMENT_TABLES",
    "TableExistsError",
    "TableStore",
    "read_landed",
    "stream_landed",
    "table_path",
]
