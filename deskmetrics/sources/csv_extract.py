"""Lossless reading and writing of CSV extracts.

Files follow RFC 4180. Null is written as an empty field and an empty string as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deskmetrics.sources.folders import SharedPath

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_extract(df: DataFrame, folder: SharedPath, name: str) -> None:
    """Write ``df`` as CSV extract ``name`` in ``folder``, overwriting any existing extract."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(str(folder / name))


def read_extract(folder: SharedPath, name: str, schema: StructType) -> DataFrame:
    """Read an extract written by :func:`write_extract`, failing on any malformed record."""
    # Spark parses strings equal to nullValue as null, which by default includes quoted empty
    # strings. With a sentinel that never occurs in the data, only unquoted empty fields are null.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return folder.spark.read.schema(schema).options(**options).csv(str(folder / name))
