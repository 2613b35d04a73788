"""Split the contents of a downloaded CSV file into records and fields.

Spark's CSV reader does not number records, cannot distinguish a short record from one with empty
fields, and uses one charset for all files. Entries must be traceable to their source record, so
these functions parse the decoded text instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, transform

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"|"|\r(?!\n))++'
_FIELD_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)'


def records(text: Column | str) -> Column:
    """Parse CSV text into an array of records, each an array of fields.

    Records end at LF or CRLF, and empty lines are skipped. A double-quoted field may contain
    commas, line breaks and doubled quotes.
    """
    return transform(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), _split_fields)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    return transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
