"""Parse CSV content stored in a column, where each row's file may have a different header.

Fields are comma-separated and lines end in LF or CRLF. A field that starts with a double quote
extends to the closing quote and may contain commas, line breaks and doubled quotes. The patterns
use possessive quantifiers, so matching takes linear time and constant stack space at any file size.

The functions take and return SQL expression strings so that they can be used inside a lambda.
"""

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"[^,\r\n]*+(?:\r(?!\n|\z)[^,\r\n]*+)*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"\r?+(?:\n|\z)"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"


def split_csv_records(content: str) -> str:
    """Split CSV text into records, including the header and skipping empty lines and any BOM.

    If a quote is never closed, the remaining text becomes the last record.
    """
    record = rf'[^"\r\n]*+|{_RECORD}|(?s:.++)'
    pattern = rf"\G{_BYTE_ORDER_MARK}({record}){_LINE_END}"
    return f"array_remove(regexp_extract_all({content}, r'{pattern}', 1), '')"


def extract_first_csv_record(content: str) -> str:
    """Return the first :func:`split_csv_records` record, or ``''``, without splitting the rest."""
    pattern = rf"\A{_BYTE_ORDER_MARK}(?:\r?\n)*+({_RECORD}|(?s:.++)){_LINE_END}"
    return f"regexp_extract({content}, r'{pattern}', 1)"


def has_balanced_quotes(record: str) -> str:
    """Check whether every quoted field in a record has a closing quote."""
    return rf"({record} RLIKE r'\A{_RECORD}\z')"


def split_csv_fields(record: str) -> str:
    """Split a record into unquoted field values without trimming whitespace."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unquoted = f"""replace(regexp_extract(field, r'{pattern}', 1), '""', '"')
                   || regexp_extract(field, r'{pattern}', 2)"""
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
             ELSE transform(regexp_extract_all({record} || ',', r'({_FIELD}),', 1),
                            field -> if(startswith(field, '"'), {unquoted}, field)) END"""
