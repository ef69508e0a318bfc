"""Supported file formats, with the read and write options needed for a lossless round trip."""

_CSV_DIALECT = {"header": "true", "escape": '"'}

READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    # Use a null sentinel absent from the data, so empty fields are null but "" is an empty string.
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "multiLine": "true",
        "nullValue": "\0",
    },
}

WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
