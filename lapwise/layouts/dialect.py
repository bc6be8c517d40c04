"""The CSV dialect: UTF-8 with a header, quotes escaped by doubling and nulls as empty fields."""

_COMMON_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Values may contain line breaks, so files are not splittable and each is read by a single task.
# Limit the file size to preserve read parallelism.
WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "1000000",
}

# Only UTC times are parsed as timestamps. Local times remain strings to preserve their offset.
READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS]['Z']",
}

# For files written with `WRITE_OPTIONS`. Validates headers and distinguishes empty strings
# (written as a pair of quotes) from nulls.
READ_BACK_OPTIONS = {
    **READ_OPTIONS,
    "lineSep": "\n",
    "enforceSchema": "false",
    "nullValue": "\0",
}
