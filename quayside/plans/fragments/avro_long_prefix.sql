-- The hex digits of the integer that a hex text starts with, or null.
nullif(regexp_extract($input, '^([89A-F].){0,9}[0-7].'), '')
